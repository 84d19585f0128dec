"""Parsing and routing of the app logs that the collector receives, one JSON body per request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json_text import member_types, parse_object, set_json_timestamp
from tillflow.functions.times import arrival_ms, day_of, hour_of
from tillflow.schemas import EVENT_TOPIC, LOG_FIELDS, STARTUP_TOPIC
from tillflow.sources.scratch import materialize


def sent_name(column: str) -> str:
    """Return the JSON field name that the apps use for a column."""
    return "type" if column == "log_type" else column


def topic_for_log_type(log_type: Column) -> Column:
    """Route startup logs to the startup topic and all others, including those with no type, to the event topic."""
    return F.when(log_type == STARTUP_TOPIC, STARTUP_TOPIC).otherwise(EVENT_TOPIC)


def parse_requests(requests: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Add each body's ``fields`` and ``topic``, the arrival time ``ts``, and a ``reason`` if it is malformed.

    Only the arrival time is trusted, because device clocks are often wrong.
    """
    record, body = F.col("_record"), F.col("body")
    reason = (
        F.when(record.isNotNull(), None)
        .when(body.isNull() | body.rlike(r"\A\s*\z"), "empty_body")
        .when(body.rlike(r"\A\s*\{"), "malformed_json")
        .otherwise("not_an_object")
    )
    json_fields = sorted({"type", *map(sent_name, fields)})
    return requests.withColumn("_record", parse_object(body, json_fields)).select(
        *requests.columns,
        *[record[sent_name(name)].alias(name) for name in fields],
        topic_for_log_type(record["type"]).alias("topic"),
        arrival_ms().alias("ts"),
        reason.alias("reason"),
    )


def filter_well_formed(parsed: DataFrame) -> DataFrame:
    """Return the parsed requests whose body is exactly one JSON object."""
    return parsed.filter(F.col("reason").isNull())


def filter_malformed(parsed: DataFrame) -> DataFrame:
    """Return the malformed requests with their raw body and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "request_id", "arrival_ts", "body", "reason"
    )


def stamp_requests(requests: DataFrame) -> DataFrame:
    """Parse requests and rewrite each well-formed body as single-line JSON, timestamped with its arrival time."""
    body = F.col("body")
    return parse_requests(requests).withColumn(
        "body",
        F.when(
            F.col("reason").isNull(), set_json_timestamp(body, F.col("ts"))
        ).otherwise(body),
    )


def to_topic_messages(stamped: DataFrame) -> DataFrame:
    """Convert each well-formed request from ``stamp_requests`` to a topic message with a ``log_date``."""
    return filter_well_formed(stamped).select(
        "topic",
        F.col("request_id").alias("msg_id"),
        F.lit(0).alias("row_pos"),
        "ts",
        F.col("body").alias("value"),
        day_of(F.col("ts")).alias("log_date"),
    )


def to_log_records(parsed: DataFrame, topic: str) -> DataFrame:
    """Return one topic's typed records, with date and hour, from requests parsed with that topic's fields."""
    return (
        filter_well_formed(parsed)
        .filter(F.col("topic") == topic)
        .select(
            "request_id",
            *LOG_FIELDS[topic],
            day_of(F.col("ts")).alias("log_date"),
            hour_of(F.col("ts")).alias("log_hour"),
            "ts",
        )
    )


def summarize_archive(lines: DataFrame) -> DataFrame:
    """Compute the line count, device count and time range per day and topic, using only the archived text."""
    record = F.col("record")
    logs = lines.select(
        parse_object(F.col("value"), ["type", "mid", "ts"]).alias("record")
    ).select(
        topic_for_log_type(record["type"]).alias("topic"),
        record["mid"].alias("mid"),
        record["ts"].cast("long").alias("ts"),
    )
    return logs.groupBy(day_of(F.col("ts")).alias("log_date"), "topic").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("mid").alias("devices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def profile_fields(requests: DataFrame) -> DataFrame:
    """Profile each topic's top-level fields: JSON types, frequency, and first and last dates seen."""
    # Append a null-field row to every request, so the per-topic totals are counted in the same pass.
    members = F.array_append(
        member_types(F.col("body")),
        F.lit(None).cast("struct<field:string,json_type:string>"),
    )
    counts = materialize(
        filter_well_formed(parse_requests(requests))
        .select("topic", "ts", F.inline(members))
        .groupBy("topic", "field", "json_type")
        .agg(
            F.count("*").alias("requests"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    totals = counts.filter(F.col("field").isNull()).select(
        "topic", F.col("requests").alias("total")
    )
    return (
        counts.filter(F.col("field").isNotNull())
        .join(totals, "topic")
        .select(
            "topic",
            "field",
            "json_type",
            "requests",
            (F.col("requests") / F.col("total")).alias("share"),
            day_of(F.col("first_ts")).alias("first_date"),
            day_of(F.col("last_ts")).alias("last_date"),
        )
    )
