"""Queries that ingest, decode, archive and audit the raw feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.batch.feeds import decode_logs, rebuild_archive, split_rejects
from tillflow.functions.json_text import parse_object
from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import day_of
from tillflow.operators import changes, logs
from tillflow.operators.monitoring import summarize_arrival_lag
from tillflow.operators.sketches import find_frequent_values
from tillflow.plans.common import AGE_REFERENCE_DATE
from tillflow.schemas import EVENT_TOPIC, MESSAGE_SCHEMAS, STARTUP_TOPIC
from tillflow.session import KAFKA_SERVERS
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import new_scratch_folder
from tillflow.sources.topics import FolderTopics, KafkaTopics
from tillflow.streaming.events import ACTION_COLUMNS, keep_distinct_actions
from tillflow.streaming.flows import relay_feeds
from tillflow.streaming.ingest import forward_changes, ingest_logs
from tillflow.streaming.replay import replay


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw logs and return the timestamped messages on the startup and event topics."""
    messages = FolderTopics(
        replay(spark, data_dir, ingest_logs, "collector_log")
    ).read()
    return messages.withColumn("record", parse_object(F.col("value"), ["mid"])).select(
        F.col("msg_id").alias("request_id"),
        "topic",
        day_of(F.col("ts")).alias("log_date"),
        "ts",
        "record.mid",
        F.col("value").alias("message"),
    )


def change_fanout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the CDC log and return the messages on the order, order line and user topics."""
    messages = FolderTopics(
        replay(spark, data_dir, forward_changes, "change_log")
    ).read()
    return messages.withColumn("record", parse_object(F.col("value"), ["id"])).select(
        F.col("msg_id").alias("seq"),
        "row_pos",
        "topic",
        "ts",
        "record.id",
        F.col("value").alias("message"),
    )


def live_topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay both raw feeds to the four serving jobs and report delivered messages and stored rows per job and topic.

    Uses Kafka if ``spark.tillflow.kafkaServers`` is set, and file-backed topics otherwise.
    """
    servers = spark.conf.get(KAFKA_SERVERS, None)
    topics = KafkaTopics(spark, servers) if servers else None
    store = replay(
        spark,
        data_dir,
        relay_feeds,
        "collector_log",
        "change_log",
        topics=topics,
        ages_on=AGE_REFERENCE_DATE,
    )
    subscriptions = {
        layouts.DAILY_ACTIVE: [STARTUP_TOPIC],
        layouts.ALERTS: [EVENT_TOPIC],
        layouts.ORDERS: ["order_info"],
        layouts.SALE_DETAILS: ["order_info", "order_detail", "user_info"],
    }
    job_row_counts = [
        layout.at(store)
        .read()
        .agg(F.count("*").alias("stored_rows"))
        .select(
            F.lit(layout.name).alias("job"),
            F.explode(F.lit(topic_names)).alias("topic"),
            "stored_rows",
        )
        for layout, topic_names in subscriptions.items()
    ]
    message_counts = (
        layouts.TOPIC_TRAFFIC.at(store)
        .read()
        .groupBy("topic")
        .agg(F.sum("messages").alias("messages"))
    )
    return (
        reduce(DataFrame.union, job_row_counts)
        .join(message_counts, "topic", "left")
        .select(
            "job", "topic", coalesce_zero("messages").alias("messages"), "stored_rows"
        )
    )


def startup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw startup logs into typed records with date and hour columns."""
    store = new_scratch_folder(spark, "startup_decode")
    return decode_logs(
        store, read_input(spark, data_dir, "collector_log"), STARTUP_TOPIC
    )


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw event logs into typed records with date and hour columns."""
    store = new_scratch_folder(spark, "event_decode")
    return decode_logs(store, read_input(spark, data_dir, "collector_log"), EVENT_TOPIC)


def archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily raw log archive, read it back and summarize it by day and topic."""
    store = new_scratch_folder(spark, "archive_replay")
    return logs.summarize_archive(
        rebuild_archive(store, read_input(spark, data_dir, "collector_log"))
    )


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the app logs, including when each was first seen."""
    return logs.profile_fields(read_input(spark, data_dir, "collector_log"))


def change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forwarded, dropped and duplicate CDC entries by table and operation."""
    return changes.audit_change_log(read_input(spark, data_dir, "change_log"))


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected messages from all five topics with their rejection reasons."""
    sources = {name: read_input(spark, data_dir, name) for name in MESSAGE_SCHEMAS}
    return split_rejects(new_scratch_folder(spark, "reject_report"), sources)


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize daily arrival lag on the startup and event topics."""
    return summarize_arrival_lag(
        {
            name: read_input(spark, data_dir, name)
            for name in ("startup_log", "event_log")
        }
    )


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated actions, excluding late arrivals."""
    store = replay(spark, data_dir, keep_distinct_actions, "event_log")
    return layouts.ACTIONS.at(store).read().select(*ACTION_COLUMNS)


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices, accounts and items that appear in at least 1% of events."""
    return find_frequent_values(
        read_input(spark, data_dir, "event_log"), ["mid", "uid", "itemid"]
    )
