"""Ingest the two raw feeds and publish them to the five topics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators import logs
from tillflow.operators.changes import RoutingConfig, build_change_messages
from tillflow.operators.messages import TOPIC_BY_SOURCE
from tillflow.sources.inputs import with_request_ids
from tillflow.sources.ranges import Ranges
from tillflow.streaming.job import Job


def ingest_logs(job: Job, requests: DataFrame) -> None:
    """Add the receive time to each app log, archive it by day, and publish it to the startup or event topic.

    Requests whose body is not exactly one JSON object are quarantined.
    """
    archive_table = layouts.ARCHIVE.at(job.store)
    quarantine_table = layouts.quarantine("ingest_logs", "collector_log").at(job.store)

    def quarantine_malformed(parsed: DataFrame, batch: str) -> None:
        quarantine_table.append(logs.filter_malformed(parsed), batch)

    def archive(parsed: DataFrame, batch: str) -> None:
        archive_table.append(logs.to_topic_messages(parsed), batch)

    def publish(parsed: DataFrame, batch: str) -> None:
        job.topics.publish(logs.to_topic_messages(parsed), batch)

    def parse_requests(batch_df: DataFrame) -> DataFrame:
        return logs.stamp_requests(with_request_ids(batch_df))

    job.start(
        "ingest_logs",
        requests,
        quarantine_malformed,
        archive,
        publish,
        condense=parse_requests,
        ahead=True,
    )


def forward_changes(
    job: Job, entries: DataFrame, routing: RoutingConfig = RoutingConfig()
) -> None:
    """Publish each changed row of the CDC entries that match the routing rules, as JSON, to its table's topic.

    An entry may be redelivered at any time, so entries are deduplicated against a table of forwarded log
    positions. Positions increase over time, so the lookup reads only the few files near the batch's range.
    """
    forwarded_table = layouts.FORWARDED_ENTRIES.at(job.store)

    def publish(messages: DataFrame, batch: str) -> None:
        id_ranges = (
            Ranges.around(messages, "msg_id", digits=4)
            if forwarded_table.commits()
            else None
        )
        new_messages = messages.join(
            forwarded_table.read(id_ranges), "msg_id", "left_anti"
        )
        # Record the IDs last, so that a retry after a failure still treats the same entries as new.
        job.topics.publish(new_messages, batch)
        forwarded_table.append(new_messages.select("msg_id").distinct(), batch)

    job.start(
        "forward_changes",
        build_change_messages(entries, routing),
        publish,
        condense=DataFrame.distinct,
        ahead=True,
    )


def count_topic_traffic(job: Job, from_latest: bool = False) -> None:
    """Record each topic's message count and timestamp range per batch."""
    table = layouts.TOPIC_TRAFFIC.at(job.store)
    streams = [
        job.listen(topic, from_latest).select(F.lit(topic).alias("topic"), "ts")
        for topic in TOPIC_BY_SOURCE.values()
    ]

    def append_counts(messages: DataFrame, batch: str) -> None:
        counts = messages.groupBy("topic").agg(
            F.count("*").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        table.append(counts, batch)

    job.start("topic_traffic", reduce(DataFrame.union, streams), append_counts)
