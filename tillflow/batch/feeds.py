"""Batch jobs that process raw feeds and topic messages."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators import logs
from tillflow.operators.screening import filter_valid, filter_rejected
from tillflow.session import cached, run_concurrently
from tillflow.sources.files import Folder


def decode_logs(store: Folder, requests: DataFrame, topic: str) -> DataFrame:
    """Decode raw requests into a topic's typed records, then write and return them. Quarantine malformed bodies."""
    table = layouts.decoded_logs(topic).at(store)
    quarantine = layouts.quarantine("decode_logs", "collector_log").at(store)
    with cached(logs.parse_requests(requests, logs.LOG_FIELDS[topic])) as parsed:
        run_concurrently(
            store.spark,
            lambda: quarantine.replace(logs.filter_malformed(parsed)),
            lambda: table.replace(logs.to_log_records(parsed, topic)),
        )
    return table.read()


def rebuild_archive(store: Folder, requests: DataFrame) -> DataFrame:
    """Overwrite the archive partitions for the dates in ``requests`` and return the full archive."""
    archive = layouts.ARCHIVE.at(store)
    archive.replace(logs.to_topic_messages(logs.stamp_requests(requests)))
    return archive.read()


def split_rejects(store: Folder, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Write each source's valid and rejected messages to separate tables. Return the rejects with per-source counts."""

    def split_source(source: str, messages: DataFrame) -> DataFrame:
        quarantine = layouts.quarantine("split_rejects", source).at(store)
        valid_count = (
            layouts.accepted_messages(source)
            .at(store)
            .replace(filter_valid(messages, source))
        )
        rejected_count = quarantine.replace(filter_rejected(messages, source))
        return quarantine.read().select(
            F.lit(source).alias("source"),
            "msg_id",
            "reason",
            F.lit(valid_count + rejected_count).cast("long").alias("source_total"),
            F.lit(rejected_count).cast("long").alias("source_failed"),
        )

    reports = run_concurrently(
        store.spark, *[partial(split_source, *item) for item in sources.items()]
    )
    return reduce(DataFrame.unionByName, reports)
