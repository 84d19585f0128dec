"""SparkSession creation and configuration helpers."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KAFKA_SERVERS = "spark.tillflow.kafkaServers"
PIECE_ROWS = "spark.tillflow.pieceRows"
REPLAY_BATCH_BYTES = "spark.tillflow.replayBatchBytes"
REPLAY_MIN_BATCHES = "spark.tillflow.replayMinBatches"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# RocksDB keeps streaming state off-heap, and changelog checkpointing writes only state changes.
RECOMMENDED_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "tillflow") -> SparkSession:
    """Return the active session unchanged, or create one with the recommended settings as defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    local_settings = (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    for key, value in (RECOMMENDED_SETTINGS | local_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def piece_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key in an ordered computation."""
    return int(spark.conf.get(PIECE_ROWS, "100000"))


def replay_batch_count(spark: SparkSession, input_bytes: int) -> int:
    """Return the number of micro-batches for a replay. The default batch size is 16 MiB per core."""
    batch_bytes = int(
        spark.conf.get(
            REPLAY_BATCH_BYTES, str(spark.sparkContext.defaultParallelism * 16 * 2**20)
        )
    )
    return max(
        math.ceil(input_bytes / batch_bytes),
        int(spark.conf.get(REPLAY_MIN_BATCHES, "1")),
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small but compute-intensive DataFrame, since Spark sizes tasks by bytes alone."""
    return rows.repartition(
        shuffle_partitions(rows.sparkSession), F.xxhash64(*rows.columns)
    )


@contextmanager
def in_background(spark: SparkSession, action: Callable[[], Any]) -> Iterator[Future]:
    """Run a Spark action on a background thread and wait for it when the ``with`` block exits."""
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(
    spark: SparkSession,
    first_action: Callable[[], Any],
    *other_actions: Callable[[], Any],
) -> list[Any]:
    """Run independent Spark actions concurrently so that none is blocked by another's straggler tasks."""
    with ExitStack() as stack:
        futures = [
            stack.enter_context(in_background(spark, action))
            for action in other_actions
        ]
        return [first_action(), *(future.result() for future in futures)]
