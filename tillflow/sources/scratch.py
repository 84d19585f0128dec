"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the optimizer
a true size to plan the next join with.
"""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.session import is_local, session_settings, shuffle_partitions
from tillflow.sources.files import Folder, TemporaryFolder

_SETTING = "spark.checkpoint.dir"

# Maps each materialized DataFrame to the temporary folder that backs it.
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillflow-")


def _shared_root(spark: SparkSession) -> Folder:
    root = spark.conf.get(_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root and not is_local(spark):
        raise RuntimeError(f"set {_SETTING} to a folder that every executor can reach")
    return Folder(spark, root or _create_local_temp_dir()) / "tillflow"


def new_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Return a unique path in shared storage. Its contents are not cleaned up automatically."""
    return _shared_root(spark) / f"{purpose}-{uuid4().hex}"


def _register_folder(materialized_df: DataFrame, folder: TemporaryFolder) -> DataFrame:
    folder.remove_when_application_ends()
    _folders[materialized_df] = folder
    _scoped_folders.get([]).append(folder)
    return materialized_df


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. The files are deleted when the application ends."""
    spark = rows.sparkSession
    folder = TemporaryFolder(_shared_root(spark), "rows")
    rows.write.parquet(folder.path, partitionBy=partition_by or None)
    return _register_folder(spark.read.schema(rows.schema).parquet(folder.path), folder)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like ``materialize``, but also return an aggregate metric observed during the same write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count."""
    return materialize_with_metric(rows, F.count("*"))


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets used by ``materialize_bucketed``."""
    return min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like ``materialize``, but bucket by ``key`` so that grouping or joining on it does not shuffle the result.

    Each task writes one file per bucket it has rows for, so the input should already be partitioned by ``key``.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(_shared_root(spark), "buckets")
    table_name = f"tillflow_scratch_{uuid4().hex}"
    rows.write.bucketBy(bucket_count(spark), key).saveAsTable(
        table_name, format="parquet", path=folder.path
    )
    # Spark only reads bucketing metadata from the catalog. Once it is in the plan, the table can be dropped.
    materialized_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return _register_folder(materialized_df, folder)


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that are no longer needed."""
    for df in materialized_dfs:
        _folders.pop(df).remove()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete everything materialized inside the ``with`` block on exit."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def minimize_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the ``with`` block, compress Parquet output with zstd and clean up shuffle files after each job."""
    settings = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    return session_settings(spark, settings)
