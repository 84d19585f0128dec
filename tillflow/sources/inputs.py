"""Batch and streaming readers for input tables, each a single file or a folder of files.

A table is stored at ``<folder>/<name>.parquet``, or as JSON Lines at ``<folder>/<name>.json``. Raw app logs
may also be plain text at ``<folder>/collector_log.text``, with one request body per line. In that case,
the file modification time is used as the arrival timestamp.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillflow.schemas import INPUT_SCHEMAS
from tillflow.sources.files import Folder

_LINE_HASH = "line_hash"

# By default, Spark ignores new files that are more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def _resolve_file_name(spark: SparkSession, folder: str, name: str) -> str:
    formats = (
        ("parquet", "json", "text") if name == "collector_log" else ("parquet", "json")
    )
    candidates = [f"{name}.{file_format}" for file_format in formats]
    for candidate in candidates:
        if (Folder(spark, folder) / candidate).exists():
            return candidate
    raise FileNotFoundError(f"{folder} holds none of {', '.join(candidates)}")


def _load(
    reader: DataFrameReader | DataStreamReader, name: str, file_name: str, path: str
) -> DataFrame:
    file_format = file_name.rpartition(".")[2]
    reader = reader.format(file_format).option("recursiveFileLookup", True)
    if file_format != "text":
        return reader.schema(INPUT_SCHEMAS[name]).load(path, mode="FAILFAST")
    return reader.load(path).select(
        F.xxhash64("_metadata.file_path", "value").alias(_LINE_HASH),
        F.col("_metadata.file_modification_time").alias("arrival_ts"),
        F.col("value").alias("body"),
    )


def with_request_ids(df: DataFrame) -> DataFrame:
    """Derive a ``request_id`` for each plain-text line from its file path, content and occurrence number.

    Other inputs are returned unchanged. Occurrences cannot be counted on the stream itself, so streaming
    jobs apply this to each micro-batch, which always contains whole files.
    """
    if _LINE_HASH not in df.columns:
        return df
    numbered_df = (
        df.groupBy(*df.columns)
        .count()
        .withColumn("occurrence", F.explode(F.sequence(F.lit(1), "count")))
    )
    return numbered_df.select(
        F.xxhash64(_LINE_HASH, "occurrence").alias("request_id"), "arrival_ts", "body"
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that accepts new files of any age, with an optional file limit per micro-batch."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit_options)


def input_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Return the stored size of an input table in bytes."""
    return (Folder(spark, folder) / _resolve_file_name(spark, folder, name)).size()


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    file_name = _resolve_file_name(spark, folder, name)
    return with_request_ids(_load(spark.read, name, file_name, f"{folder}/{file_name}"))


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, folder, name) for name in names]


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing new files oldest first."""
    file_name = _resolve_file_name(spark, folder, name)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return _load(
        file_stream_reader(spark, files_per_batch),
        name,
        file_name,
        f"{folder}/{{{file_name}}}",
    )
