"""Running a streaming job over stored history, from start to finish."""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import arrival_ms
from tillflow.operators.batches import compute_range_boundaries
from tillflow.session import replay_batch_count, shuffle_partitions
from tillflow.sources.files import Folder
from tillflow.sources.inputs import input_bytes, read_input
from tillflow.sources.scratch import new_scratch_folder
from tillflow.sources.topics import Topics
from tillflow.streaming.job import Job

_POLL_INTERVAL = "100 milliseconds"


def _write_slices(
    data_dir: str, inputs: Sequence[str], wanted: int, files: int, folder: Folder
) -> int:
    """Copy the inputs to ``<name>/slice=<n>``, cut at the same times of arrival. Return the number of slices.

    The change log arrives in the order of its positions, whatever its statement times. A slice is written
    as about so many ``files`` of equal size, since each file will be unpacked and worked off by a single task.
    """
    tables = {}
    for name in inputs:
        rows = read_input(folder.spark, data_dir, name)
        tables[name] = rows.withColumn(
            "at", arrival_ms() if "arrival_ts" in rows.columns else F.col("seq")
        )
    times = reduce(DataFrame.union, [rows.select("at") for rows in tables.values()])
    cuts = compute_range_boundaries(times, "at", wanted) or [0]
    slicer = Bucketizer(
        splits=[-math.inf, *cuts, math.inf], inputCol="at", outputCol="slice"
    )
    for name, rows in tables.items():
        # The first column is the message's id. It spreads a burst that arrived in one instant.
        dealt = rows.repartitionByRange(wanted * files, "at", rows.columns[0])
        sliced = (
            slicer.transform(dealt)
            .drop("at")
            .withColumn("slice", F.col("slice").cast("int"))
        )
        sliced.write.partitionBy("slice").parquet(
            (folder / name).path, compression="zstd"
        )
    return len(cuts) + 1


def replay(
    spark: SparkSession,
    data_dir: str,
    define: Callable[..., None],
    *inputs: str,
    topics: Topics | None = None,
    within: Folder | None = None,
    **options: object,
) -> Folder:
    """Run ``define(job, *streams, **options)`` over whole input tables, and return the store that it filled.

    Stored rows are in no particular order. History that fits one micro-batch is read where it lies.
    Longer history is fed in slices, by time of arrival, to one running job, whose state thus stays as
    small as it would have been live. A final run takes the last slice and closes all windows.
    Everything is written ``within`` a folder, by default a new one in scratch space.
    """
    scratch = within or new_scratch_folder(spark, define.__name__)
    store = scratch / "store"
    progress = scratch / "progress"
    # Batches are sized by the cores, and stateful stages cannot merge surplus partitions at run time.
    partitions = min(
        shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    new_job = partial(
        Job,
        spark,
        output=store.path,
        progress=progress.path,
        topics=topics,
        partitions=partitions,
    )

    wanted = replay_batch_count(
        spark, sum(input_bytes(spark, data_dir, name) for name in inputs)
    )
    if wanted <= 1:
        new_job(data_dir, final=True).run(define, *inputs, **options)
        return store

    *earlier, last = range(
        _write_slices(data_dir, inputs, wanted, partitions, scratch / "slices")
    )
    inbox = scratch / "inbox"
    tables = {name: (inbox / f"{name}.parquet").create() for name in inputs}

    def deliver(number: int) -> None:
        for name, table in tables.items():
            if (files := scratch / f"slices/{name}/slice={number}").exists():
                files.move_to(table / str(number))

    with new_job(inbox.path, interval=_POLL_INTERVAL) as job:
        define(job, *map(job.stream, inputs), **options)
        for number in earlier:
            deliver(number)
            job.catch_up()
        job.stop()
    deliver(last)
    new_job(inbox.path, final=True).run(define, *inputs, **options)
    return store
