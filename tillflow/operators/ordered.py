"""Skew-tolerant running aggregates over the ordered rows of each key.

A standard window sends all rows of a key to one task. Here, a hot key is split into contiguous
range buckets. Each bucket is its own window partition, and its results are combined with partial
aggregates from the other buckets (one row each). Results are exact; the split points only affect
how the work is distributed.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero
from tillflow.session import piece_rows
from tillflow.sources.scratch import materialize_with_count

# Bounds both broadcast tables below: at most this many split points, and twice as many buckets.
MAX_SPLIT_POINTS = 16_384
_SAMPLES_PER_BUCKET = 32


class RunningAggregate(NamedTuple):
    """An aggregate over a key's preceding or following rows, excluding the current row."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False

    def over(
        self, value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Apply this aggregate to ``value`` as a window function."""
        sort_cols = [
            F.desc(name) if self.looks_ahead else F.asc(name) for name in order_by
        ]
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(value).over(window)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum ``value`` over the preceding rows, or return 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local_sum, offset: coalesce_zero(local_sum) + coalesce_zero(offset),
    )


def rows_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over the preceding rows. Acts as ``lag`` for a struct that starts with the sort columns."""
    return RunningAggregate(value, F.max, F.greatest)


def max_after(value: Column | str) -> RunningAggregate:
    """Take the maximum over the following rows."""
    return RunningAggregate(value, F.max, F.greatest, looks_ahead=True)


def min_after(value: Column | str) -> RunningAggregate:
    """Take the minimum over the following rows."""
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def _with_range_bucket(
    rows: DataFrame, row_count: int, num_splits: int, order_by: Sequence[str]
) -> DataFrame:
    """Add ``_piece``, the range bucket index in sort order, and ``_is_cut``, which flags hot keys that were split."""
    sort_key = F.struct(*order_by)
    sample_size = num_splits * _SAMPLES_PER_BUCKET
    samples = (
        rows.select(
            "_key",
            sort_key.alias("at"),
            F.pmod(F.xxhash64("_key", sort_key), row_count).alias("draw"),
        )
        .filter(F.col("draw") < sample_size)
        .orderBy("draw", "_key", "at")
        .limit(sample_size)
    )
    boundaries = F.filter(
        F.sort_array(F.collect_list("at")),
        lambda _, index: (index + 1) % _SAMPLES_PER_BUCKET == 0,
    )
    split_points = (
        samples.groupBy("_key")
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )

    # Unroll the binary search into projections so it stays in codegen and never copies the split point array.
    bucket = F.col("_piece")
    bucketed = rows.join(F.broadcast(split_points), "_key", "left").withColumn(
        "_piece", F.lit(0)
    )
    for bit in reversed(range(num_splits.bit_length())):
        is_after_split = F.get("_cuts", bucket + (2**bit - 1)) < sort_key
        bucketed = bucketed.withColumn(
            "_piece", bucket + F.when(is_after_split, 2**bit).otherwise(0)
        )
    return bucketed.withColumn("_is_cut", F.col("_cuts").isNotNull()).drop("_cuts")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns`` per key, in ascending ``order_by`` order. Null is a valid key.

    If ``keys`` is empty, all rows form one group. The input is eagerly materialized to scratch
    storage because it is read up to three times.
    """
    if not keys:
        return with_running_aggregates(
            rows.withColumn("_all", F.lit(0)), ["_all"], order_by, **columns
        ).drop("_all")
    rows, row_count = materialize_with_count(rows)
    num_splits = min(row_count // piece_rows(rows.sparkSession), MAX_SPLIT_POINTS)
    if not num_splits:
        return rows.withColumns(
            {
                name: agg.combine(agg.over(agg.value, keys, order_by), F.lit(None))
                for name, agg in columns.items()
            }
        )

    bucket_keys = ["_key", "_piece"]
    bucketed = _with_range_bucket(
        rows.withColumn("_key", F.struct(*keys)), row_count, num_splits, order_by
    )
    partial_aggs = (
        bucketed.filter("_is_cut")
        .groupBy(*bucket_keys)
        .agg(*[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()])
    )
    cross_bucket_aggs = partial_aggs.select(
        *bucket_keys,
        F.struct(
            *[
                agg.over(name, ["_key"], ["_piece"]).alias(name)
                for name, agg in columns.items()
            ]
        ).alias("_rest"),
    )
    return (
        bucketed.withColumns(
            {
                name: agg.over(agg.value, bucket_keys, order_by)
                for name, agg in columns.items()
            }
        )
        .join(F.broadcast(cross_bucket_aggs), bucket_keys, "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_rest")[name])
                for name, agg in columns.items()
            }
        )
        .select(*rows.columns, *columns)
    )
