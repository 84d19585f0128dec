"""Skew-resistant joins for data where one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import floor_div
from tillflow.operators.ordered import max_after, max_before, with_running_aggregates

# The Bloom filter has at most 2^19 64-bit words, and each key sets four bits in one word.
_FILTER_WORD_BITS = 19
_BITS_PER_KEY = 4


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution broadcasts a side that is small at runtime, and otherwise splits skewed
    partitions. But it can split them only if both sides come straight from a shuffle and nothing
    downstream relies on the join's partitioning. That fails when ``lookup_df`` was just grouped
    by the join key. Joining on a hash of the key as well makes both conditions hold.
    """
    key_hash = F.hash(*on)
    return (
        df.withColumn("_route", key_hash)
        .join(lookup_df.withColumn("_route", key_hash), [*on, "_route"], how)
        .drop("_route")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large table to the rows whose key occurs in ``keys_df``. Null keys never match.

    A plain semi-join shuffles the whole table, and a stream would repeat that for every micro-batch. Here a
    broadcast Bloom filter of bounded size drops nearly all non-matching rows before the shuffle. The semi-join
    that follows is exact, regardless of the number of keys.
    """
    keys = keys_df.select(*[F.col(name).cast(df.schema[name].dataType) for name in on])
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    bit_positions = [
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_marks")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_marks")) == mask
    )
    return join_lookup(
        df.join(F.broadcast(bloom_filter), might_contain, "left_semi"),
        keys.distinct(),
        on,
        "left_semi",
    )


def join_as_of(
    df: DataFrame, history: DataFrame, on: str, time_column: str, value_column: str
) -> DataFrame:
    """Add to each row the maximum ``value_column`` among its key's history entries at or before its time.

    Both sides must have ``on`` and ``time_column``. They are unioned into one timeline per key, which
    avoids joining each row to its key's entire history. Null keys never match.
    """
    history_rows = history.filter(F.col(on).isNotNull()).select(
        on,
        time_column,
        value_column,
        F.lit(False).alias("_asks"),
        F.xxhash64(value_column).alias("_spread"),
    )
    probe_rows = df.withColumns(
        {"_asks": F.lit(True), "_spread": F.xxhash64(*df.columns)}
    )
    timeline = probe_rows.unionByName(history_rows, allowMissingColumns=True)
    with_max = with_running_aggregates(
        timeline,
        [on],
        [time_column, "_asks", "_spread"],
        _answer=max_before(value_column),
    )
    return with_max.filter("_asks").select(
        *df.columns, F.col("_answer").alias(value_column)
    )


def join_nearby(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    time_column: str,
    value_column: str,
    tolerance: int,
) -> DataFrame:
    """Add to each row its key's maximum ``value_column`` within ``tolerance`` of its time, dropping unmatched rows.

    Time is split into buckets as wide as a row's range. Each range then covers the end of one bucket and
    the start of the next, so two running maxima give the result without a pairwise range join.
    """
    bucket_width = 2 * tolerance + 1
    lookup_rows = lookup_df.select(
        on, value_column, time_column, F.explode(F.lit([0, 1])).alias("_ahead")
    )
    probe_rows = df.withColumn("_spread", F.xxhash64(*df.columns))
    shifted_time = F.col(time_column) - F.coalesce(
        F.col("_ahead") * bucket_width, F.lit(tolerance)
    )
    timeline = probe_rows.unionByName(
        lookup_rows, allowMissingColumns=True
    ).withColumns(
        {
            "_block": floor_div(shifted_time, bucket_width),
            "_offset": F.pmod(shifted_time, bucket_width),
        }
    )
    # At equal offsets, probe rows sort before lookup rows because their ``_ahead`` is null.
    with_max = with_running_aggregates(
        timeline,
        [on, "_block"],
        ["_offset", "_ahead", "_spread"],
        _in_own=max_after(F.when(F.col("_ahead") == 0, F.col(value_column))),
        _in_next=max_before(F.when(F.col("_ahead") == 1, F.col(value_column))),
    )
    result = with_max.filter(F.col("_ahead").isNull()).withColumn(
        value_column, F.greatest("_in_own", "_in_next")
    )
    return result.filter(F.col(value_column).isNotNull()).select(
        *df.columns, value_column
    )
