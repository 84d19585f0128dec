"""Approximate aggregations using bounded-size sketches, which tasks build locally and merge without shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.actions import is_view
from tillflow.operators.activity import with_log_date_and_hour
from tillflow.schemas import AMOUNT_TYPE

# 2^14 buckets give distinct counts a standard error of about 0.8%.
_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _PRECISION
    )


def estimate_activity(startups: DataFrame) -> DataFrame:
    """Count launches and estimate distinct devices and accounts per day and area. Supports streaming input."""
    return (
        with_log_date_and_hour(startups)
        .groupBy("log_date", "area")
        .agg(
            F.count("*").alias("launches"),
            F.hll_sketch_estimate(distinct_sketch("mid")).alias("devices"),
            F.hll_sketch_estimate(distinct_sketch("uid")).alias("accounts"),
        )
    )


def daily_device_sketches(startups: DataFrame) -> DataFrame:
    """Return the launch count and a distinct-device sketch per day and install channel."""
    return (
        with_log_date_and_hour(startups)
        .groupBy("log_date", "ch")
        .agg(F.count("*").alias("launches"), distinct_sketch("mid").alias("sketch"))
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into launch and device counts per channel by day, week (starting Monday) and overall."""
    day = F.col("log_date")
    period_starts = {
        "day": day,
        "week": F.date_sub(day, F.weekday(day)),
        "all": daily_sketches.select(F.min(day)).scalar(),
    }
    return (
        daily_sketches.withColumns(period_starts)
        .unpivot(
            ["ch", "launches", "sketch"], list(period_starts), "grain", "period_start"
        )
        .groupBy("grain", "period_start", "ch")
        .agg(
            F.sum("launches").alias("launches"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices"),
        )
    )


def amount_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily order amount percentiles, with a rank error of at most 0.01% of the day's order count."""
    cents = (F.col("total_amount") * 100).cast("long")
    estimates = F.percentile_approx(
        cents, [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        orders.groupBy(F.col("create_date").alias("dt"))
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("cents"),
        )
        .select("dt", "order_count", F.explode("cents").alias("pct", "cents"))
        .select(
            "dt",
            "pct",
            "order_count",
            (F.col("cents").cast("decimal(18,0)") / 100)
            .cast(AMOUNT_TYPE)
            .alias("amount"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values that make up at least ``share`` of a column, in one pass using frequent-items sketches.

    The frequency error is less than ``share / 4``, so filtering at ``0.75 * share`` gives no false
    negatives and returns no value with a true frequency below ``share / 2``.
    """
    top_k = F.lit(round(2 / share))
    max_items_tracked = F.lit(round(20 / share))
    # Aggregate in two stages so that no single task receives every partition's sketch.
    salt = F.pmod(F.spark_partition_id(), F.lit(256)).alias("lane")
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        df.select(*columns, salt)
        .unpivot("lane", list(columns), "field", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("field", "lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
        .groupBy("field")
        .agg(
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("total").alias("total"),
        )
        .select("field", F.inline("top").alias("value", "estimate"), "total")
        .filter(F.col("estimate") >= 0.75 * share * F.col("total"))
    )


def estimate_audience_overlap(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate the union and intersection sizes of viewing devices for each pair of the ``top_n`` most viewed items.

    The broadcast table and the collected sketch list hold at most ``top_n`` entries, regardless of input size.
    """
    views = events.filter(
        is_view() & F.col("mid").isNotNull() & F.col("itemid").isNotNull()
    )
    top_items = (
        views.groupBy("itemid").count().orderBy(F.desc("count"), "itemid").limit(top_n)
    )
    audiences = (
        views.join(F.broadcast(top_items), "itemid", "left_semi")
        .groupBy("itemid")
        .agg(F.theta_sketch_agg(F.xxhash64("mid"), _PRECISION).alias("devices"))
        .agg(F.collect_list(F.struct("itemid", "devices")).alias("audiences"))
    )
    a, b = F.col("a"), F.col("b")
    union_size = F.theta_sketch_estimate(
        F.theta_union(a["devices"], b["devices"], _PRECISION)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection(a["devices"], b["devices"])
    )
    return (
        audiences.withColumn("a", F.explode("audiences"))
        .select(
            a,
            F.explode(
                F.filter("audiences", lambda other: other["itemid"] > a["itemid"])
            ).alias("b"),
        )
        .select(
            a["itemid"].alias("item_a"),
            b["itemid"].alias("item_b"),
            union_size.alias("either_devices"),
            F.least(intersection_size, union_size).alias("both_devices"),
        )
    )
