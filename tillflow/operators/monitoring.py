"""Feed monitoring: message arrival lag and traffic anomaly detection."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import SECOND_MS, all_hours, day_of
from tillflow.operators.joins import join_lookup
from tillflow.operators.ordered import sum_before, with_running_aggregates
from tillflow.operators.screening import LATE_AFTER_SECONDS, arrival_lag_ms

BASELINE_DAYS = 7


def summarize_arrival_lag(
    logs: Mapping[str, DataFrame], late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Compute early and late message counts and the exact p50, p99 and maximum lag per log source and day."""
    group_keys = ["source", "log_date"]
    lag_dfs = [
        log_df.select(
            F.lit(source).alias("source"),
            day_of(F.col("ts")).alias("log_date"),
            arrival_lag_ms().alias("lag"),
        )
        for source, log_df in logs.items()
    ]
    histogram = (
        reduce(DataFrame.unionByName, lag_dfs).groupBy(*group_keys, "lag").count()
    )
    cumulative_counts = with_running_aggregates(
        histogram, group_keys, ["lag"], faster=sum_before("count")
    )
    totals = cumulative_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("messages")
    )
    lag = F.col("lag")

    def count_messages_where(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("count"))))

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                (F.col("faster") + F.col("count")) * 100 >= F.col("messages") * percent,
                lag,
            )
        )

    return (
        join_lookup(cumulative_counts, totals, group_keys)
        .groupBy(*group_keys, "messages")
        .agg(
            count_messages_where(lag < 0).alias("early"),
            count_messages_where(lag > late_after_seconds * SECOND_MS).alias("late"),
            percentile(50).alias("p50_ms"),
            percentile(99).alias("p99_ms"),
            F.max(lag).alias("max_ms"),
        )
    )


def detect_hourly_anomalies(
    startups: DataFrame, orders: DataFrame, sensitivity: int = 5
) -> DataFrame:
    """Flag hourly startup and order counts that deviate from the same hour on the previous seven days.

    Uses the median and median absolute deviation so that one promotion day does not skew the next
    week's baseline. ``startups`` must already have ``log_date`` and ``log_hour``.
    """

    def count_by_hour(
        df: DataFrame, metric: str, date_col: str, hour_col: str
    ) -> DataFrame:
        return df.groupBy(
            F.lit(metric).alias("metric"),
            F.col(date_col).alias("dt"),
            F.col(hour_col).alias("hour"),
        ).count()

    def median(values: Column) -> Column:
        return F.sort_array(values)[BASELINE_DAYS // 2]

    same_hour_window = Window.partitionBy("metric", "hour").orderBy(F.unix_date("dt"))
    previous_counts = F.collect_list("actual").over(
        same_hour_window.rangeBetween(-BASELINE_DAYS, -1)
    )
    zero_padding = F.array_repeat(
        F.lit(0).cast("long"), BASELINE_DAYS - F.size(previous_counts)
    )
    deviation = F.abs(F.col("actual") - F.col("baseline"))
    return (
        count_by_hour(startups, "launches", "log_date", "log_hour")
        .unionByName(count_by_hour(orders, "orders", "create_date", "create_hour"))
        .groupBy("metric", "dt")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
                "by_hour"
            )
        )
        .withColumn("hour", F.explode(all_hours()))
        .withColumn("actual", coalesce_zero(F.try_element_at("by_hour", "hour")))
        .withColumns(
            {
                "history": F.concat(previous_counts, zero_padding),
                "first_day": F.min("dt").over(same_hour_window),
            }
        )
        .filter(F.datediff("dt", "first_day") >= BASELINE_DAYS)
        .withColumn("baseline", median(F.col("history")))
        .withColumn(
            "spread",
            median(
                F.transform("history", lambda count: F.abs(count - F.col("baseline")))
            ),
        )
        .withColumn(
            "is_anomaly", deviation > sensitivity * F.greatest("spread", F.lit(1))
        )
        .select("metric", "dt", "hour", "actual", "baseline", "spread", "is_anomaly")
    )
