"""Metrics for the shop's dashboard, for one day or for every day with data."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import cast_money_total, percent_change
from tillflow.functions.times import all_hours

# The dashboard's tiles, in display order: metric id and caption.
TILES = {"dau": "新增日活", "new_add": "新增设备数", "order_amount": "新增交易额"}
HOURLY_METRICS = ("dau", "order_amount")


def _aggregate_metric(
    df: DataFrame, metric: str, agg_expr: Column, **period_columns: str
) -> DataFrame:
    group_keys = [F.col(column).alias(name) for name, column in period_columns.items()]
    return (
        df.groupBy(*group_keys)
        .agg(cast_money_total(agg_expr).alias("value"))
        .withColumn("metric", F.lit(metric))
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _filter_to_lookback(
    metrics: DataFrame, day: date | None, days_before: int = 0
) -> DataFrame:
    """Filter to ``day`` and the preceding ``days_before`` days. A placeholder row keeps ``day`` even without data."""
    if day is None:
        return metrics
    placeholder = metrics.sparkSession.range(1, numPartitions=1).select(
        F.lit(day).alias("dt")
    )
    return _union_by_name(
        metrics.filter(F.col("dt").between(day - timedelta(days_before), day)),
        placeholder,
    )


def build_daily_metrics(
    daily_active: DataFrame, new_devices: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build (dt, value, metric) rows for the tiles from daily active devices, (first_date, devices) and orders."""
    return _union_by_name(
        _aggregate_metric(daily_active, "dau", F.count("*"), dt="log_date"),
        _aggregate_metric(new_devices, "new_add", F.sum("devices"), dt="first_date"),
        _aggregate_metric(
            orders, "order_amount", F.sum("total_amount"), dt="create_date"
        ),
    )


def build_hourly_metrics(daily_active: DataFrame, orders: DataFrame) -> DataFrame:
    """Build (dt, hour, value, metric) rows. A device is counted in the hour of its first startup of the day."""
    return _union_by_name(
        _aggregate_metric(
            daily_active, "dau", F.count("*"), dt="log_date", hour="log_hour"
        ),
        _aggregate_metric(
            orders,
            "order_amount",
            F.sum("total_amount"),
            dt="create_date",
            hour="create_hour",
        ),
    )


def tiles(metrics: DataFrame, day: date | None = None) -> DataFrame:
    """Build each day's three tiles from the output of ``build_daily_metrics``. Missing metrics default to 0."""
    tile_structs = [
        F.struct(
            F.lit(metric).alias("id"),
            F.lit(position).alias("pos"),
            F.lit(caption).alias("name"),
            cast_money_total(
                F.max(F.when(F.col("metric") == metric, F.col("value")))
            ).alias("value"),
        )
        for position, (metric, caption) in enumerate(TILES.items(), start=1)
    ]
    return (
        _filter_to_lookback(metrics, day)
        .groupBy("dt")
        .agg(F.array(*tile_structs).alias("tiles"))
        .select("dt", F.inline("tiles"))
    )


def tiles_to_json(df: DataFrame) -> DataFrame:
    """Serialize each day's ``tiles`` as one JSON array, in display order."""
    sorted_tiles = F.sort_array(
        F.collect_list(F.struct("pos", F.struct("id", "name", "value").alias("tile")))
    )
    return df.groupBy("dt").agg(F.to_json(sorted_tiles["tile"]).alias("value"))


def _with_previous_day(metrics: DataFrame) -> DataFrame:
    """Return one row per day with data, with arrays of its metrics (``today``) and the prior day's (``yesterday``)."""
    metric_struct = F.struct(*[name for name in metrics.columns if name != "dt"])
    return (
        metrics.withColumn("days_ago", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("dt", F.col("days_ago")).alias("dt"))
        .agg(
            F.collect_list(F.when(F.col("days_ago") == 0, metric_struct)).alias(
                "today"
            ),
            F.collect_list(F.when(F.col("days_ago") == 1, metric_struct)).alias(
                "yesterday"
            ),
        )
        .filter(F.size("today") > 0)
    )


def _matching_entries(array_column: str, key_column: str) -> Column:
    """Filter an array of structs to the entries whose ``key_column`` field equals the row's ``key_column``."""
    return F.filter(array_column, lambda entry: entry[key_column] == F.col(key_column))


def _lookup_value(array_column: str, key_column: str) -> Column:
    return cast_money_total(
        F.get(_matching_entries(array_column, key_column), 0)["value"]
    ).alias(array_column)


def hourly_comparison(
    metrics: DataFrame, metric: str | None = None, day: date | None = None
) -> DataFrame:
    """Return each metric's (hour, value) arrays for each day and the day before, from ``build_hourly_metrics``."""
    if metric is not None and metric not in HOURLY_METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose from {', '.join(HOURLY_METRICS)}"
        )
    if metric and day:
        metrics = metrics.filter(F.col("metric") == metric)

    def build_series(array_column: str) -> Column:
        points = F.transform(
            _matching_entries(array_column, "metric"),
            lambda entry: entry.dropFields("metric"),
        )
        return F.sort_array(points).alias(array_column)

    comparison = (
        _with_previous_day(_filter_to_lookback(metrics, day, days_before=1))
        .withColumn(
            "metric", F.explode(F.lit([metric] if metric else list(HOURLY_METRICS)))
        )
        .select("metric", "dt", build_series("today"), build_series("yesterday"))
    )
    return comparison.filter(F.col("dt") == day) if day else comparison


def hourly_comparison_to_json(comparison: DataFrame) -> DataFrame:
    """Serialize each ``hourly_comparison`` row as JSON, with both days as objects mapping hour to value."""
    hourly_maps = [
        F.map_from_entries(name).alias(name) for name in ("today", "yesterday")
    ]
    return comparison.select(
        F.to_json(F.struct("metric", "dt", *hourly_maps)).alias("value")
    )


def build_chart_series(comparison: DataFrame) -> DataFrame:
    """Explode each ``hourly_comparison`` row into 24 hourly rows, filling missing hours with 0."""
    return comparison.withColumn("hour", F.explode(all_hours())).select(
        "metric",
        "dt",
        "hour",
        _lookup_value("today", "hour"),
        _lookup_value("yesterday", "hour"),
    )


def day_over_day_changes(metrics: DataFrame, startups: DataFrame) -> DataFrame:
    """Compute the day-over-day percent change in each tile metric and in launches (``startups`` per ``log_date``)."""
    launches = _aggregate_metric(startups, "launches", F.count("*"), dt="log_date")
    return (
        _with_previous_day(_union_by_name(metrics, launches))
        .withColumn("metric", F.explode(F.lit([*TILES, "launches"])))
        .select(
            "dt",
            "metric",
            _lookup_value("today", "metric"),
            _lookup_value("yesterday", "metric"),
        )
        .withColumn("change_pct", percent_change(F.col("today"), F.col("yesterday")))
    )
