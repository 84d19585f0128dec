"""Forecast app launches per area and hour.

Counts for a single area, date and hour are too noisy to extrapolate directly. The forecast is instead a
product of three pooled estimates: the daily total, the area's share of that total, and the hour's share
within the area. All three are robust to outlier days such as promotions.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import all_hours
from tillflow.models.quality import report_quality
from tillflow.sources.files import Folder
from tillflow.sources.scratch import materialize

MODEL = "launch_forecast"

_FORECAST_KEYS = ["area", "log_date", "log_hour"]

# Exponential decay factor applied to an observation's weight for each week of age.
_WEEKLY_DECAY = 0.75

# Days above this multiple of the median daily launches are outliers, with an atypical hourly profile.
_OUTLIER_DAY_FACTOR = 1.5

# Smoothing prior: at this many launches, an area's hourly profile has the same weight as the global profile.
_HOURLY_PROFILE_PRIOR = 2_000


def _count_daily_launches(history: DataFrame) -> DataFrame:
    daily = history.groupBy("log_date").agg(F.sum("count").alias("launches"))
    return daily.withColumn(
        "is_ordinary",
        F.col("launches")
        <= _OUTLIER_DAY_FACTOR * daily.select(F.median("launches")).scalar(),
    )


def _forecast_daily_totals(
    history: DataFrame, cutoff: date, forecast_dates: list[date]
) -> DataFrame:
    """Forecast daily launches from non-outlier days on the same weekday.

    Observations are weighted by recency and extrapolated at the latest week-over-week growth rate.
    """
    day = F.col("log_date")
    launches = F.col("launches")
    daily = _count_daily_launches(history)
    lagged_daily = daily.select(
        F.date_add(day, 7).alias("log_date"), launches.alias("before")
    )
    last_week = daily.filter(day >= cutoff - timedelta(7)).join(
        lagged_daily, "log_date"
    )
    weekly_growth = last_week.select(
        F.coalesce(F.median(launches / F.col("before")), F.lit(1.0))
    ).scalar()
    lag_weeks = F.datediff("target", day) / 7
    weight = F.when(
        (lag_weeks == F.floor(lag_weeks)) & F.col("is_ordinary"),
        F.pow(_WEEKLY_DECAY, lag_weeks),
    )
    log_projection = F.log(launches) + lag_weeks * F.log(weekly_growth)
    weighted_geomean = F.exp(
        F.try_divide(F.sum(F.col("weight") * F.col("grown")), F.sum("weight"))
    )
    return (
        daily.withColumn("target", F.explode(F.lit(forecast_dates)))
        .select(
            F.col("target").alias("log_date"),
            launches,
            weight.alias("weight"),
            log_projection.alias("grown"),
        )
        .groupBy(day)
        .agg(F.coalesce(weighted_geomean, F.median(launches)).alias("day_total"))
    )


def _area_hour_shares(history: DataFrame) -> DataFrame:
    """Estimate the share of daily launches for each area and hour, excluding outlier days."""
    area_hour_counts = materialize(
        history.join(_count_daily_launches(history), "log_date")
        .groupBy("area", "log_hour")
        .agg(
            coalesce_zero(F.sum(F.when(F.col("is_ordinary"), F.col("count")))).alias(
                "in_cell"
            )
        )
    )
    grand_total = area_hour_counts.select(F.sum("in_cell")).scalar()
    hourly_totals = area_hour_counts.groupBy("log_hour").agg(
        F.sum("in_cell").alias("in_hour")
    )
    area_total = F.sum("in_cell").over(Window.partitionBy("area"))
    hourly_profile = (
        coalesce_zero("in_cell")
        + _HOURLY_PROFILE_PRIOR * coalesce_zero("in_hour") / F.col("everything")
    ) / (area_total + _HOURLY_PROFILE_PRIOR)
    return (
        area_hour_counts.select("area")
        .distinct()
        .select(
            "area",
            F.explode(all_hours()).alias("log_hour"),
            grand_total.alias("everything"),
        )
        .join(area_hour_counts, ["area", "log_hour"], "left")
        .join(hourly_totals, "log_hour", "left")
        .select(
            "area",
            "log_hour",
            (hourly_profile * area_total / F.col("everything")).alias("share"),
        )
    )


def forecast_launches(
    store: Folder, startups: DataFrame, cutoff: date, days_ahead: int = 3
) -> DataFrame:
    """Forecast hourly launches per area from startups dated before ``cutoff``.

    The result includes the ``actual`` count and the ``last_week`` baseline for comparison.
    """
    counts = materialize(
        startups.filter(F.col("area").isNotNull()).groupBy(*_FORECAST_KEYS).count()
    )
    history = counts.filter(F.col("log_date") < cutoff)
    forecast_dates = [cutoff + timedelta(offset) for offset in range(days_ahead)]
    lagged_counts = counts.withColumn("log_date", F.date_add("log_date", 7))
    forecast = materialize(
        _area_hour_shares(history)
        .withColumn("log_date", F.explode(F.lit(forecast_dates)))
        .join(_forecast_daily_totals(history, cutoff, forecast_dates), "log_date")
        .join(counts.withColumnRenamed("count", "actual"), _FORECAST_KEYS, "left")
        .join(
            lagged_counts.withColumnRenamed("count", "last_week"),
            _FORECAST_KEYS,
            "left",
        )
        .fillna(0, ["actual", "last_week"])
        .select(
            *_FORECAST_KEYS,
            "actual",
            "last_week",
            F.round(F.col("day_total") * F.col("share"), 6).alias("forecast"),
        )
    )
    errors = (
        forecast.unpivot("actual", ["forecast", "last_week"], "predictor", "guess")
        .groupBy("predictor")
        .agg(F.sum((F.col("guess") - F.col("actual")) ** 2).alias("value"))
    )
    report_quality(store, MODEL, "squared_error", errors)
    return forecast
