"""Queries that train a model, holding out the most recent days for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.models.abuse import score_devices
from tillflow.models.forecast import forecast_launches
from tillflow.models.recommendations import recommend
from tillflow.models.returns import predict_returns
from tillflow.models.segments import assign_segments, fit_segments
from tillflow.operators.activity import with_log_date_and_hour
from tillflow.operators.users import buyer_totals
from tillflow.plans.common import load_daily_active, load_orders, load_sales
from tillflow.sources.inputs import read_input, read_inputs
from tillflow.sources.scratch import new_scratch_folder


def coupon_abuse_model(
    spark: SparkSession, data_dir: str, test_from: date = date(2024, 1, 28)
) -> DataFrame:
    """Score each device for coupon abuse with a model trained on analyst labels."""
    events, reviews = read_inputs(spark, data_dir, "event_log", "device_reviews")
    return score_devices(
        new_scratch_folder(spark, "coupon_abuse"), events, reviews, test_from
    )


def device_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 15)
) -> DataFrame:
    """Predict each device's probability of launching the app in the week starting at the cutoff."""
    return predict_returns(
        new_scratch_folder(spark, "device_return"),
        load_daily_active(spark, data_dir),
        cutoff,
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    store = new_scratch_folder(spark, "buyer_segments")
    buyers = buyer_totals(load_orders(spark, data_dir))
    fit_segments(store, buyers)
    return assign_segments(store, buyers)


def sku_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 18)
) -> DataFrame:
    """Recommend ten products per buyer, excluding those they had purchased by the cutoff."""
    return recommend(
        new_scratch_folder(spark, "recommendations"),
        load_sales(spark, data_dir),
        cutoff,
    )


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 19)
) -> DataFrame:
    """Forecast app launches per area and hour for the three days starting at the cutoff."""
    startups = with_log_date_and_hour(read_input(spark, data_dir, "startup_log"))
    return forecast_launches(
        new_scratch_folder(spark, "launch_forecast"), startups, cutoff
    )
