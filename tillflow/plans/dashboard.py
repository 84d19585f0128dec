"""Queries for the dashboard's KPI tiles and charts."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.batch.answers import publish_daily_totals, publish_hourly_values
from tillflow.batch.backfill import backfill_dashboard_tables
from tillflow.operators import dashboard
from tillflow.operators.activity import with_log_date_and_hour, first_dates
from tillflow.operators.monitoring import detect_hourly_anomalies
from tillflow.plans.common import load_daily_active, load_orders
from tillflow.sources.files import Folder
from tillflow.sources.inputs import read_input, read_inputs
from tillflow.sources.scratch import new_scratch_folder


def _build_dashboard_store(spark: SparkSession, data_dir: str) -> Folder:
    store = new_scratch_folder(spark, "dashboard")
    backfill_dashboard_tables(
        store, *read_inputs(spark, data_dir, "startup_log", "order_info")
    )
    return store


def realtime_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily KPIs: active devices, new devices and order amount."""
    return publish_daily_totals(_build_dashboard_store(spark, data_dir))


def realtime_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly values per metric and day, alongside the previous day's values."""
    return publish_hourly_values(_build_dashboard_store(spark, data_dir))


def hourly_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 24-hour chart series for each day and the previous day."""
    metrics = dashboard.build_hourly_metrics(
        load_daily_active(spark, data_dir), load_orders(spark, data_dir)
    )
    return dashboard.build_chart_series(dashboard.hourly_comparison(metrics))


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day percentage change of each daily metric."""
    startups = with_log_date_and_hour(read_input(spark, data_dir, "startup_log"))
    new_devices = first_dates(startups).selectExpr("first_date", "1 AS devices")
    metrics = dashboard.build_daily_metrics(
        load_daily_active(spark, data_dir), new_devices, load_orders(spark, data_dir)
    )
    return dashboard.day_over_day_changes(metrics, startups)


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous hourly launch and order counts, using the same hour of the previous seven days as a baseline."""
    return detect_hourly_anomalies(
        with_log_date_and_hour(read_input(spark, data_dir, "startup_log")),
        load_orders(spark, data_dir),
    )
