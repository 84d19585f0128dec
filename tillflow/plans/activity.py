"""Device activity queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import layouts
from tillflow.batch.repair import merge_startups
from tillflow.operators import activity, sketches
from tillflow.operators.screening import is_late
from tillflow.plans.common import load_daily_active
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import new_scratch_folder
from tillflow.streaming.activity import (
    keep_activity_estimates,
    keep_daily_active,
    keep_device_registry,
    keep_sessions,
)
from tillflow.streaming.flows import logs_to_daily_active
from tillflow.streaming.replay import replay


def dau_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices, in total and by hour of first startup."""
    return activity.active_by_hour(load_daily_active(spark, data_dir))


def dau_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily-active table written by the streaming job: the first startup per device and day."""
    store = replay(spark, data_dir, keep_daily_active, "startup_log")
    return layouts.DAILY_ACTIVE.at(store).read().drop("msg_id")


def raw_logs_to_dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices by hour of first startup, streaming end to end from raw requests."""
    store = replay(spark, data_dir, logs_to_daily_active, "collector_log")
    return activity.active_by_hour(layouts.DAILY_ACTIVE.at(store).read())


def new_devices_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device registry written by the streaming job: each device's earliest startup."""
    return (
        layouts.DEVICES.at(replay(spark, data_dir, keep_device_registry, "startup_log"))
        .read()
        .drop("msg_id")
    )


def dau_approx_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming estimates of distinct devices and accounts per day and area."""
    return layouts.ACTIVITY_ESTIMATES.at(
        replay(spark, data_dir, keep_activity_estimates, "startup_log")
    ).read()


def device_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's startups and actions, splitting on inactivity gaps longer than 30 minutes."""
    store = replay(spark, data_dir, keep_sessions, "startup_log", "event_log")
    return layouts.SESSIONS.at(store).read().drop("end_date")


def dau_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving startups into a daily-active table built from on-time ones and report the changes."""
    store = new_scratch_folder(spark, "dau_late_merge")
    startups = read_input(spark, data_dir, "startup_log")
    layouts.DAILY_ACTIVE.at(store).replace(
        activity.daily_active(startups.filter(~is_late()))
    )
    return merge_startups(store, startups.filter(is_late()))


def dau_exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return startups, excluding devices already seen in an earlier batch for the same day."""
    return activity.exclude_seen_in_earlier_batches(
        read_input(spark, data_dir, "startup_log")
    )


def dau_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count startups at each deduplication stage (received, unseen, stored) per five-second batch."""
    return activity.deduplication_counts(read_input(spark, data_dir, "startup_log"))


def dau_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative active device count by hour for each day."""
    return activity.cumulative_by_hour(load_daily_active(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches, distinct devices and distinct accounts per hour."""
    return activity.launches_by_hour(read_input(spark, data_dir, "startup_log"))


def dau_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and new devices by area, OS, install channel and app version."""
    return activity.active_by_segment(load_daily_active(spark, data_dir))


def dau_by_time_zone(
    spark: SparkSession, data_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Count active devices by local date and hour in the given time zone."""
    hourly_counts = activity.active_by_hour(
        activity.daily_active(read_input(spark, data_dir, "startup_log"), zone)
    )
    return hourly_counts.withColumnsRenamed(
        {"log_date": "local_date", "log_hour": "local_hour"}
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new devices."""
    return activity.compute_retention(load_daily_active(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 30-day active device counts."""
    return activity.rolling_active(load_daily_active(spark, data_dir))


def active_devices_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per install channel by day, week and overall from persisted daily sketches."""
    table = layouts.DEVICE_SKETCHES.at(new_scratch_folder(spark, "device_sketches"))
    table.replace(
        sketches.daily_device_sketches(read_input(spark, data_dir, "startup_log"))
    )
    return sketches.roll_up_sketches(table.read())
