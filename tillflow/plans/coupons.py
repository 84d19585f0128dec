"""Coupon abuse detection queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import layouts
from tillflow.batch.repair import repair_alerts
from tillflow.operators import coupon_reports, coupons, rings
from tillflow.operators.screening import is_late
from tillflow.plans.common import load_orders
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import new_scratch_folder
from tillflow.streaming.alerts import keep_coupon_alerts, keep_provisional_alerts
from tillflow.streaming.flows import logs_to_coupon_alerts
from tillflow.streaming.replay import replay

# Alert latency does not matter in a replay, so use the longest span, which is the cheapest to compute.
_REPLAY_SPAN_SECONDS = coupons.CouponRule.window_seconds


def coupon_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's alerts: three or more accounts claim coupons on a device with no item views."""
    store = replay(
        spark,
        data_dir,
        keep_coupon_alerts,
        "event_log",
        span_seconds=_REPLAY_SPAN_SECONDS,
    )
    return layouts.ALERTS.at(store).read().drop("event_count")


def provisional_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-latency provisional alerts, which use arrival time and do not wait for late events."""
    store = replay(spark, data_dir, keep_provisional_alerts, "event_log")
    return layouts.PROVISIONAL_ALERTS.at(store).read().drop("dt", "event_count")


def raw_logs_to_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate coupon alerts, streaming end to end from raw requests."""
    store = replay(
        spark,
        data_dir,
        logs_to_coupon_alerts,
        "collector_log",
        span_seconds=_REPLAY_SPAN_SECONDS,
    )
    return layouts.ALERTS.at(store).read().drop("event_count")


def coupon_alerts_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored alerts with late-arriving events and report the changes."""
    store = new_scratch_folder(spark, "alert_repair")
    events = read_input(spark, data_dir, "event_log")
    layouts.ALERTS.at(store).replace(coupons.find_alerts(events.filter(~is_late())))
    return repair_alerts(store, events)


def coupon_window_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows with three or more claiming accounts on a device, even if an item view suppressed the alert."""
    return coupon_reports.window_evidence(read_input(spark, data_dir, "event_log"))


def coupon_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's consecutive qualifying windows into a single incident."""
    return coupon_reports.alert_episodes(read_input(spark, data_dir, "event_log"))


def coupon_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of window length and account threshold would raise."""
    return coupon_reports.sweep_rules(
        read_input(spark, data_dir, "event_log"), [60, 300, 900], [2, 3, 4, 5]
    )


def account_device_hopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that claim coupons on three or more devices in a day."""
    return coupon_reports.find_multi_device_accounts(
        read_input(spark, data_dir, "event_log")
    )


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each flagged account's orders, overall and since it was first flagged."""
    flagged_accounts = coupon_reports.find_flagged_accounts(
        read_input(spark, data_dir, "event_log")
    )
    return coupon_reports.summarize_flagged_orders(
        flagged_accounts, load_orders(spark, data_dir)
    )


def device_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices and accounts into rings: the connected components of the coupon claim graph."""
    return rings.find_coupon_rings(read_input(spark, data_dir, "event_log"))


def alert_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices reachable from an alerted device through shared accounts, with their hop distance."""
    return rings.find_devices_linked_to_alerts(read_input(spark, data_dir, "event_log"))
