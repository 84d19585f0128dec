"""Coupon abuse detection: devices that claim coupons under several accounts without viewing any item.

The rule uses a long sliding window with a short slide, so each event falls in dozens of windows.
To avoid exploding events into all of them, window ends are grouped into *spans* no longer than a
window. Two timestamps determine which of a span's windows contain a claim by an account: its last
claim before the span and its first claim inside it. Item views are aggregated the same way.
This *presence* is a fixed-size min/max aggregate, in both batch and streaming, so even a device
with a third of all traffic is reduced map-side before any shuffle. Raw events are joined back only
for the few windows that are reported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.actions import is_account_claim, is_view, when_claim
from tillflow.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    day_of,
    floor_div,
    ceil_to_multiple,
)
from tillflow.operators.joins import join_lookup
from tillflow.operators.screening import filter_valid
from tillflow.sources.scratch import materialize

SPAN_KEYS = ["mid", "reach"]


@dataclass(frozen=True)
class CouponRule:
    """A window qualifies if at least ``min_accounts`` accounts claim coupons in it and it has no item views.

    Windows end at every multiple of the slide, and the end is exclusive.
    """

    window_seconds: int = 300
    slide_seconds: int = 5
    min_accounts: int = 3

    def __post_init__(self) -> None:
        if min(self.window_seconds, self.slide_seconds, self.min_accounts) < 1:
            raise ValueError("window, slide and account threshold must be at least 1")

    @property
    def window_ms(self) -> int:
        """Window length in milliseconds."""
        return self.window_seconds * SECOND_MS

    @property
    def slide_ms(self) -> int:
        """Slide interval in milliseconds."""
        return self.slide_seconds * SECOND_MS


def reach(
    rule: CouponRule, span_seconds: int | None = None, event_time: str | None = None
) -> Column:
    """Assign an event to each span it may affect, identified by the combined time range of the span's windows."""
    span_length = min(span_seconds or rule.window_seconds, rule.window_seconds)
    time_column = event_time or F.timestamp_millis("ts")
    return F.window(
        time_column,
        f"{rule.window_seconds + span_length} seconds",
        f"{span_length} seconds",
    ).alias("reach")


def span_start_ms(rule: CouponRule) -> Column:
    """Return the first millisecond of the span identified by the ``reach`` column."""
    return F.unix_millis("reach.start") + rule.window_ms


def span_last_ms() -> Column:
    """Return the last millisecond of the span identified by the ``reach`` column."""
    return F.unix_millis("reach.end") - 1


def _aggregate_presence(
    events: DataFrame, rule: CouponRule, spans: Column, *extra_keys: str
) -> DataFrame:
    """Aggregate events by device, span and ``extra_keys``.

    A window in the span contains one of the events if it ends at or before ``seen_until``, or after ``seen_after``.
    """
    ts = F.col("ts")
    return (
        filter_valid(events, "event_log")
        .select("mid", spans, *extra_keys, ts)
        .groupBy(*SPAN_KEYS, *extra_keys)
        .agg(
            F.max(F.when(ts < span_start_ms(rule), ts + rule.window_ms)).alias(
                "seen_until"
            ),
            F.min(F.when(ts >= span_start_ms(rule), ts)).alias("seen_after"),
        )
    )


class WindowPresence(NamedTuple):
    """Aggregates recording which of a device's windows contain each account's ``claims`` and which contain ``views``."""

    claims: DataFrame
    views: DataFrame


def compute_presence(events: DataFrame, rule: CouponRule) -> WindowPresence:
    """Compute claim and view presence for a batch of events."""
    return WindowPresence(
        _aggregate_presence(
            events.filter(is_account_claim()), rule, reach(rule), "uid"
        ),
        _aggregate_presence(events.filter(is_view()), rule, reach(rule)),
    )


def compute_streaming_presence(
    events: DataFrame, rule: CouponRule, span_seconds: int, event_time: str
) -> DataFrame:
    """Compute claim and view presence in one aggregation over a watermarked stream. Views have a null ``uid``."""
    views_and_claims = events.filter(is_view() | is_account_claim()).withColumn(
        "uid", when_claim("uid")
    )
    return _aggregate_presence(
        views_and_claims, rule, reach(rule, span_seconds, event_time), "uid"
    )


def split_presence(batch: DataFrame) -> WindowPresence:
    """Split a micro-batch from ``compute_streaming_presence`` into claims and views."""
    return WindowPresence(
        batch.filter(F.col("uid").isNotNull()),
        batch.filter(F.col("uid").isNull()).drop("uid"),
    )


def _is_in_window(end: Column) -> Column:
    return (end <= F.col("seen_until")) | (end > F.col("seen_after"))


def find_candidate_spans(presence: WindowPresence, rule: CouponRule) -> DataFrame:
    """Find each device's spans whose windows, taken together, meet the account threshold."""
    # Counting these columns instead of rows keeps the claims subplan identical everywhere, so Spark computes it once.
    account_count = F.count(F.coalesce("seen_until", "seen_after")).alias("accounts")
    return (
        presence.claims.groupBy(*SPAN_KEYS)
        .agg(account_count)
        .filter(F.col("accounts") >= rule.min_accounts)
        .select(*SPAN_KEYS)
    )


def find_qualifying_windows(presence: WindowPresence, rule: CouponRule) -> DataFrame:
    """Return one row per device and qualifying ``window_end``, with its account count in ``accounts``.

    Window ends are generated only for candidate spans, and only for windows without item views.
    """
    first_end = ceil_to_multiple(
        F.greatest(span_start_ms(rule), F.col("seen_until") + 1), rule.slide_ms
    )
    last_end = F.least(span_last_ms(), "seen_after")
    ranges_without_views = (
        find_candidate_spans(presence, rule)
        .join(presence.views, SPAN_KEYS, "left")
        .filter(first_end <= last_end)
        .select(*SPAN_KEYS, first_end.alias("first_end"), last_end.alias("last_end"))
    )
    return (
        join_lookup(presence.claims, ranges_without_views, SPAN_KEYS)
        .withColumn(
            "window_end",
            F.explode(F.sequence("first_end", "last_end", F.lit(rule.slide_ms))),
        )
        .filter(_is_in_window(F.col("window_end")))
        .groupBy(*SPAN_KEYS, "window_end")
        .agg(F.count("*").alias("accounts"))
        .filter(F.col("accounts") >= rule.min_accounts)
    )


def get_window_accounts(
    windows: DataFrame, presence: WindowPresence, *extra_keys: str
) -> DataFrame:
    """Return each account in ``windows`` with its earliest window end, per device, span and ``extra_keys``."""
    window_ends = windows.groupBy(*SPAN_KEYS, *extra_keys).agg(
        F.collect_list("window_end").alias("ends")
    )
    return (
        join_lookup(presence.claims, window_ends, SPAN_KEYS)
        .select(
            "mid",
            "uid",
            *extra_keys,
            F.array_min(F.filter("ends", _is_in_window)).alias("first_end"),
        )
        .filter(F.col("first_end").isNotNull())
    )


def alert_minute() -> Column:
    """Return ``window_end`` as whole minutes since the Unix epoch."""
    return floor_div(F.col("window_end"), MINUTE_MS)


def throttle_windows(windows: DataFrame) -> DataFrame:
    """Keep the latest qualifying window per device and minute, with the earliest window end as ``raised_ts``."""
    by_minute = windows.groupBy("mid", alert_minute().alias("minute"))
    return by_minute.agg(
        F.min("window_end").alias("raised_ts"), F.max("window_end").alias("window_end")
    ).drop("minute")


def _join_events_to_windows(
    events: DataFrame, windows: DataFrame, rule: CouponRule
) -> DataFrame:
    """Range-join events to their device's windows, bucketing by time so each event is compared with only a few."""
    first_ms = F.col("window_end") - rule.window_ms
    last_ms = F.col("window_end") - 1
    buckets = F.sequence(
        floor_div(first_ms, rule.window_ms), floor_div(last_ms, rule.window_ms)
    )
    bucketed_events = events.withColumn("block", floor_div(F.col("ts"), rule.window_ms))
    candidates = join_lookup(
        bucketed_events,
        windows.withColumn("block", F.explode(buckets)),
        ["mid", "block"],
    )
    return candidates.filter(F.col("ts").between(first_ms, last_ms))


def build_alerts(
    windows: DataFrame,
    events: DataFrame,
    rule: CouponRule,
    dedup_keys: Sequence[str] = (),
) -> DataFrame:
    """Build alerts from throttled windows, listing each window's accounts, items and actions.

    If ``dedup_keys`` names the columns that identify an event, duplicate events are counted once.
    """
    actions = F.sort_array(
        F.collect_list(F.when(F.col("evid").isNotNull(), F.struct("ts", "evid")))
    )
    # Qualifying windows contain no views, and filtering them out here halves the join input.
    non_views = events.filter(~is_view() | F.col("evid").isNull()).select(
        "mid", "uid", "evid", "itemid", "ts", *dedup_keys
    )
    window_events = _join_events_to_windows(non_views, windows, rule)
    return (
        (window_events.distinct() if dedup_keys else window_events)
        .groupBy("mid", "raised_ts", "window_end")
        .agg(
            F.sort_array(F.collect_set(when_claim("uid"))).alias("uids"),
            F.sort_array(F.collect_set(when_claim("itemid"))).alias("itemids"),
            actions["evid"].alias("events"),
            F.count("*").alias("event_count"),
        )
        .select(
            F.concat_ws("_", "mid", alert_minute()).alias("alert_id"),
            "mid",
            "uids",
            "itemids",
            "events",
            F.col("window_end").alias("ts"),
            day_of(F.col("window_end")).alias("dt"),
            "event_count",
            "raised_ts",
        )
    )


def find_alerts(events: DataFrame, rule: CouponRule = CouponRule()) -> DataFrame:
    """Find all alerts in a batch of events, at most one per device and minute."""
    windows = materialize(
        throttle_windows(find_qualifying_windows(compute_presence(events, rule), rule))
    )
    return build_alerts(windows, events, rule)


def compare_alerts(live_alerts: DataFrame, full_alerts: DataFrame) -> DataFrame:
    """Classify each alert as 'added', 'changed', 'withdrawn' or 'kept' once late events are included."""

    def select_for_comparison(alerts: DataFrame, name: str) -> DataFrame:
        return alerts.select(
            "alert_id", "mid", F.struct("ts", "event_count").alias(name)
        )

    action = (
        F.when(F.col("live").isNull(), "added")
        .when(F.col("full").isNull(), "withdrawn")
        .when(F.col("live") == F.col("full"), "kept")
        .otherwise("changed")
    )
    return (
        select_for_comparison(live_alerts, "live")
        .join(select_for_comparison(full_alerts, "full"), ["alert_id", "mid"], "full")
        .select(
            "alert_id",
            "mid",
            action.alias("action"),
            F.col("live.ts").alias("live_ts"),
            F.col("full.ts").alias("full_ts"),
            F.col("live.event_count").alias("live_events"),
            F.col("full.event_count").alias("full_events"),
        )
    )
