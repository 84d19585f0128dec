"""Reports for the analysts who investigate coupon abuse and tune the alert rule."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.actions import is_account_claim, is_claim, is_view, when_claim
from tillflow.functions.numbers import cast_money_total, coalesce_zero
from tillflow.functions.times import day_of, floor_div, ceil_to_multiple
from tillflow.operators.coupons import (
    SPAN_KEYS,
    CouponRule,
    get_window_accounts,
    alert_minute,
    find_candidate_spans,
    compute_presence,
    find_qualifying_windows,
    reach,
    span_last_ms,
    span_start_ms,
)
from tillflow.operators.joins import join_lookup
from tillflow.operators.ordered import rows_before, with_running_aggregates
from tillflow.sources.scratch import materialize


def window_evidence(events: DataFrame, rule: CouponRule = CouponRule()) -> DataFrame:
    """Return every window that meets the account threshold, including those disqualified by an item view.

    Events in candidate spans are pre-aggregated into time slices between window boundaries. Each span
    covers a fixed number of slices, which are then repartitioned by device and window and merged.
    """
    slice_ms = math.gcd(rule.window_ms, rule.slide_ms)
    candidate_spans = materialize(
        find_candidate_spans(compute_presence(events, rule), rule)
    )
    slices = (
        join_lookup(
            events.select("mid", reach(rule), "uid", "evid", "itemid", "ts"),
            candidate_spans,
            SPAN_KEYS,
            "left_semi",
        )
        .groupBy(*SPAN_KEYS, (floor_div(F.col("ts"), slice_ms) * slice_ms).alias("ts"))
        .agg(
            F.collect_set(when_claim("uid")).alias("uids"),
            F.collect_set(when_claim("itemid")).alias("itemids"),
            F.count("*").alias("event_count"),
            F.count_if(is_claim()).alias("coupon_count"),
            F.count_if(is_view()).alias("click_count"),
        )
    )
    set_columns = ["uids", "itemids"]
    count_columns = ["event_count", "coupon_count", "click_count"]
    first_end = ceil_to_multiple(
        F.greatest(span_start_ms(rule), F.col("ts") + 1), rule.slide_ms
    )
    last_end = F.least(span_last_ms(), F.col("ts") + rule.window_ms)

    def merge_sets(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(
            name
        )

    return (
        slices.filter(first_end <= last_end)
        .withColumn(
            "window_end",
            F.explode(F.sequence(first_end, last_end, F.lit(rule.slide_ms))),
        )
        .repartition("mid", "window_end")
        .groupBy("mid", "window_end")
        .agg(
            *map(merge_sets, set_columns),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .filter(F.size("uids") >= rule.min_accounts)
        .withColumn("qualifies", F.col("click_count") == 0)
    )


def alert_episodes(events: DataFrame, rule: CouponRule = CouponRule()) -> DataFrame:
    """Merge each run of consecutive qualifying windows on a device into one episode."""
    presence = compute_presence(events, rule)
    numbered = with_running_aggregates(
        find_qualifying_windows(presence, rule),
        ["mid"],
        ["window_end"],
        earlier=rows_before(),
    )
    # Gaps and islands: window_end minus row index times slide is constant across consecutive windows.
    windows = numbered.withColumn(
        "episode", F.col("window_end") - F.col("earlier") * rule.slide_ms
    )
    accounts = (
        get_window_accounts(windows, presence, "episode")
        .groupBy("mid", "episode")
        .agg(F.sort_array(F.collect_set("uid")).alias("uids"))
    )
    return (
        windows.groupBy("mid", "episode")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("window_count"),
            F.count_distinct(alert_minute()).alias("alert_minutes"),
            F.max("accounts").cast("int").alias("peak_accounts"),
        )
        .join(accounts, ["mid", "episode"])
        .select(
            "mid",
            "first_end",
            "last_end",
            "window_count",
            "alert_minutes",
            "uids",
            "peak_accounts",
        )
    )


def sweep_rules(
    events: DataFrame,
    windows_seconds: Sequence[int],
    thresholds: Sequence[int],
    base_rule: CouponRule = CouponRule(),
) -> DataFrame:
    """Count qualifying windows, alerts and devices for every combination of window length and account threshold."""
    # Most devices never reach even the lowest threshold, so filter them out once for all combinations.
    account_counts = (
        events.filter(is_account_claim())
        .groupBy("mid")
        .agg(F.count_distinct("uid").alias("accounts"))
    )
    candidate_devices = materialize(
        account_counts.filter(F.col("accounts") >= min(thresholds))
    )
    views_and_claims = events.filter(is_view() | is_claim()).select(
        "mid", "uid", "evid", "ts"
    )
    candidate_events = materialize(
        join_lookup(views_and_claims, candidate_devices, ["mid"], "left_semi")
    )

    def evaluate_thresholds(window_seconds: int) -> DataFrame:
        rule = replace(
            base_rule, window_seconds=window_seconds, min_accounts=min(thresholds)
        )
        count_columns = {threshold: f"reached_{threshold}" for threshold in thresholds}
        minute_counts = (
            find_qualifying_windows(compute_presence(candidate_events, rule), rule)
            .groupBy("mid", alert_minute())
            .agg(
                *[
                    F.count_if(F.col("accounts") >= threshold).alias(name)
                    for threshold, name in count_columns.items()
                ]
            )
        )
        threshold_stats = [
            F.struct(
                F.lit(window_seconds).alias("window_seconds"),
                F.lit(threshold).alias("min_accounts"),
                coalesce_zero(F.sum(name)).alias("window_count"),
                F.count_if(F.col(name) > 0).alias("alerts"),
                F.count_distinct(F.when(F.col(name) > 0, F.col("mid"))).alias(
                    "devices"
                ),
            )
            for threshold, name in count_columns.items()
        ]
        return minute_counts.agg(F.array(*threshold_stats).alias("settings")).select(
            F.inline("settings")
        )

    return reduce(DataFrame.unionByName, map(evaluate_thresholds, windows_seconds))


def find_flagged_accounts(
    events: DataFrame, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Return each account in a qualifying window, with the time it was first flagged and its device count."""
    presence = compute_presence(events, rule)
    return (
        get_window_accounts(find_qualifying_windows(presence, rule), presence)
        .groupBy("uid")
        .agg(
            F.min("first_end").alias("flagged_ts"),
            F.count_distinct("mid").alias("devices"),
        )
    )


def summarize_flagged_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Count and sum the orders of each account from ``find_flagged_accounts``, overall and since it was flagged."""
    accounts = materialize(accounts)
    amount = F.col("total_amount")
    is_since_flagged = F.col("create_ms") >= F.col("flagged_ts")
    account_orders = join_lookup(
        orders.select(F.col("user_id").alias("uid"), "create_ms", amount),
        accounts,
        ["uid"],
    )
    return (
        account_orders.unionByName(accounts, allowMissingColumns=True)
        .groupBy("uid", "flagged_ts", "devices")
        .agg(
            F.count(amount).alias("order_count"),
            cast_money_total(F.sum(amount)).alias("order_amount"),
            F.count_if(is_since_flagged).alias("later_count"),
            cast_money_total(F.sum(F.when(is_since_flagged, amount))).alias(
                "later_amount"
            ),
        )
    )


def find_multi_device_accounts(events: DataFrame, min_devices: int = 3) -> DataFrame:
    """Find accounts that claim coupons on at least ``min_devices`` devices in a day, which per-device rules miss."""
    return (
        events.filter(is_claim())
        .dropna(subset=["uid", "mid"])
        .groupBy("uid", day_of(F.col("ts")).alias("log_date"))
        .agg(
            F.sort_array(F.collect_set("mid")).alias("mids"),
            F.count("*").alias("claims"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "uid",
            "log_date",
            F.size("mids").alias("device_count"),
            "mids",
            "claims",
            "first_ts",
            "last_ts",
        )
        .filter(F.col("device_count") >= min_devices)
    )
