"""Tests for coupon alerts: handcrafted claim bursts, custom rule settings and repair of stored alerts."""

from random import Random

import pytest

from tests.support import assert_rows_equal, make_input_df, timestamp_at, epoch_ms_at
from tillflow import layouts
from tillflow.batch.repair import repair_alerts
from tillflow.operators.coupons import (
    CouponRule,
    find_alerts,
    compute_presence,
    find_qualifying_windows,
)

# Device ID -> (events, expected alert times in seconds). Each event is (uid, second): a coupon claim, or an item view if uid is None.
CASES = {
    "a burst alerts in several minutes": (
        [("1", 1), ("2", 61), ("3", 121)],
        [175, 235, 295, 300],
    ),
    "any view excuses": ([("1", 1), ("2", 61), (None, 100), ("3", 121)], []),
    "a view slides out": ([(None, 1), ("1", 101), ("2", 102), ("3", 103)], [355, 400]),
    "a later view withdraws nothing": (
        [("1", 1), ("2", 2), ("3", 3), (None, 12)],
        [10],
    ),
    "accounts must differ": ([("1", 1), ("1", 2), ("2", 3)], []),
    "a window excludes its end": ([("1", 0), ("2", 150), ("3", 300)], []),
    "a window includes its start": ([("1", 0), ("2", 150), ("3", 299.999)], [300]),
}


def _make_events_df(spark, events):
    rows = [
        {
            "mid": mid,
            "uid": uid,
            "evid": "coupon" if uid else "clickItem",
            "ts": epoch_ms_at(second),
            "arrival_ts": timestamp_at(second),
        }
        for mid, uid, second in events
    ]
    return make_input_df(spark, "event_log", rows)


def test_claim_bursts_produce_expected_alerts(spark):
    events_df = _make_events_df(
        spark, [(mid, *event) for mid, (events, _) in CASES.items() for event in events]
    )
    expected = [
        (mid, epoch_ms_at(second))
        for mid, (_, alert_seconds) in CASES.items()
        for second in alert_seconds
    ]
    assert_rows_equal(find_alerts(events_df).select("mid", "ts"), expected)


@pytest.mark.parametrize(
    "rule",
    [
        CouponRule(49, 7, 2),
        CouponRule(30, 30, 1),
        CouponRule(100, 1, 4),
        CouponRule(50, 15, 2),
    ],
)
def test_custom_rules_match_brute_force(spark, rule):
    rng = Random(5)
    events = [
        (rng.choice("ab"), rng.choice([*"1234567", None]), rng.randrange(900))
        for _ in range(150)
    ]
    expected = []
    for mid in "ab":
        for window_end in range(
            epoch_ms_at(0) // rule.slide_ms * rule.slide_ms,
            epoch_ms_at(1100),
            rule.slide_ms,
        ):
            window_uids = {
                uid
                for device, uid, second in events
                if device == mid
                and window_end - rule.window_ms <= epoch_ms_at(second) < window_end
            }
            if None not in window_uids and len(window_uids) >= rule.min_accounts:
                expected.append((mid, window_end, len(window_uids)))
    windows_df = find_qualifying_windows(
        compute_presence(_make_events_df(spark, events), rule), rule
    )
    assert expected
    assert_rows_equal(windows_df.select("mid", "window_end", "accounts"), expected)


def test_rule_requires_positive_settings():
    with pytest.raises(ValueError):
        CouponRule(slide_seconds=0)


def test_repair_retracts_and_adds_alerts_idempotently(spark, store):
    on_time_events = [("excused", uid, 1) for uid in "123"] + [
        ("completed", uid, 1) for uid in "12"
    ]
    all_events_df = _make_events_df(
        spark, [*on_time_events, ("excused", None, 1), ("completed", "3", 1)]
    )
    table = layouts.ALERTS.at(store)
    table.replace(find_alerts(_make_events_df(spark, on_time_events)))

    def run_repair() -> set:
        return set(
            repair_alerts(store, all_events_df).select("mid", "action").collect()
        )

    assert run_repair() == {("excused", "withdrawn"), ("completed", "added")}
    assert run_repair() == {("completed", "kept")}
    assert {(row.mid, *row.uids) for row in table.read().collect()} == {
        ("completed", "1", "2", "3")
    }
