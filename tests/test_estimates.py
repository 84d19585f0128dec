"""Compare approximate aggregates with exact results, on edge cases and on inputs too large for exact sketches."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import duckdb
import pytest

from tests.support import connect_duckdb, create_session_with_conf
from tillflow.plans.activity import active_devices_sketch_rollup, dau_approx_stream
from tillflow.plans.common_sql import ORDERS, STARTUPS
from tillflow.plans.feeds import heavy_hitters
from tillflow.plans.orders import order_amount_quantiles
from tillflow.plans.shoppers import item_audience_overlap
from tillflow.session import REPLAY_MIN_BATCHES

# Two days of traffic spanning a Monday week boundary, with a long tail of devices, accounts, items and amounts.
LARGE_INPUT_SQL = """
SELECT n AS msg_id, 1704585600000 + (n * 7919 % 172800000) AS ts, to_timestamp(ts / 1000) AS arrival_ts,
    if(n % 3 = 0, 'mid_0', 'mid_' || hash(n) % 150000) AS mid, (hash(n + 1) % (1 + hash(n + 2) % 200))::VARCHAR AS uid,
    'north' AS area, if(n % 9 = 0, NULL, 'store') AS ch, 'clickItem' AS evid,
    (hash(n + 3) % (1 + hash(n + 4) % 25))::VARCHAR AS itemid,
    n::VARCHAR AS id, (n * n % 100003 - 500)::VARCHAR AS total_amount,
    strftime(epoch_ms(ts), '%Y-%m-%d %H:%M:%S') AS create_time
FROM range(400000) AS numbers(n)
"""


@pytest.fixture(scope="module", params=["awkward", "many"])
def folder(request, tmp_path_factory, awkward) -> str:
    if request.param == "awkward":
        return awkward
    path = tmp_path_factory.mktemp("many")
    for name in ("startup_log", "event_log", "order_info"):
        duckdb.sql(LARGE_INPUT_SQL).write_parquet(str(path / f"{name}.parquet"))
    return str(path)


def _is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_streaming_dau_estimates_per_area_are_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH {STARTUPS}
        SELECT log_date, area, count(*), count(DISTINCT mid), count(DISTINCT uid) FROM startups GROUP BY ALL"""
    expected = {
        row[:2]: row[2:] for row in connect_duckdb(folder).sql(exact_sql).fetchall()
    }
    rows = dau_approx_stream(
        create_session_with_conf(spark, {REPLAY_MIN_BATCHES: 2}), folder
    ).collect()
    assert len(rows) == len(expected)
    for row in rows:
        launches, devices, accounts = expected[row.log_date, row.area]
        assert (
            row.launches == launches
            and _is_close(row.devices, devices)
            and _is_close(row.accounts, accounts)
        )


def test_sketch_rollup_estimates_are_within_tolerance(spark, folder):
    exact_sql = f"""
        WITH {STARTUPS} SELECT grain, start, ch, count(*), count(DISTINCT mid) FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS grain,
                unnest([log_date, date_trunc('week', log_date)::DATE, (SELECT min(log_date) FROM startups)]) AS start
            FROM startups) GROUP BY ALL"""
    expected = {
        row[:3]: row[3:] for row in connect_duckdb(folder).sql(exact_sql).fetchall()
    }
    rows = active_devices_sketch_rollup(spark, folder).collect()
    assert len(rows) == len(expected)
    for row in rows:
        launches, devices = expected[row[:3]]
        assert row.launches == launches and _is_close(row.devices, devices)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    amounts_by_day = dict(
        connect_duckdb(folder)
        .sql(
            f"WITH {ORDERS} SELECT dt, list_sort(list(total_amount)) FROM placed GROUP BY dt"
        )
        .fetchall()
    )
    rows = order_amount_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == [
        (day, pct) for day in sorted(amounts_by_day) for pct in (50, 90, 99)
    ]
    for row in rows:
        amounts = amounts_by_day[row.dt]
        min_rank = bisect_left(amounts, row.amount) + 1
        max_rank = bisect_right(amounts, row.amount)
        tolerance = 0.005 * len(amounts) + 1
        assert row.order_count == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= len(amounts) * row.pct / 100 <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_ones(spark, folder):
    rows = heavy_hitters(spark, folder).collect()
    for field in ("mid", "uid", "itemid"):
        exact_sql = f"SELECT {field}, count(*) FROM event_log WHERE {field} IS NOT NULL GROUP BY 1"
        counts = Counter(dict(connect_duckdb(folder).sql(exact_sql).fetchall()))
        total = counts.total()
        reported = {row.value: row for row in rows if row.field == field}
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.total == total and counts[value] >= 0.005 * total
            assert abs(row.estimate - counts[value]) <= 0.005 * total


def test_audience_overlap_of_most_viewed_items_is_within_tolerance(spark, folder):
    exact_sql = """
        SELECT itemid, list(DISTINCT mid) FROM event_log WHERE evid = 'clickItem' AND mid NOTNULL AND itemid NOTNULL
        GROUP BY itemid ORDER BY count(*) DESC, itemid LIMIT 20"""
    audiences = {
        item: set(devices)
        for item, devices in connect_duckdb(folder).sql(exact_sql).fetchall()
    }
    rows = item_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for row in rows:
        a = audiences[row.item_a]
        b = audiences[row.item_b]
        tolerance = max(0.05 * len(a | b), 3)
        assert (
            abs(row.either_devices - len(a | b)) <= tolerance
            and abs(row.both_devices - len(a & b)) <= tolerance
        )
