"""Report tests on small inputs with hand-calculated results. All users and orders are synthetic."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.messages import (
    make_cdc_entry,
    make_coupon_claim,
    header,
    line,
    make_log_message,
    message,
)
from tests.support import assert_rows_equal, append_input_files, make_df
from tillflow import layouts
from tillflow.batch.erasure import PII_FIELDS, erase_accounts
from tillflow.plans.catalog import QUERIES
from tillflow.plans.common import AGE_REFERENCE_DATE
from tillflow.streaming.flows import changes_to_shop_tables
from tillflow.streaming.replay import replay

DAY = 86_400
NEW_YEAR = date(2024, 1, 1)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, append_input_files(tmp_path, **tables)
    )


def test_funnel_counts_only_ordered_same_day_steps(query):
    steps = {
        "buys": (10, 20),
        "carts": (10, 40),
        "carts first": (20, 15),
        "views first": (5, 20),
        "slow": (DAY, DAY),
    }
    events = [
        make_log_message(offset, uid=uid, evid=evid)
        for uid, offsets in steps.items()
        for offset, evid in zip(offsets, ("clickItem", "addCart"), strict=True)
    ]
    orders = [
        header(uid, 30, user_id=uid, create_time="2024-01-01 00:00:30") for uid in steps
    ]
    startups = [make_log_message(10, uid=uid) for uid in (*steps, "buys", None)]
    funnel_df = query(
        "purchase_funnel", startup_log=startups, event_log=events, order_info=orders
    )
    assert_rows_equal(funnel_df, [(NEW_YEAR, 5, 3, 2, 1)])


def test_coupon_conversion_window_is_exactly_one_day(query):
    claims = [
        make_coupon_claim("u", offset, itemid="tea")
        for offset in (-1, 0, 0, DAY, DAY + 1)
    ] + [make_coupon_claim("v", 9, itemid="tea")]
    order = header("1", 0, user_id="u", create_time="2024-01-02 00:00:00")
    order_line = line("a", "1", 0) | {"sku_id": "tea"}
    conversion_df = query(
        "coupon_conversion",
        event_log=claims,
        order_info=[order],
        order_detail=[order_line],
    )
    assert_rows_equal(conversion_df, [("tea", 5, 2, 2, 0.4)])


def test_net_revenue_uses_latest_change_per_order(query):
    amounts = {"kept": "1", "cancelled": "20", "deleted": "300", "revived": "4000"}
    entries = [
        make_cdc_entry(
            "order_info",
            0,
            id=order_id,
            total_amount=amount,
            create_time="2024-01-01 10:00:00",
        )
        for order_id, amount in amounts.items()
    ]
    entries += [
        make_cdc_entry("order_info", 1, "UPDATE", id=order_id, order_status="5")
        for order_id in list(amounts)[1:]
    ]
    entries += [
        make_cdc_entry("order_info", 2, "DELETE", id="deleted"),
        make_cdc_entry("order_info", 2, "UPDATE", id="revived"),
    ]
    revenue_df = query("net_revenue_daily", change_log=entries * 2)
    assert_rows_equal(revenue_df, [(NEW_YEAR, 4, *map(Decimal, (4321, 20, 300, 4001)))])


def test_status_duration_spans_first_change_to_next_status(query):
    statuses = [
        ("a", 0, "1"),
        ("a", 5, "1"),
        ("a", 10, "2"),
        ("b", 50, "1"),
        ("b", 60, None),
        ("b", 46, "2"),
    ]
    entries = [
        make_cdc_entry("order_info", offset, "UPDATE", id=order_id, order_status=status)
        for order_id, offset, status in statuses
    ]
    assert_rows_equal(
        query("order_status_durations", change_log=entries),
        [("1", "2", 2, 2, 3000.0, 10_000)],
    )


def test_flags_hours_more_than_five_deviations_from_median(query):
    counts_by_hour = {0: [1, 2, 3, 4, 6, 8, 30, 14], 1: [0, 0, 0, 0, 0, 0, 9, 6]}
    startups = [
        make_log_message(day * DAY + hour * 3600)
        for hour, counts in counts_by_hour.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    hourly_df = query("traffic_anomalies", startup_log=startups, order_info=[])
    zero_rows = [(f"{hour:02d}", 0, 0, 0, False) for hour in range(2, 24)]
    assert_rows_equal(
        hourly_df.drop("metric", "dt"),
        [("00", 14, 4, 2, False), ("01", 6, 0, 0, True), *zero_rows],
    )


def test_user_history_adds_version_only_when_attributes_change(query):
    levels = ["1", "1", None, None, "", "1"]
    messages = [
        message(n, id="u", user_level=level, msg_id=n) for n, level in enumerate(levels)
    ]
    history_df = query("user_history", user_info=reversed(messages))
    assert_rows_equal(
        history_df.select(
            "version", "user_level", "from_msg_id", "to_msg_id", "is_current"
        ),
        [
            (1, "1", 0, 2, False),
            (2, None, 2, 4, False),
            (3, "", 4, 5, False),
            (4, "1", 5, None, True),
        ],
    )


def test_repair_upserts_only_late_records(query):
    lines = [
        line("on time", "1", 0),
        line("repriced", "1", 0),
        line("repriced", "1", 301, "2"),
        line("late", "1", 301),
    ]
    repaired_df = query(
        "sale_detail_repair",
        order_info=[header("1", 0)],
        order_detail=lines,
        user_info=[],
    )
    assert_rows_equal(
        repaired_df.select("order_detail_id", "sku_price", "action"),
        [("repriced", Decimal(2), "updated"), ("late", Decimal(1), "added")],
    )


def test_erasure_removes_pii_from_all_files_and_is_idempotent(spark, store, tmp_path):
    entries = []
    for order_id, user in (("1", "leaver"), ("2", "stayer")):
        order_fields = {"total_amount": "5", "create_time": "2024-01-01 00:00:00"}
        entries += [
            make_cdc_entry("user_info", 0, id=user, login_name=user, gender=user),
            make_cdc_entry(
                "order_info",
                0,
                id=order_id,
                user_id=user,
                consignee=user,
                **order_fields,
            ),
            make_cdc_entry(
                "order_detail", 0, id=order_id, order_id=order_id, order_price="5"
            ),
        ]
    source_store = replay(
        spark,
        append_input_files(tmp_path, change_log=entries),
        changes_to_shop_tables,
        "change_log",
        ages_on=AGE_REFERENCE_DATE,
    )
    accounts_df = make_df(spark, "user_id string", [("leaver",)])
    erase_accounts(source_store, accounts_df, store / "once")
    erase_accounts(store / "once", accounts_df, store / "twice")

    file_contents = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(store.path).rglob("*.parquet")
        ]
    )
    assert "stayer" in file_contents and "leaver" not in file_contents
    assert (
        layouts.ORDERS.at(store / "once").read().agg({"total_amount": "sum"}).first()[0]
        == 10
    )
    for layout in PII_FIELDS:
        assert_rows_equal(
            layout.at(store / "twice").read(), layout.at(store / "once").read()
        )
