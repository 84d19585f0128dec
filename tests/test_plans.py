"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from tests.support import data_dir, get_final_plan
from tillflow.plans.catalog import QUERIES

# Queries that build a single lazy plan, mapped to the only input columns they may read.
COLUMNS_READ = {
    "dau_hourly": {"mid", "ts"},
    "rolling_active_devices": {"mid", "ts"},
    "revenue_hourly": {"msg_id", "id", "total_amount", "create_time"},
    "hourly_chart_series": {"mid", "ts", "msg_id", "id", "total_amount", "create_time"},
    "purchase_funnel": {
        "uid",
        "evid",
        "ts",
        "msg_id",
        "id",
        "user_id",
        "total_amount",
        "create_time",
    },
    "item_audience_overlap": {"mid", "evid", "itemid"},
}


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_plan_prunes_columns_and_avoids_python_udfs_and_nested_loop_joins(spark, name):
    plan = get_final_plan(QUERIES[name](spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {
        field.partition(":")[0] for schema in schemas for field in schema.split(",")
    } == COLUMNS_READ[name]
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_dau_hourly_avoids_sort_aggregate(spark):
    assert "SortAggregate" not in get_final_plan(
        QUERIES["dau_hourly"](spark, data_dir("sf0.001"))
    )


def test_event_type_filter_is_pushed_down_to_scan(spark):
    assert "EqualTo(evid,coupon)" in get_final_plan(
        QUERIES["account_device_hopping"](spark, data_dir("sf0.01"))
    )
