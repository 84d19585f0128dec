"""Batch jobs that merge late-arriving data into tables written by the streaming jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators.activity import with_log_date_and_hour
from tillflow.operators.coupons import CouponRule, compare_alerts, find_alerts
from tillflow.operators.sales import SALE_COLUMNS, sale_details
from tillflow.sources.files import Folder
from tillflow.sources.scratch import materialize
from tillflow.sources.tables import new_batch_name


def merge_startups(store: Folder, startups: DataFrame) -> DataFrame:
    """Upsert startups into the daily-active table, writing only to the affected date partitions.

    Returns every row of the table with its merge action: 'kept', 'replaced' or 'inserted'.
    """
    table = layouts.DAILY_ACTIVE.at(store)
    join_keys = ["log_date", "mid"]
    existing = table.read().select(
        *join_keys, F.col("msg_id").alias("old_msg_id"), F.col("ts").alias("old_ts")
    )
    table.upsert(with_log_date_and_hour(startups), new_batch_name())
    action = (
        F.when(F.col("old_msg_id").isNull(), "inserted")
        .when(F.col("old_msg_id") == F.col("msg_id"), "kept")
        .otherwise("replaced")
    )
    return (
        table.read()
        .join(existing, join_keys, "left")
        .select(
            *join_keys, "msg_id", "ts", "log_hour", action.alias("action"), "old_ts"
        )
    )


def repair_alerts(
    store: Folder, events: DataFrame, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Overwrite the alert table with alerts recomputed from ``events`` and return the diff against the old table."""
    table = layouts.ALERTS.at(store)
    existing = table.read()
    table.replace(find_alerts(events, rule))
    return compare_alerts(existing, table.read())


def repair_sale_details(
    store: Folder, headers: DataFrame, lines: DataFrame, users: DataFrame, ages_on: date
) -> DataFrame:
    """Upsert sales that the streaming job missed or left stale, writing only to the affected date partitions.

    Returns the upserted sales, each marked 'added' or 'updated'.
    """
    table = layouts.SALE_DETAILS.at(store)
    version = F.struct(*table.layout.version)
    existing = table.read().select("order_detail_id", version.alias("stored"))
    recomputed = sale_details(headers, lines, users, ages_on).join(
        existing, "order_detail_id", "left"
    )
    corrections = materialize(
        recomputed.filter(F.col("stored").isNull() | (F.col("stored") < version))
    )
    table.upsert(corrections, new_batch_name())
    action = F.when(F.col("stored").isNull(), "added").otherwise("updated")
    return corrections.select(*SALE_COLUMNS, action.alias("action"))
