"""Order and revenue queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import layouts
from tillflow.batch import order_stores
from tillflow.operators import changes, orders
from tillflow.operators.batches import split_into_batches
from tillflow.operators.sketches import amount_percentiles
from tillflow.plans.common import load_order_lines, load_orders
from tillflow.sources.inputs import read_input
from tillflow.sources.scratch import new_scratch_folder
from tillflow.streaming.flows import changes_to_orders
from tillflow.streaming.orders import (
    hourly_revenue,
    keep_first_orders,
    keep_hourly_revenue,
    keep_orders,
)
from tillflow.streaming.payments import keep_payment_timeouts, read_payment_timeouts
from tillflow.streaming.replay import replay


def revenue_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly order amounts with daily totals."""
    return orders.revenue_by_hour(load_orders(spark, data_dir))


def order_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's order table: the latest valid version of each order, with phone numbers masked."""
    return (
        layouts.ORDERS.at(replay(spark, data_dir, keep_orders, "order_info"))
        .read()
        .drop("msg_id", "row_pos")
    )


def changes_to_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per day and hour end to end from the CDC log."""
    store = replay(spark, data_dir, changes_to_orders, "change_log")
    return orders.revenue_by_hour(layouts.ORDERS.at(store).read())


def live_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's running totals per hour and payment method."""
    return hourly_revenue(replay(spark, data_dir, keep_hourly_revenue, "order_info"))


def first_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's first order, as stored by the streaming job."""
    store = replay(spark, data_dir, keep_first_orders, "order_info")
    return layouts.FIRST_ORDERS.at(store).read().drop("msg_id", "row_pos")


def payment_timeouts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that the streaming job found unpaid at their deadline, with their latest status."""
    return read_payment_timeouts(
        replay(spark, data_dir, keep_payment_timeouts, "change_log")
    )


def order_line_document_store(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Write all order lines to the document store in batches and return its contents."""
    store = new_scratch_folder(spark, "line_documents")
    for batch_index, messages in enumerate(
        split_into_batches(
            read_input(spark, data_dir, "order_detail"), "msg_id", batches
        )
    ):
        order_stores.write_line_documents(store, messages, f"load_{batch_index}")
    return order_stores.line_documents(store)


def order_snapshot_merge(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Build the current order snapshot by merging CDC inserts, updates and deletes in batches."""
    store = new_scratch_folder(spark, "order_mirror")
    for batch_index, entries in enumerate(
        split_into_batches(read_input(spark, data_dir, "change_log"), "seq", batches)
    ):
        order_stores.merge_order_changes(store, entries, f"load_{batch_index}")
    return order_stores.read_mirrored_orders(store)


def order_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an order table loaded in daily increments and report daily row counts before and after."""
    store = new_scratch_folder(spark, "order_compaction")
    order_stores.load_daily_increments(store, read_input(spark, data_dir, "order_info"))
    return order_stores.compact_orders(store)


def order_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order headers and lines, labeling each row as matched, header only or line only."""
    return orders.reconcile_orders(
        load_orders(spark, data_dir), load_order_lines(spark, data_dir)
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's total amount with the sum of its lines."""
    return orders.check_totals(
        load_orders(spark, data_dir), load_order_lines(spark, data_dir)
    )


def first_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its per-buyer sequence number and a first-order flag."""
    return orders.with_order_sequence(load_orders(spark, data_dir))


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces by order amount for each day."""
    return orders.revenue_by_province(load_orders(spark, data_dir))


def order_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve split orders to their root order and compute totals per order family."""
    return orders.summarize_order_families(load_orders(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentiles of order amount per day."""
    return amount_percentiles(load_orders(spark, data_dir))


def net_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of orders that were later cancelled or deleted."""
    return changes.net_revenue(
        changes.order_changes(read_input(spark, data_dir, "change_log"))
    )


def order_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and duration of order status transitions."""
    return changes.summarize_status_transitions(
        changes.order_changes(read_input(spark, data_dir, "change_log"))
    )
