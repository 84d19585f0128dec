"""Incremental batch loads for the order and order line tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.numbers import cast_money_total, coalesce_zero
from tillflow.functions.times import arrival_ms, day_of
from tillflow.operators.changes import SHOP_DATABASE, order_changes
from tillflow.operators.orders import clean_headers, cast_order_lines
from tillflow.sources.files import Folder

log = logging.getLogger(__name__)


def write_line_documents(store: Folder, messages: DataFrame, batch_name: str) -> int:
    """Upsert a batch of order lines as documents and return the number written.

    The latest message is kept for each ``id``. Messages with a null ``id`` are keyed by ``msg_id`` instead.
    """
    key = F.coalesce(
        F.concat(F.lit("id:"), "id"),
        F.concat(F.lit("message:"), F.col("msg_id").cast("string")),
    )
    row_count = layouts.LINE_DOCUMENTS.at(store).upsert(
        cast_order_lines(messages).withColumn("document_key", key), batch_name
    )
    log.info("batch %s: wrote %d order line documents", batch_name, row_count)
    return row_count


def line_documents(store: Folder) -> DataFrame:
    """Read the documents written by ``write_line_documents``."""
    return layouts.LINE_DOCUMENTS.at(store).read().drop("document_key")


def merge_order_changes(
    store: Folder, change_log: DataFrame, batch_name: str, database: str = SHOP_DATABASE
) -> None:
    """Merge a batch of CDC records into the order mirror table.

    Deletes are stored as tombstones so that an older, late-arriving change cannot restore a deleted order.
    """
    layouts.ORDER_MIRROR.at(store).upsert(
        order_changes(change_log, database), batch_name
    )


def read_mirrored_orders(store: Folder) -> DataFrame:
    """Read the non-deleted orders, each with the log position of its latest change."""
    changes = layouts.ORDER_MIRROR.at(store).read()
    return (
        changes.filter(F.col("op") != "DELETE")
        .drop("op", "row_pos")
        .withColumnRenamed("seq", "last_seq")
    )


def load_daily_increments(store: Folder, headers: DataFrame) -> None:
    """Load order headers into an empty order table, one increment per arrival date."""
    orders = clean_headers(headers).withColumns(
        {"row_pos": F.lit(0), "arrival_date": day_of(arrival_ms())}
    )
    layouts.ORDERS.at(store).load_increments(orders, "arrival_date")


def compact_orders(store: Folder) -> DataFrame:
    """Compact the order table. Return daily row counts before and after, and the order amount after compaction."""
    table = layouts.ORDERS.at(store)
    before = (
        table.versions().groupBy("create_date").agg(F.count("*").alias("rows_before"))
    )
    table.compact()
    after = (
        table.versions()
        .groupBy("create_date")
        .agg(F.count("*").alias("rows"), F.sum("total_amount").alias("amount"))
    )
    return before.join(after, "create_date", "left").select(
        *before.columns,
        coalesce_zero("rows").alias("rows_after"),
        cast_money_total("amount").alias("order_amount")
    )
