"""Sale detail and product queries."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import layouts
from tillflow.batch.backfill import backfill_buyer_products
from tillflow.batch.erasure import erase_accounts, build_erasure_report
from tillflow.batch.repair import repair_sale_details
from tillflow.operators import sales
from tillflow.operators.baskets import find_co_purchased_pairs
from tillflow.operators.changes import deleted_accounts
from tillflow.operators.orders import clean_headers, clean_lines
from tillflow.operators.sales import SALE_COLUMNS
from tillflow.plans.common import (
    AGE_REFERENCE_DATE,
    SALE_INPUTS,
    create_backfilled_sale_store,
    load_order_lines,
    load_sales,
    load_sales_with_buyers,
)
from tillflow.sources.files import Folder, TemporaryFolder
from tillflow.sources.inputs import read_input, read_inputs
from tillflow.sources.scratch import materialize, new_scratch_folder
from tillflow.streaming.expiry import keep_expired_messages
from tillflow.streaming.flows import changes_to_sale_details, changes_to_shop_tables
from tillflow.streaming.replay import replay
from tillflow.streaming.sales import keep_sale_details


def _read_sale_details(store: Folder) -> DataFrame:
    return layouts.SALE_DETAILS.at(store).read().select(*SALE_COLUMNS)


def _replay_sale_details(spark: SparkSession, data_dir: str) -> Folder:
    return replay(
        spark, data_dir, keep_sale_details, *SALE_INPUTS, ages_on=AGE_REFERENCE_DATE
    )


def sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's sale details: order lines that arrived within five minutes of their header."""
    return _read_sale_details(_replay_sale_details(spark, data_dir))


def sale_detail_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the streaming job's sale details from the full history and return the upserted rows."""
    return repair_sale_details(
        _replay_sale_details(spark, data_dir),
        *read_inputs(spark, data_dir, *SALE_INPUTS),
        AGE_REFERENCE_DATE
    )


def changes_to_sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the streaming sale details end to end from the CDC log."""
    return _read_sale_details(
        replay(
            spark,
            data_dir,
            changes_to_sale_details,
            "change_log",
            ages_on=AGE_REFERENCE_DATE,
        )
    )


def sale_detail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill sale details from the full history, including lines that expired in the streaming join."""
    return _read_sale_details(create_backfilled_sale_store(spark, data_dir))


def search_terms_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming sale job's daily search token counts. Rows with a null token hold the daily totals."""
    store = replay(
        spark,
        data_dir,
        keep_sale_details,
        "order_info",
        "order_detail",
        users=None,
        ages_on=AGE_REFERENCE_DATE,
    )
    return layouts.SALE_DETAILS.at(store).tallies()


def buyer_sku_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the table of daily quantities and amounts per buyer and product."""
    store = new_scratch_folder(spark, "buyer_products")
    return backfill_buyer_products(
        store, *read_inputs(spark, data_dir, *SALE_INPUTS), AGE_REFERENCE_DATE
    )


def sku_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily views, other actions and orders per product to identify products with low conversion."""
    return sales.daily_product_activity(
        read_input(spark, data_dir, "event_log"), load_sales(spark, data_dir)
    )


def account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the PII of deleted accounts from the stored users, orders and sales, and report on the result.

    The pre-erasure store is deleted, including its topics and superseded files.
    """
    scratch = new_scratch_folder(spark, "erasure")
    accounts = materialize(deleted_accounts(read_input(spark, data_dir, "change_log")))
    with TemporaryFolder(scratch, "before") as pre_erasure_folder:
        store = replay(
            spark,
            data_dir,
            changes_to_shop_tables,
            "change_log",
            within=pre_erasure_folder,
            ages_on=AGE_REFERENCE_DATE,
        )
        erase_accounts(store, accounts, scratch / "store")
        return materialize(build_erasure_report(store, accounts, scratch / "store"))


def expired_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order headers and lines still unmatched after the five-minute join timeout."""
    store = replay(spark, data_dir, keep_expired_messages, "order_info", "order_detail")
    return layouts.EXPIRED_MESSAGES.at(store).read()


def join_wait_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines the streaming join would drop at timeouts from five seconds to one hour."""
    headers, lines = read_inputs(spark, data_dir, "order_info", "order_detail")
    return sales.join_outcomes_by_timeout(
        clean_headers(headers), clean_lines(lines), [5, 60, 300, 900, 3600]
    )


def buyer_mix_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sales by buyer gender, age band and level, with all cube subtotals."""
    return sales.sales_by_demographics(load_sales_with_buyers(spark, data_dir))


def top_skus_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per day."""
    return sales.best_sellers(load_sales(spark, data_dir))


def sku_co_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift."""
    return find_co_purchased_pairs(load_order_lines(spark, data_dir))
