"""Data loaders shared by the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.batch.backfill import backfill_sale_details
from tillflow.operators.activity import daily_active
from tillflow.operators.orders import get_latest_lines, get_latest_orders
from tillflow.operators.sales import sale_details, join_orders_and_lines
from tillflow.sources.files import Folder
from tillflow.sources.inputs import read_input, read_inputs
from tillflow.sources.scratch import new_scratch_folder

# Reference date for buyer ages in the predefined queries, fixed so that results are reproducible.
AGE_REFERENCE_DATE = date(2024, 2, 1)

SALE_INPUTS = ("order_info", "order_detail", "user_info")


def load_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first startup per device and day."""
    return daily_active(read_input(spark, data_dir, "startup_log"))


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each order."""
    return get_latest_orders(read_input(spark, data_dir, "order_info"))


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record for each order line."""
    return get_latest_lines(read_input(spark, data_dir, "order_detail"))


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest order lines joined to their orders."""
    return join_orders_and_lines(
        load_orders(spark, data_dir), load_order_lines(spark, data_dir)
    )


def load_sales_with_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest order lines joined to their orders and buyers."""
    return sale_details(*read_inputs(spark, data_dir, *SALE_INPUTS), AGE_REFERENCE_DATE)


def create_backfilled_sale_store(spark: SparkSession, data_dir: str) -> Folder:
    """Create a store and backfill its sale-detail table from the full history."""
    store = new_scratch_folder(spark, "sale_details")
    backfill_sale_details(
        store, *read_inputs(spark, data_dir, *SALE_INPUTS), AGE_REFERENCE_DATE
    )
    return store
