"""Idempotent backfills that build the stored tables from historical data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators.activity import daily_active
from tillflow.operators.orders import get_latest_lines, get_latest_orders
from tillflow.operators.sales import (
    daily_purchases,
    sale_details,
    join_orders_and_lines,
)
from tillflow.operators.screening import build_quarantine_records
from tillflow.operators.users import get_latest_users
from tillflow.operators.vocabulary import WordList
from tillflow.session import run_concurrently
from tillflow.sources.files import Folder


def backfill_dashboard_tables(
    store: Folder, startups_df: DataFrame, headers_df: DataFrame
) -> None:
    """Overwrite the daily-active and orders tables, both partitioned by day."""
    orders_df = get_latest_orders(headers_df).withColumn("row_pos", F.lit(0))
    run_concurrently(
        store.spark,
        lambda: layouts.DAILY_ACTIVE.at(store).replace(daily_active(startups_df)),
        lambda: layouts.ORDERS.at(store).replace(orders_df),
    )


def backfill_sale_details(
    store: Folder,
    headers_df: DataFrame,
    lines_df: DataFrame,
    users_df: DataFrame,
    age_reference_date: date,
) -> None:
    """Write sale details by day and quarantine invalid rows. Headers and lines join regardless of arrival time."""
    sales_df = sale_details(headers_df, lines_df, users_df, age_reference_date)

    def quarantine_invalid_rows(source: str, df: DataFrame) -> None:
        layouts.quarantine("backfill_sale_details", source).at(store).replace(
            build_quarantine_records(df, source)
        )

    run_concurrently(
        store.spark,
        lambda: layouts.SALE_DETAILS.at(store).replace(sales_df),
        lambda: quarantine_invalid_rows("order_info", headers_df),
        lambda: quarantine_invalid_rows("order_detail", lines_df),
        lambda: quarantine_invalid_rows("user_info", users_df),
    )


def backfill_buyer_products(
    store: Folder,
    headers_df: DataFrame,
    lines_df: DataFrame,
    users_df: DataFrame,
    age_reference_date: date,
) -> DataFrame:
    """Write and return daily purchases aggregated by buyer and product."""
    table = layouts.BUYER_PRODUCTS.at(store)
    sales_df = join_orders_and_lines(
        get_latest_orders(headers_df), get_latest_lines(lines_df)
    )
    table.replace(
        daily_purchases(sales_df, get_latest_users(users_df), age_reference_date)
    )
    return table.read()


def reindex_sales(
    store: Folder, sales_df: DataFrame, vocabulary: WordList
) -> DataFrame:
    """Tokenize product names with ``vocabulary``, then write the sales partitioned by day and return them."""
    table = layouts.SALE_TOKENS.at(store)
    table.replace(vocabulary.split(sales_df, "sku_name", "sku_tokens"))
    return table.read()
