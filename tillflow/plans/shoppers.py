"""Queries for user accounts and shopping behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import layouts
from tillflow.operators import behaviour, users
from tillflow.operators.sketches import estimate_audience_overlap
from tillflow.plans.common import load_orders, load_sales
from tillflow.sources.inputs import read_input, read_inputs
from tillflow.sources.scratch import new_scratch_folder
from tillflow.streaming.events import keep_trending_items
from tillflow.streaming.orders import keep_users
from tillflow.streaming.replay import replay


def user_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the user streaming job and return the latest record for each user."""
    return (
        layouts.USERS.at(replay(spark, data_dir, keep_users, "user_info"))
        .read()
        .drop("row_pos")
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of user attributes to a table and return its rows."""
    table = layouts.USER_HISTORY.at(new_scratch_folder(spark, "user_history"))
    table.replace(
        users.build_attribute_history(read_input(spark, data_dir, "user_info"))
    )
    return table.read()


def orders_with_user_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its buyer's attributes as of order time and the buyer's current level."""
    return users.join_buyers_as_of_order(
        load_orders(spark, data_dir), read_input(spark, data_dir, "user_info")
    )


def buyer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return users.rfm_scores(users.buyer_totals(load_orders(spark, data_dir)))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users at each funnel stage: app start, item view, add to cart and order."""
    return behaviour.build_conversion_funnel(
        *read_inputs(spark, data_dir, "startup_log", "event_log"),
        load_orders(spark, data_dir)
    )


def coupon_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's conversion rate from coupon claim to purchase within 24 hours."""
    return behaviour.claim_conversion(
        read_input(spark, data_dir, "event_log"), load_sales(spark, data_dir)
    )


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily revenue to the install channel of the buyer's latest app start as of order time."""
    return behaviour.revenue_by_channel(
        read_input(spark, data_dir, "startup_log"), load_orders(spark, data_dir)
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each page's next pages by transition count."""
    return behaviour.rank_next_pages(read_input(spark, data_dir, "event_log"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pages by their centrality in the navigation graph."""
    return behaviour.rank_pages(read_input(spark, data_dir, "event_log"))


def trending_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most viewed items per one-hour window, sliding every 15 minutes."""
    return layouts.TRENDING_ITEMS.at(
        replay(spark, data_dir, keep_trending_items, "event_log")
    ).read()


def item_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise device overlap of the 20 most viewed items."""
    return estimate_audience_overlap(read_input(spark, data_dir, "event_log"))
