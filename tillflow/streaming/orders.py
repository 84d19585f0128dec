"""Streaming jobs that maintain the order and user tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators.orders import clean_headers
from tillflow.operators.screening import filter_valid
from tillflow.sources.files import Folder
from tillflow.streaming.job import Job


def keep_orders(job: Job, headers: DataFrame) -> None:
    """Upsert the latest valid version of each order, partitioned by day, with the phone number masked."""
    table = layouts.ORDERS.at(job.store)

    def upsert(messages: DataFrame, batch: str) -> None:
        table.upsert(clean_headers(messages), batch)

    job.start("orders", headers, job.quarantine("orders", "order_info"), upsert)


def keep_users(job: Job, users: DataFrame) -> None:
    """Upsert the latest record for each user."""
    table = layouts.USERS.at(job.store)

    def upsert(messages: DataFrame, batch: str) -> None:
        table.upsert(filter_valid(messages, "user_info"), batch)

    job.start("users", users, job.quarantine("users", "user_info"), upsert, ahead=True)


def keep_first_orders(job: Job, headers: DataFrame) -> None:
    """Maintain each buyer's earliest order. Messages are evaluated independently; later versions cause no retractions."""
    table = layouts.FIRST_ORDERS.at(job.store)

    def upsert(messages: DataFrame, batch: str) -> None:
        orders_with_buyer = clean_headers(messages).filter(F.col("user_id").isNotNull())
        table.upsert(
            orders_with_buyer.withColumnsRenamed(
                {"id": "order_id", "create_date": "dt"}
            ),
            batch,
        )

    job.start(
        "first_orders", headers, job.quarantine("first_orders", "order_info"), upsert
    )


def keep_hourly_revenue(job: Job, headers: DataFrame) -> None:
    """Incrementally aggregate order count and amount by hour and payment method.

    A table tracks each order's current contribution. Each batch subtracts the previous contributions
    of its orders from the totals and adds the new ones.
    """
    contribution_table = layouts.COUNTED_ORDERS.at(job.store)

    def upsert(messages: DataFrame, batch: str) -> None:
        contribution_table.upsert(clean_headers(messages), batch)

    job.start(
        "hourly_revenue",
        headers,
        job.quarantine("hourly_revenue", "order_info"),
        upsert,
    )


def hourly_revenue(store: Folder) -> DataFrame:
    """Return the totals written by ``keep_hourly_revenue``, excluding groups with no remaining orders."""
    return layouts.COUNTED_ORDERS.at(store).tallies()
