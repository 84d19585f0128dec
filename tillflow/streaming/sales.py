"""Streaming job that maintains the sale-detail table."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.times import arrival_ms
from tillflow.operators.joins import filter_by_keys
from tillflow.operators.orders import clean_headers, clean_lines
from tillflow.operators.sales import (
    order_header_columns,
    order_line_columns,
    message_version,
    with_buyer_attributes,
)
from tillflow.operators.screening import filter_valid
from tillflow.session import cached, in_background, run_concurrently
from tillflow.sources.files import Folder
from tillflow.sources.ranges import Ranges
from tillflow.sources.scratch import materialize, short_lived_scratch
from tillflow.sources.tables import WRITE_NUMBER
from tillflow.streaming.job import BatchWriter, Job
from tillflow.streaming.matching import StreamJoiner, StreamJoinSpec


def _select_topic(topic: str, messages: DataFrame) -> DataFrame:
    return messages.filter(F.col(topic).isNotNull()).select(f"{topic}.*")


def _prepare_join_input(
    messages: DataFrame, columns: list, version_column: str
) -> DataFrame:
    metadata_columns = [WRITE_NUMBER] if WRITE_NUMBER in messages.columns else []
    return messages.select(
        *columns,
        message_version(messages).alias(version_column),
        arrival_ms().alias("arrival_ms"),
        *metadata_columns,
    )


def _upsert_users(store: Folder, messages: DataFrame, batch: str) -> list[DataFrame]:
    """Upsert the batch's users and return their existing sales, if any, reading only the relevant date partitions."""
    if "user_info" not in messages.columns:
        return []
    changed_users = filter_valid(_select_topic("user_info", messages), "user_info")
    buyer_ids = changed_users.select(F.col("id").alias("user_id"))
    buyer_days = layouts.BUYER_DAYS.at(store)

    def find_sale_dates() -> Ranges | None:
        return (
            Ranges.around(buyer_days.matching(buyer_ids), "dt", 0)
            if buyer_days.commits()
            else Ranges("dt", [])
        )

    _, date_ranges = run_concurrently(
        store.spark,
        partial(layouts.USERS.at(store).upsert, changed_users, batch),
        find_sale_dates,
    )
    if date_ranges and not date_ranges.bounds:
        return []
    return [
        filter_by_keys(
            layouts.SALE_DETAILS.at(store).versions(date_ranges), buyer_ids, ["user_id"]
        )
    ]


def keep_sale_details(
    job: Job,
    headers: DataFrame,
    lines: DataFrame,
    users: DataFrame | None,
    ages_on: date,
    matching: StreamJoinSpec = StreamJoinSpec(),
) -> None:
    """Maintain one sale per order line with a header in its join window, adding buyer attributes and search tokens.

    Versions are deduplicated to the latest line and its latest header. A single stage processes all three
    topics. It upserts the user table first, then rewrites the existing sales of changed users along with
    the new sales, so buyer attributes are up to date after every batch.
    """
    job.pin("ages_on", ages_on)
    joiner = StreamJoiner(job, matching)
    sale_table = layouts.SALE_DETAILS.at(job.store)
    user_table = layouts.USERS.at(job.store)

    def upsert_sales(
        new_headers: DataFrame, new_lines: DataFrame, messages: DataFrame, batch: str
    ) -> None:
        with short_lived_scratch():
            matched, stale_sales = run_concurrently(
                job.spark,
                partial(joiner.matches, new_headers, new_lines),
                partial(_upsert_users, job.store, messages, batch),
            )
            with cached(
                reduce(
                    DataFrame.union,
                    [df.select(matched.columns) for df in stale_sales],
                    matched,
                )
            ) as sales:
                buyers = user_table.matching(sales.select(F.col("user_id").alias("id")))
                # The upsert references these rows many times, so materialize them to truncate their lineage.
                enriched = materialize(
                    sale_table.winners(with_buyer_attributes(sales, buyers, ages_on))
                )
            sale_table.upsert(enriched, batch, are_winners=True)

    def process_batch(messages: DataFrame, batch: str) -> None:
        new_headers = _prepare_join_input(
            clean_headers(_select_topic("order_info", messages)),
            order_header_columns(),
            "header_version",
        )
        new_lines = _prepare_join_input(
            clean_lines(_select_topic("order_detail", messages)),
            order_line_columns(),
            "line_version",
        )
        with in_background(
            job.spark, partial(upsert_sales, new_headers, new_lines, messages, batch)
        ) as write_future:
            joiner.let_wait(new_headers, new_lines, batch, write_future)

    def build_quarantine_writer(topic: str) -> BatchWriter:
        writer = job.quarantine("sale_details", topic)
        return lambda messages, batch: writer(_select_topic(topic, messages), batch)

    streams_by_topic = {"order_info": headers, "order_detail": lines} | (
        {} if users is None else {"user_info": users}
    )
    wrapped_streams = [
        df.select(F.struct("*").alias(topic)) for topic, df in streams_by_topic.items()
    ]
    combined_stream = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped_streams
    )
    job.start(
        "sale_details",
        combined_stream,
        process_batch,
        *map(build_quarantine_writer, streams_by_topic),
    )
