"""Dashboard queries over the stored tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.operators import dashboard, search
from tillflow.operators.vocabulary import WordList
from tillflow.session import run_concurrently
from tillflow.sources.files import Folder
from tillflow.sources.keyed_tables import KeyedLayout
from tillflow.sources.ranges import Ranges
from tillflow.sources.scratch import materialize


def _read_days(
    layout: KeyedLayout, store: Folder, end_date: date | None, num_days: int = 1
) -> DataFrame:
    """Read ``num_days`` days through ``end_date`` (all rows if None), without listing commits outside the range."""
    return layout.at(store).read(
        end_date
        and Ranges(layout.day, [(end_date - timedelta(num_days - 1), end_date)])
    )


def daily_totals(store: Folder, day: date | None = None) -> DataFrame:
    """Return active devices, new devices and order amount for one day, or for every day with data.

    If ``day`` is set, only its rows are read. New device counts are pre-aggregated on writes to the daily-active table.
    """
    active_df, orders_df = (
        _read_days(layout, store, day)
        for layout in (layouts.DAILY_ACTIVE, layouts.ORDERS)
    )
    return dashboard.tiles(
        dashboard.build_daily_metrics(
            active_df, layouts.FIRST_DAYS.at(store).tallies(), orders_df
        ),
        day,
    )


def hourly_values(
    store: Folder, metric: str | None = None, day: date | None = None
) -> DataFrame:
    """Compare a metric's hourly values with the previous day's. If ``day`` is set, only those two days are read."""
    active_df, orders_df = (
        _read_days(layout, store, day, 2)
        for layout in (layouts.DAILY_ACTIVE, layouts.ORDERS)
    )
    return dashboard.hourly_comparison(
        dashboard.build_hourly_metrics(active_df, orders_df), metric, day
    )


def score_sales(store: Folder, day: date, keyword: str) -> DataFrame:
    """Return one day's sales matching ``keyword``, with a BM25 ``score`` based on the stored token counts."""
    layout = layouts.SALE_DETAILS
    return search.find_scored_hits(
        _read_days(layout, store, day), layout.at(store).tallies(), keyword
    )


def search_sales(
    store: Folder,
    day: date,
    keyword: str,
    page: int,
    page_size: int,
    vocabulary: WordList | None = None,
) -> DataFrame:
    """Search one day's sales and return the hit count, buyer demographics and one page of hits.

    By default, only that day's sales are read. The stored token counts do not apply to a custom
    ``vocabulary``, so passing one re-tokenizes product names for all days and recomputes term weights.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page size must be at least 1")
    if vocabulary is None:
        return search.build_response_from_hits(
            score_sales(store, day, keyword), page, page_size
        )
    request_df = search.create_request_df(
        store.spark, day.isoformat(), keyword, page, page_size
    )
    sales_df = layouts.SALE_DETAILS.at(store).read()
    return search.run_searches(
        sales_df.filter(F.col("dt") == day), request_df, vocabulary, corpus=sales_df
    )


def publish_daily_totals(store: Folder, day: date | None = None) -> DataFrame:
    """Write ``daily_totals`` as one JSON list per day and return the totals."""
    totals_df = materialize(daily_totals(store, day))
    layouts.TILE_ANSWERS.at(store).replace(dashboard.tiles_to_json(totals_df))
    return totals_df


def publish_hourly_values(store: Folder) -> DataFrame:
    """Write ``hourly_values`` as one JSON object per metric and day and return the values."""
    comparison_df = materialize(hourly_values(store))
    layouts.HOURLY_ANSWERS.at(store).replace(
        dashboard.hourly_comparison_to_json(comparison_df)
    )
    return comparison_df


def publish_search_answers(
    store: Folder, requests_df: DataFrame, vocabulary: WordList | None = None
) -> DataFrame:
    """Run a batch of searches, write the responses as JSON and return them. Invalid page requests are quarantined."""
    responses_df = materialize(
        search.run_searches(
            layouts.SALE_DETAILS.at(store).read(), requests_df, vocabulary
        )
    )
    invalid_df = requests_df.withColumn("reason", search.pagination_error()).filter(
        F.col("reason").isNotNull()
    )
    run_concurrently(
        store.spark,
        lambda: layouts.SEARCH_ANSWERS.at(store).replace(
            search.responses_to_json(responses_df)
        ),
        lambda: layouts.quarantine("search", "search_requests")
        .at(store)
        .replace(invalid_df),
    )
    return responses_df
