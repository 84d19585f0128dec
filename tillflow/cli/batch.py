"""``tillflow backfill``, ``repair``, ``learn`` and ``table``: the batch jobs that write to a store."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow import layouts
from tillflow.batch import backfill, erasure, feeds, order_stores, repair
from tillflow.cli.options import add_command, add_group, resolve_parameter
from tillflow.models import abuse, forecast, recommendations, returns, segments
from tillflow.operators.activity import daily_active, with_log_date_and_hour
from tillflow.operators.changes import deleted_accounts
from tillflow.operators.orders import get_latest_lines, get_latest_orders
from tillflow.operators.sales import join_orders_and_lines
from tillflow.operators.sketches import daily_device_sketches
from tillflow.operators.users import build_attribute_history, buyer_totals
from tillflow.operators.vocabulary import WordList, learn_words, distinct_product_names
from tillflow.schemas import LOG_FIELDS, MESSAGE_SCHEMAS
from tillflow.sources.files import Folder
from tillflow.sources.inputs import read_input
from tillflow.sources.tables import FamilyLayout, Layout, new_batch_name

_TableReader = Callable[[str], DataFrame]

_TABLES = {
    layout.name: layout
    for layout in vars(layouts).values()
    if isinstance(layout, Layout) and not isinstance(layout, FamilyLayout)
}


def _read_sales(read: _TableReader) -> DataFrame:
    return join_orders_and_lines(
        get_latest_orders(read("order_info")), get_latest_lines(read("order_detail"))
    )


def _rebuild_dashboard(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Rebuild the daily-active and order tables."""
    backfill.backfill_dashboard_tables(store, read("startup_log"), read("order_info"))


def _rebuild_sale_details(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Rebuild the sale-detail table, joining order headers and lines regardless of arrival time."""
    backfill.backfill_sale_details(
        store, read("order_info"), read("order_detail"), read("user_info"), args.ages_on
    )


def _rebuild_buyer_products(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Rebuild the table of daily purchases per buyer and product."""
    backfill.backfill_buyer_products(
        store, read("order_info"), read("order_detail"), read("user_info"), args.ages_on
    )


def _erase_deleted_accounts(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Copy a store's users, orders and sales to the output, erasing accounts deleted in the change log."""
    erasure.erase_accounts(
        Folder(store.spark, args.store),
        deleted_accounts(read("change_log"), args.database),
        store,
    )


def _reindex_sales(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Reindex sales, tokenizing product names with the custom word list."""
    backfill.reindex_sales(store, _read_sales(read), WordList(read("search_words")))


def _rebuild_archive(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Overwrite the raw log archive partitions for the dates in the input."""
    feeds.rebuild_archive(store, read("collector_log"))


def _decode_logs(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Decode the raw logs into typed startup and event records."""
    for topic in LOG_FIELDS:
        feeds.decode_logs(store, read("collector_log"), topic)


def _split_rejected_messages(
    store: Folder, read: _TableReader, args: Namespace
) -> None:
    """Write each topic's valid and rejected messages to separate tables."""
    feeds.split_rejects(store, {name: read(name) for name in MESSAGE_SCHEMAS})


def _rebuild_user_history(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Rebuild the attribute history of every account."""
    layouts.USER_HISTORY.at(store).replace(build_attribute_history(read("user_info")))


def _rebuild_device_sketches(
    store: Folder, read: _TableReader, args: Namespace
) -> None:
    """Rebuild the daily device sketches per install channel."""
    layouts.DEVICE_SKETCHES.at(store).replace(
        daily_device_sketches(read("startup_log"))
    )


def _write_line_documents(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Upsert the input order lines into the document store as a new batch."""
    order_stores.write_line_documents(store, read("order_detail"), new_batch_name())


def _merge_order_changes(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Merge the input change log into the order mirror table."""
    order_stores.merge_order_changes(
        store, read("change_log"), new_batch_name(), args.database
    )


def _print_action_counts(changes: DataFrame) -> None:
    changes.groupBy("action").count().orderBy("action").show()


def _repair_daily_active(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Upsert the input startups into the daily-active table."""
    _print_action_counts(repair.merge_startups(store, read("startup_log")))


def _repair_alerts(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Recompute the stored coupon alerts from all events, including late arrivals."""
    _print_action_counts(
        repair.repair_alerts(store, read("event_log"), resolve_parameter("rule", args))
    )


def _repair_sale_details(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Add sales whose order header and line arrived too far apart for the streaming join."""
    inputs = map(read, ("order_info", "order_detail", "user_info"))
    _print_action_counts(repair.repair_sale_details(store, *inputs, args.ages_on))


def _score_coupon_abuse(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Train a model on analyst labels and score every device for coupon abuse."""
    scores = abuse.score_devices(
        store, read("event_log"), read("device_reviews"), args.cutoff
    )
    layouts.ABUSE_SCORES.at(store).replace(scores)


def _predict_device_returns(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Predict which devices will launch the app in the week starting at the cutoff."""
    predictions = returns.predict_returns(
        store, daily_active(read("startup_log")), args.cutoff
    )
    layouts.RETURN_CHANCES.at(store).replace(predictions)


def _segment_buyers(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Fit five buyer segments and assign every buyer to one."""
    buyers = buyer_totals(get_latest_orders(read("order_info")))
    segments.fit_segments(store, buyers)
    layouts.BUYER_SEGMENTS.at(store).replace(segments.assign_segments(store, buyers))


def _recommend_products(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Recommend ten new products to every buyer."""
    recommendations.recommend(store, _read_sales(read), args.cutoff)


def _forecast_launches(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Forecast launches per area and hour for the three days starting at the cutoff."""
    predictions = forecast.forecast_launches(
        store, with_log_date_and_hour(read("startup_log")), args.cutoff
    )
    layouts.LAUNCH_FORECAST.at(store).replace(predictions)


def _words(store: Folder, read: _TableReader, args: Namespace) -> None:
    """Learn a Chinese vocabulary from the product names."""
    layouts.LEARNED_WORDS.at(store).replace(
        learn_words(distinct_product_names(read("order_detail")))
    )


# Command group -> (description, {command: (job function, *job-specific options)}).
JOBS = {
    "backfill": (
        "Build a stored table from history.",
        {
            "dashboard": (_rebuild_dashboard,),
            "sale-details": (_rebuild_sale_details, "ages_on"),
            "buyer-products": (_rebuild_buyer_products, "ages_on"),
            "without-deleted-accounts": (_erase_deleted_accounts, "store", "database"),
            "sale-tokens": (_reindex_sales,),
            "archive": (_rebuild_archive,),
            "decoded-logs": (_decode_logs,),
            "rejects": (_split_rejected_messages,),
            "user-history": (_rebuild_user_history,),
            "device-sketches": (_rebuild_device_sketches,),
            "line-documents": (_write_line_documents,),
            "order-mirror": (_merge_order_changes, "database"),
        },
    ),
    "repair": (
        "Bring late messages into a table that a live job has stored.",
        {
            "daily-active": (_repair_daily_active,),
            "coupon-alerts": (_repair_alerts, "rule"),
            "sale-details": (_repair_sale_details, "ages_on"),
        },
    ),
    "learn": (
        "Learn a model, and store it with its results.",
        {
            "coupon-abuse": (_score_coupon_abuse, "cutoff"),
            "device-returns": (_predict_device_returns, "cutoff"),
            "buyer-segments": (_segment_buyers,),
            "recommendations": (_recommend_products, "cutoff"),
            "launch-forecast": (_forecast_launches, "cutoff"),
            "words": (_words,),
        },
    ),
}


def _run_batch_job(
    job: Callable[[Folder, _TableReader, Namespace], None],
    spark: SparkSession,
    args: Namespace,
) -> None:
    job(Folder(spark, args.output), partial(read_input, spark, args.input), args)


def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a single commit. Run only when no job is writing to the table."""
    _TABLES[args.table].at(Folder(spark, args.store)).compact()


def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """List a table's folders that new reads no longer use. Nothing is deleted."""
    for path in _TABLES[args.table].at(Folder(spark, args.store)).superseded():
        print(path)


def _show_table(spark: SparkSession, args: Namespace) -> None:
    """Print the first rows of a table."""
    _TABLES[args.table].at(Folder(spark, args.store)).read().show(truncate=False)


def register(subparsers) -> None:
    """Register the batch job and table maintenance subcommands."""
    for group_name, (description, jobs) in JOBS.items():
        group = add_group(subparsers, group_name, description)
        for name, (job, *options) in jobs.items():
            add_command(group, name, job, "input", "output", *options).set_defaults(
                run=partial(_run_batch_job, job)
            )
    group = add_group(subparsers, "table", "Look at or tidy a stored table.")
    for name, handler in {
        "show": _show_table,
        "compact": _compact_table,
        "superseded": _list_superseded_folders,
    }.items():
        parser = add_command(group, name, handler, "store")
        parser.add_argument("table", choices=sorted(_TABLES))
        parser.set_defaults(run=handler)
