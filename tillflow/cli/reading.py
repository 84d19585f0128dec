"""``tillflow answer`` and ``query``: dashboard queries and predefined catalog queries."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillflow.batch import answers
from tillflow.cli.options import add_command, add_group, add_option
from tillflow.operators.dashboard import hourly_comparison_to_json, tiles_to_json
from tillflow.operators.search import responses_to_json
from tillflow.operators.vocabulary import WordList
from tillflow.plans.catalog import QUERIES
from tillflow.sources.files import Folder
from tillflow.sources.inputs import read_input


def _print_daily_totals(spark: SparkSession, args: Namespace) -> None:
    """Print active devices, new devices and order amount as JSON, for one day or for every day prefixed by date."""
    documents = tiles_to_json(
        answers.daily_totals(Folder(spark, args.store), args.date)
    )
    for day, document in sorted(documents.collect()):
        print(document if args.date else f"{day}\t{document}")


def _print_hourly_values(spark: SparkSession, args: Namespace) -> None:
    """Print a metric's hourly values for a day and the day before as JSON."""
    print(
        hourly_comparison_to_json(
            answers.hourly_values(Folder(spark, args.store), args.metric, args.date)
        )
        .first()
        .value
    )


def _print_search_results(spark: SparkSession, args: Namespace) -> None:
    """Search a day's sales and print the hit count, buyer demographics and one page of hits as JSON."""
    words = (
        WordList(read_input(spark, args.words, "search_words")) if args.words else None
    )
    response = answers.search_sales(
        Folder(spark, args.store), args.date, args.keyword, args.page, args.size, words
    )
    print(responses_to_json(response).first().value)


def _print_search_scores(spark: SparkSession, args: Namespace) -> None:
    """Print a day's top hits for a keyword with their relevance scores."""
    hits = answers.score_sales(Folder(spark, args.store), args.date, args.keyword)
    ranked_hits = hits.select("order_detail_id", "sku_name", "score").orderBy(
        hits["score"].desc(), "order_detail_id"
    )
    ranked_hits.show(args.size, truncate=False)


def _run_query(
    query: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    args: Namespace,
) -> None:
    result = query(spark, args.input)
    if args.save_as:
        result.write.parquet(args.save_as)
    else:
        result.show(truncate=False)


def register(subparsers) -> None:
    """Register the dashboard subcommands and one subcommand per catalog query."""
    group = add_group(
        subparsers, "answer", "Answer a question of the dashboard from a store."
    )
    totals_parser = add_command(group, "totals", _print_daily_totals, "store")
    add_option(
        totals_parser,
        "date",
        required=False,
        help="the day to answer for (default: every day with data)",
    )
    totals_parser.set_defaults(run=_print_daily_totals)
    add_command(
        group, "hours", _print_hourly_values, "store", "metric", "date"
    ).set_defaults(run=_print_hourly_values)
    add_command(
        group,
        "search",
        _print_search_results,
        "store",
        "date",
        "keyword",
        "page",
        "size",
        "words",
    ).set_defaults(run=_print_search_results)
    add_command(
        group, "scores", _print_search_scores, "store", "date", "keyword", "size"
    ).set_defaults(run=_print_search_scores)

    group = add_group(
        subparsers, "query", "Run a ready-made query over a folder of input tables."
    )
    for name, query in sorted(QUERIES.items()):
        parser = add_command(group, name, query, "input")
        parser.add_argument(
            "--save-as",
            metavar="FOLDER",
            help="write all rows to this new folder instead of showing some",
        )
        parser.set_defaults(run=partial(_run_query, query))
