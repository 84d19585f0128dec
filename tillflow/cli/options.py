"""Shared CLI option definitions and argparse helpers."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from tillflow.operators.changes import RoutingConfig
from tillflow.operators.coupons import CouponRule
from tillflow.operators.dashboard import HOURLY_METRICS
from tillflow.operators.screening import LATE_AFTER_SECONDS
from tillflow.streaming.clock import DISORDER_SECONDS
from tillflow.streaming.matching import StreamJoinSpec


def _route(text: str) -> tuple[str, str]:
    table, operation = text.split(":")
    return table, operation


def _folder(help_text: str) -> dict:
    return {"required": True, "metavar": "FOLDER", "help": help_text}


def _date_option(help_text: str) -> dict:
    return {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
        "help": help_text,
    }


def _int_option(default: int, help_text: str) -> dict:
    return {
        "type": int,
        "default": default,
        "metavar": "N",
        "help": f"{help_text} (default: %(default)s)",
    }


OPTIONS = {
    "input": _folder("holds the input tables, each as <name>.parquet"),
    "output": _folder("the store that the job writes its tables to"),
    "store": _folder("a store that the jobs have written to"),
    "progress": _folder("holds the checkpoints; give the same one again to resume"),
    "interval": {"help": "keep running, with a batch this often, such as '5 seconds'"},
    "files_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most this many files of an input at once",
    },
    "messages_per_batch": {
        "type": int,
        "metavar": "N",
        "help": "take at most this many Kafka messages at once",
    },
    "disorder_seconds": _int_option(
        DISORDER_SECONDS, "how far out of arrival order a message may be delivered"
    ),
    "final": {
        "action": "store_true",
        "help": "nothing more will arrive: close all windows and waits",
    },
    "topics": {
        "metavar": "FOLDER",
        "help": "the store that holds the topics (default: the output)",
    },
    "kafka": {
        "metavar": "SERVERS",
        "help": "use the topics of this Kafka broker instead of folders",
    },
    "from_latest": {
        "action": "store_true",
        "help": "on the first start, skip what the topics already hold",
    },
    "ages_on": _date_option("the day on which buyers' ages are taken"),
    "cutoff": _date_option("learn from the data before this day, and test on the rest"),
    "date": _date_option("the day to answer for"),
    "zone": {
        "help": "time zone of days and hours, such as Asia/Shanghai (default: UTC)"
    },
    "count_stages": {
        "action": "store_true",
        "help": "record each batch's startups received, unseen and stored",
    },
    "late_after_seconds": _int_option(
        LATE_AFTER_SECONDS, "how long after its own time a message may arrive"
    ),
    "wait_seconds": _int_option(
        StreamJoinSpec.wait_seconds, "how far apart a header and its line may arrive"
    ),
    "any_order": {
        "action": "store_true",
        "help": "let no header or line expire, for input in any order",
    },
    "gap_minutes": _int_option(30, "a longer pause ends a session"),
    "window_seconds": _int_option(
        CouponRule.window_seconds, "length of an alert window"
    ),
    "slide_seconds": _int_option(
        CouponRule.slide_seconds, "distance between alert windows"
    ),
    "min_accounts": _int_option(
        CouponRule.min_accounts, "claiming accounts that raise an alert"
    ),
    "database": {
        "default": RoutingConfig.database,
        "help": "the watched database (default: %(default)s)",
    },
    "forward": {
        "type": _route,
        "nargs": "+",
        "default": RoutingConfig.passing,
        "metavar": "TABLE:OPERATION",
        "help": "the changes to forward (default: all inserts of orders, lines and users, and user updates)",
    },
    "metric": {"required": True, "choices": HOURLY_METRICS},
    "keyword": {
        "required": True,
        "help": "every token of it must occur in the product name",
    },
    "page": _int_option(1, "page number"),
    "size": _int_option(10, "hits per page"),
    "words": {
        "metavar": "FOLDER",
        "help": "split names and keyword by the search_words table in this folder",
    },
}

# Job parameters built from multiple options: name -> (config class, option names).
_COMPOSITE_PARAMETERS = {
    "rule": (CouponRule, ("window_seconds", "slide_seconds", "min_accounts")),
    "routing": (RoutingConfig, ("database", "forward")),
    "matching": (StreamJoinSpec, ("wait_seconds", "any_order")),
}


def add_option(parser: ArgumentParser, name: str, **overrides: object) -> None:
    """Add an option from ``OPTIONS`` to a parser, applying any overrides."""
    parser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name] | overrides)


def add_command(subparsers, name: str, func: Callable, *options: str) -> ArgumentParser:
    """Add a subcommand with the named options, using the docstring of ``func`` as its help text."""
    description = inspect.getdoc(func).replace("``", "")
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    for option in options:
        for option_name in (
            _COMPOSITE_PARAMETERS[option][1]
            if option in _COMPOSITE_PARAMETERS
            else [option]
        ):
            add_option(parser, option_name)
    return parser


def add_group(subparsers, name: str, description: str):
    """Add a command group and return its subparsers."""
    parser = subparsers.add_parser(name, help=description, description=description)
    return parser.add_subparsers(required=True, metavar="NAME")


def resolve_parameter(parameter: str, args: Namespace) -> object:
    """Resolve a job parameter from the parsed arguments, building composite parameters from their options."""
    if parameter not in _COMPOSITE_PARAMETERS:
        return getattr(args, parameter)
    config_cls, option_names = _COMPOSITE_PARAMETERS[parameter]
    return config_cls(*[getattr(args, option_name) for option_name in option_names])
