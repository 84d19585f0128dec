"""``tillflow stream``: the streaming jobs."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillflow.cli.options import add_command, add_group, add_option, resolve_parameter
from tillflow.schemas import MESSAGE_SCHEMAS
from tillflow.sources.files import Folder
from tillflow.sources.topics import FolderTopics, KafkaTopics, Topics
from tillflow.streaming import (
    activity,
    alerts,
    events,
    expiry,
    flows,
    ingest,
    orders,
    payments,
    sales,
)
from tillflow.streaming.job import Job


class _StreamSpec(NamedTuple):
    define: Callable[..., None]
    inputs: tuple[str, ...]
    parameters: tuple[str, ...] = ()


_HEADERS_AND_LINES = ("order_info", "order_detail")
_PACE = ("interval", "files_per_batch", "final", "disorder_seconds")

STREAMS = {
    "ingest-logs": _StreamSpec(ingest.ingest_logs, ("collector_log",)),
    "forward-changes": _StreamSpec(
        ingest.forward_changes, ("change_log",), ("routing",)
    ),
    "daily-active": _StreamSpec(
        activity.keep_daily_active, ("startup_log",), ("zone", "count_stages")
    ),
    "device-registry": _StreamSpec(activity.keep_device_registry, ("startup_log",)),
    "activity-estimates": _StreamSpec(
        activity.keep_activity_estimates, ("startup_log",)
    ),
    "sessions": _StreamSpec(
        activity.keep_sessions,
        ("startup_log", "event_log"),
        ("gap_minutes", "late_after_seconds"),
    ),
    "distinct-actions": _StreamSpec(
        events.keep_distinct_actions, ("event_log",), ("late_after_seconds",)
    ),
    "trending-items": _StreamSpec(
        events.keep_trending_items, ("event_log",), ("late_after_seconds",)
    ),
    "coupon-alerts": _StreamSpec(
        alerts.keep_coupon_alerts, ("event_log",), ("rule", "late_after_seconds")
    ),
    "provisional-alerts": _StreamSpec(
        alerts.keep_provisional_alerts, ("event_log",), ("rule",)
    ),
    "users": _StreamSpec(orders.keep_users, ("user_info",)),
    "orders": _StreamSpec(orders.keep_orders, ("order_info",)),
    "first-orders": _StreamSpec(orders.keep_first_orders, ("order_info",)),
    "hourly-revenue": _StreamSpec(orders.keep_hourly_revenue, ("order_info",)),
    "payment-timeouts": _StreamSpec(
        payments.keep_payment_timeouts, ("change_log",), ("database",)
    ),
    "sale-details": _StreamSpec(
        sales.keep_sale_details,
        (*_HEADERS_AND_LINES, "user_info"),
        ("ages_on", "matching"),
    ),
    "expired-messages": _StreamSpec(
        expiry.keep_expired_messages, _HEADERS_AND_LINES, ("wait_seconds",)
    ),
    "logs-to-daily-active": _StreamSpec(flows.logs_to_daily_active, ("collector_log",)),
    "logs-to-coupon-alerts": _StreamSpec(
        flows.logs_to_coupon_alerts, ("collector_log",), ("rule",)
    ),
    "changes-to-orders": _StreamSpec(
        flows.changes_to_orders, ("change_log",), ("routing",)
    ),
    "changes-to-sale-details": _StreamSpec(
        flows.changes_to_sale_details,
        ("change_log",),
        ("ages_on", "routing", "matching"),
    ),
    "relay-feeds": _StreamSpec(
        flows.relay_feeds, ("collector_log", "change_log"), ("ages_on",)
    ),
}


def _build_topics(spark: SparkSession, args: Namespace) -> Topics:
    if not args.kafka:
        return FolderTopics(Folder(spark, args.topics or args.output))
    kafka_options = (
        {"maxOffsetsPerTrigger": str(args.messages_per_batch)}
        if args.messages_per_batch
        else {}
    )
    return KafkaTopics(spark, args.kafka, kafka_options)


def _run_stream_job(stream: _StreamSpec, spark: SparkSession, args: Namespace) -> None:
    topics = _build_topics(spark, args)
    job_options = {name: getattr(args, name) for name in _PACE}
    parameters = {name: resolve_parameter(name, args) for name in stream.parameters}
    with Job(
        spark, args.input, args.output, args.progress, topics=topics, **job_options
    ) as job:
        inputs = [
            job.stream(name) if args.input else job.subscribe(name, args.from_latest)
            for name in stream.inputs
        ]
        stream.define(job, *inputs, **parameters)


def register(subparsers) -> None:
    """Register one subcommand per streaming job."""
    group = add_group(
        subparsers, "stream", "Run a streaming job that keeps stored tables up to date."
    )
    shared_options = (
        "output",
        "progress",
        *_PACE,
        "topics",
        "kafka",
        "messages_per_batch",
    )
    for name, stream in STREAMS.items():
        parser = add_command(
            group, name, stream.define, *shared_options, *stream.parameters
        )
        input_help = f"holds {', '.join(stream.inputs)}"
        if all(source in MESSAGE_SCHEMAS for source in stream.inputs):
            add_option(
                parser,
                "input",
                required=False,
                help=f"{input_help}; without it the job subscribes to the topics",
            )
            add_option(parser, "from_latest")
        else:
            add_option(parser, "input", help=input_help)
        parser.set_defaults(run=partial(_run_stream_job, stream))
