"""End-to-end pipelines from a raw feed, through topics, to a stored table. Each stage has its own checkpoint."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from tillflow.operators.changes import RoutingConfig
from tillflow.operators.coupons import CouponRule
from tillflow.session import run_concurrently
from tillflow.streaming.activity import keep_daily_active
from tillflow.streaming.alerts import keep_coupon_alerts
from tillflow.streaming.ingest import count_topic_traffic, forward_changes, ingest_logs
from tillflow.streaming.job import Job
from tillflow.streaming.matching import StreamJoinSpec
from tillflow.streaming.orders import keep_orders
from tillflow.streaming.sales import keep_sale_details


def logs_to_daily_active(job: Job, requests: DataFrame) -> None:
    """Ingest raw app logs and maintain the daily-active table from the startup topic."""
    ingest_logs(job, requests)
    keep_daily_active(job, job.subscribe("startup_log"))


def logs_to_coupon_alerts(
    job: Job,
    requests: DataFrame,
    rule: CouponRule = CouponRule(),
    span_seconds: int = 60,
) -> None:
    """Ingest raw app logs and emit coupon alerts from the event topic.

    Events are timestamped on receipt here, so none can be late and the allowed lateness is zero.
    """
    ingest_logs(job, requests)
    keep_coupon_alerts(
        job,
        job.subscribe("event_log"),
        rule,
        late_after_seconds=0,
        span_seconds=span_seconds,
    )


def changes_to_orders(
    job: Job, entries: DataFrame, routing: RoutingConfig = RoutingConfig()
) -> None:
    """Forward the CDC log and maintain the order table from the order topic."""
    forward_changes(job, entries, routing)
    keep_orders(job, job.subscribe("order_info"))


def changes_to_sale_details(
    job: Job,
    entries: DataFrame,
    ages_on: date,
    routing: RoutingConfig = RoutingConfig(),
    matching: StreamJoinSpec = StreamJoinSpec(),
) -> None:
    """Forward the CDC log and maintain the user and sale-detail tables from its three topics.

    Statement timestamps in the log are not guaranteed to be monotonic, so no arrival order is assumed.
    """
    forward_changes(job, entries, routing)
    streams = map(job.subscribe, ("order_info", "order_detail", "user_info"))
    keep_sale_details(job, *streams, ages_on, replace(matching, any_order=True))


def changes_to_shop_tables(job: Job, entries: DataFrame, ages_on: date) -> None:
    """Forward the CDC log and maintain the user, order and sale-detail tables."""
    changes_to_sale_details(job, entries, ages_on)
    keep_orders(job, job.subscribe("order_info"))


def relay_feeds(
    job: Job, requests: DataFrame, entries: DataFrame, ages_on: date
) -> None:
    """Publish both raw feeds to the job's topics, and run the four serving jobs as their subscribers.

    The topics may be shared and contain older messages, so subscribers start from the latest offset.
    Two of them consume the order topic, and each receives every order.
    """
    topics = ("startup_log", "event_log", "order_info", "order_detail", "user_info")
    startups, events, headers, lines, users = [
        job.subscribe(topic, from_latest=True) for topic in topics
    ]
    run_concurrently(
        job.spark,
        lambda: ingest_logs(job, requests),
        lambda: forward_changes(job, entries),
    )
    run_concurrently(
        job.spark,
        lambda: count_topic_traffic(job, from_latest=True),
        lambda: keep_daily_active(job, startups),
        lambda: keep_orders(job, headers),
        lambda: keep_coupon_alerts(job, events, late_after_seconds=0),
        lambda: keep_sale_details(
            job, headers, lines, users, ages_on, StreamJoinSpec(any_order=True)
        ),
    )
