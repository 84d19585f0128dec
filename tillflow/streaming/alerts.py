"""Live coupon-abuse alerts: final ones that wait for late events, and provisional ones that do not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.times import MINUTE_MS, arrival_ms
from tillflow.operators import coupons
from tillflow.operators.coupons import CouponRule
from tillflow.operators.screening import LATE_AFTER_SECONDS, is_late
from tillflow.session import cached
from tillflow.sources.ranges import Ranges
from tillflow.streaming.intake import EVENT_TIME, IntakeStage
from tillflow.streaming.job import Job

_ACTION = ["mid", "uid", "evid", "itemid"]
# A broker may deliver a message twice. These columns distinguish a redelivery from an action that was resent.
_MESSAGE = ["msg_id", "row_pos"]


def keep_coupon_alerts(
    job: Job,
    events: DataFrame,
    rule: CouponRule = CouponRule(),
    late_after_seconds: int = LATE_AFTER_SECONDS,
    span_seconds: int = 60,
) -> None:
    """Emit at most one alert per minute for each device that violates the coupon rule.

    The first stage stores valid events and counts skipped ones. The second keeps only two numbers
    per device, account and span as state, and rereads events for the windows that trigger an alert.
    State size is therefore independent of a device's event volume.

    Windows are evaluated ``span_seconds`` at a time. Longer spans produce the same alerts with
    less state but higher latency.
    """
    job.pin("alert_windows", rule.window_seconds, span_seconds, late_after_seconds)
    metrics_table = layouts.ALERT_INTAKE.at(job.store)
    alerts_table = layouts.ALERTS.at(job.store)
    has_device = F.col("mid").isNotNull()
    late = is_late(late_after_seconds)

    def record_metrics(batch_df: DataFrame, batch: str) -> None:
        counts = batch_df.agg(
            F.count("*").alias("received"),
            F.count_if(~has_device).alias("without_device"),
            F.count_if(has_device & late).alias("late"),
        )
        metrics_table.append(counts.withColumn("batch", F.lit(batch)), batch)

    def emit_alerts(closed_spans: DataFrame, batch: str) -> None:
        with cached(
            coupons.throttle_windows(
                coupons.find_qualifying_windows(
                    coupons.split_presence(closed_spans), rule
                )
            )
        ) as windows:
            min_end_ms, max_end_ms = windows.agg(
                F.min("window_end"), F.max("window_end")
            ).first()
            if min_end_ms is not None:
                recent_events = intake.between(min_end_ms - rule.window_ms, max_end_ms)
                alerts_table.upsert(
                    coupons.build_alerts(windows, recent_events, rule, _MESSAGE), batch
                )

    projected_df = events.drop("log_type", "os", "appid", "area", "ch", "pgid", "npgid")
    intake = IntakeStage(
        job,
        "alert_events",
        projected_df,
        lambda df: df.filter(has_device & ~late),
        [*_ACTION, "ts"],
        record_metrics,
    )
    presence = coupons.compute_streaming_presence(
        intake.stream(late_after_seconds), rule, span_seconds, EVENT_TIME
    )
    job.start("coupon_alerts", presence, emit_alerts)


def keep_provisional_alerts(
    job: Job, events: DataFrame, rule: CouponRule = CouponRule()
) -> None:
    """Emit coupon alerts as soon as a window ends, based on arrival time.

    Each batch (or heartbeat, on an idle topic) evaluates the windows that have ended since the previous
    evaluation, rounded down to the minute. An out-of-order event causes its windows to be re-evaluated.
    """
    job.pin("provisional_windows", rule.window_seconds, rule.slide_seconds)
    events_table = layouts.ARRIVED_EVENTS.at(job.store)
    alerts_table = layouts.PROVISIONAL_ALERTS.at(job.store)

    def evaluate_windows(batch_df: DataFrame, batch: str) -> None:
        new_events = batch_df.filter(F.col("arrival_ms").isNotNull())
        max_arrival_ms = job.clock.read("provisional_alerts", new_events, batch).latest
        min_arrival_ms, heartbeat_ms = batch_df.agg(
            F.min("arrival_ms"), F.max("beat_ms")
        ).first()
        evaluated_until_ms, now_ms = job.step(
            "judged_until", batch, max(max_arrival_ms, heartbeat_ms or 0)
        )
        if min_arrival_ms is not None:
            events_table.append(
                new_events.filter(F.col("mid").isNotNull()).withColumnRenamed(
                    "arrival_ms", "ts"
                ),
                batch,
            )
            evaluated_until_ms = min(evaluated_until_ms, min_arrival_ms)
        min_end_ms = evaluated_until_ms - evaluated_until_ms % MINUTE_MS
        if min_end_ms - rule.window_ms > max_arrival_ms:
            return
        recent_events = events_table.read(
            Ranges("ts", [(min_end_ms - rule.window_ms, now_ms)])
        )
        qualifying = coupons.find_qualifying_windows(
            coupons.compute_presence(recent_events, rule), rule
        )
        with cached(
            coupons.throttle_windows(
                qualifying.filter(F.col("window_end").between(min_end_ms, now_ms))
            )
        ) as windows:
            if windows.count():
                alerts_table.upsert(
                    coupons.build_alerts(windows, recent_events, rule, _MESSAGE), batch
                )

    arrivals = events.select(*_ACTION, *_MESSAGE, arrival_ms().alias("arrival_ms"))
    heartbeats = job.clock.heartbeats("provisional_alerts")
    job.start(
        "provisional_alerts",
        arrivals.unionByName(heartbeats, allowMissingColumns=True),
        evaluate_windows,
    )
