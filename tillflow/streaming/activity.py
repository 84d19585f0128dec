"""Streaming jobs that maintain the device activity tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.actions import is_claim
from tillflow.functions.times import day_of
from tillflow.operators.activity import with_log_date_and_hour, exclude_seen
from tillflow.operators.screening import LATE_AFTER_SECONDS, is_late
from tillflow.operators.sketches import estimate_activity
from tillflow.session import run_concurrently
from tillflow.streaming.intake import EVENT_TIME, IntakeStage
from tillflow.streaming.job import Job

# Merge sessions within each partition first, so a hot device sends only a few rows to the state store.
_MERGE_SESSIONS_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def keep_daily_active(
    job: Job, startups: DataFrame, zone: str | None = None, count_stages: bool = False
) -> None:
    """Upsert each device's first startup per day, in time zone ``zone`` (UTC by default).

    Deduplication happens in the target table, so the query is stateless and never drops late messages.
    With ``count_stages``, it also records per-batch counts of received, unseen and newly stored startups,
    at the cost of reading the stored devices for the batch's date range.
    """
    job.pin("zone", zone or "UTC")
    table = layouts.DAILY_ACTIVE.at(job.store)
    metrics_table = layouts.DAILY_ACTIVE_INTAKE.at(job.store)

    def record_metrics(batch_df: DataFrame, dated_df: DataFrame, batch: str) -> None:
        min_date, max_date = dated_df.agg(F.min("log_date"), F.max("log_date")).first()
        existing_df = table.read().filter(F.col("log_date").between(min_date, max_date))
        counts = exclude_seen(dated_df, existing_df).agg(
            F.count("*").alias("unseen"),
            F.count_distinct("log_date", "mid").alias("stored"),
        )
        metrics_table.append(
            counts.withColumns(
                {"batch": F.lit(batch), "received": F.lit(batch_df.count())}
            ),
            batch,
        )

    def upsert_batch(batch_df: DataFrame, batch: str) -> None:
        dated_df = with_log_date_and_hour(batch_df, zone)
        if count_stages:
            record_metrics(batch_df, dated_df, batch)
        table.upsert(dated_df, batch)

    job.start(
        "daily_active",
        startups,
        job.quarantine("daily_active", "startup_log"),
        upsert_batch,
    )


def keep_device_registry(job: Job, startups: DataFrame) -> None:
    """Upsert each device's first-ever startup, which gives its first-seen date."""
    devices = with_log_date_and_hour(startups).withColumnsRenamed(
        {"log_date": "first_date", "ts": "first_ts"}
    )
    job.start("device_registry", devices, layouts.DEVICES.at(job.store).upsert)


def keep_activity_estimates(job: Job, startups: DataFrame) -> None:
    """Maintain approximate device and account counts per day and area. State is two small sketches per group."""
    table = layouts.ACTIVITY_ESTIMATES.at(job.store)
    job.start(
        "activity_estimates", estimate_activity(startups), table.upsert, mode="update"
    )


def keep_sessions(
    job: Job,
    startups: DataFrame,
    events: DataFrame,
    gap_minutes: int = 30,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> None:
    """Append each device's closed sessions. A session closes after more than ``gap_minutes`` of inactivity."""
    job.pin("sessions", gap_minutes, late_after_seconds)

    def filter_valid(messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("mid").isNotNull() & ~is_late(late_after_seconds))

    def start_intake(name: str, source_df: DataFrame, type_col: Column) -> DataFrame:
        return IntakeStage(
            job, name, source_df, filter_valid, ["mid", "ts", type_col]
        ).stream(late_after_seconds)

    launches, actions = run_concurrently(
        job.spark,
        lambda: start_intake(
            "session_startups", startups, F.lit(True).alias("is_launch")
        ),
        lambda: start_intake("session_events", events, F.col("evid")),
    )
    sessions = (
        launches.unionByName(actions, allowMissingColumns=True)
        .groupBy("mid", F.session_window(EVENT_TIME, f"{gap_minutes} minutes"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("is_launch").alias("launches"),
            F.count_if(F.col("is_launch").isNull()).alias("actions"),
            F.count_if(is_claim()).alias("coupons"),
        )
        .withColumn("end_date", day_of(F.col("end_ts")))
    )
    job.start(
        "sessions",
        sessions,
        layouts.SESSIONS.at(job.store).append,
        settings=_MERGE_SESSIONS_BEFORE_SHUFFLE,
    )
