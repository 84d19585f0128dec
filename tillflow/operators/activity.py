"""Device activity metrics: daily active devices, launches and retention.

Most reports start from the daily-active rows. A device has at most one of those per day, so even
the most active device does not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import (
    SECOND_MS,
    all_hours,
    arrival_ms,
    day_of,
    floor_div,
    hour_of,
    to_local_ms,
)
from tillflow.operators.joins import join_lookup
from tillflow.operators.screening import filter_valid
from tillflow.schemas import STARTUP_FIELDS

BATCH_SECONDS = 5
SEGMENT_DIMENSIONS = ("area", "os", "ch", "vs")


def _local_time_ms(zone: str | None) -> Column:
    return to_local_ms(F.col("ts"), zone) if zone else F.col("ts")


def with_log_date_and_hour(startups: DataFrame, zone: str | None = None) -> DataFrame:
    """Keep startups with a device id, and add ``log_date`` and ``log_hour`` in time zone ``zone`` (default UTC)."""
    local_ms = _local_time_ms(zone)
    return filter_valid(startups, "startup_log").withColumns(
        {"log_date": day_of(local_ms), "log_hour": hour_of(local_ms)}
    )


def daily_active(startups: DataFrame, zone: str | None = None) -> DataFrame:
    """Return the first startup per device and day, breaking ties by lowest ``msg_id``."""
    details = F.struct(*[name for name in STARTUP_FIELDS if name != "mid"], "msg_id")
    # Most reports use only the timestamp, which lets Spark prune the second aggregate and skip the sort.
    first_startups = (
        with_log_date_and_hour(startups, zone)
        .groupBy("log_date", "mid")
        .agg(
            F.min("ts").alias("ts"),
            F.min_by(details, F.struct("ts", "msg_id")).alias("details"),
        )
    )
    return first_startups.select(
        "log_date",
        "mid",
        "details.*",
        hour_of(_local_time_ms(zone)).alias("log_hour"),
        "ts",
    )


def first_dates(active: DataFrame) -> DataFrame:
    """Return each device's first active day as ``first_date``."""
    return active.groupBy("mid").agg(F.min("log_date").alias("first_date"))


def active_by_hour(active: DataFrame) -> DataFrame:
    """Count devices by the hour of their first startup of the day, and add the daily total."""
    hourly = active.groupBy("log_date", "log_hour").agg(F.count("*").alias("devices"))
    return hourly.withColumn(
        "day_devices", F.sum("devices").over(Window.partitionBy("log_date"))
    )


def cumulative_by_hour(active: DataFrame) -> DataFrame:
    """Count the devices first seen in each of a day's 24 hours, with a running total per day."""
    by_hour = F.map_from_entries(F.collect_list(F.struct("log_hour", "devices")))
    return (
        active_by_hour(active)
        .groupBy("log_date")
        .agg(by_hour.alias("by_hour"))
        .withColumn("log_hour", F.explode(all_hours()))
        .select(
            "log_date",
            "log_hour",
            coalesce_zero(F.try_element_at("by_hour", "log_hour")).alias("devices"),
        )
        .withColumn(
            "cumulative",
            F.sum("devices").over(Window.partitionBy("log_date").orderBy("log_hour")),
        )
    )


def launches_by_hour(startups: DataFrame) -> DataFrame:
    """Count launches, devices and accounts per hour. A device counts in every hour in which it has a startup."""
    return (
        with_log_date_and_hour(startups)
        .groupBy("log_date", "log_hour")
        .agg(
            F.count("*").alias("launches"),
            F.count_distinct("mid").alias("devices"),
            F.count_distinct("uid").alias("accounts"),
        )
    )


def _device_first_date() -> Column:
    return F.min("log_date").over(Window.partitionBy("mid"))


def active_by_segment(
    active: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Count active and new devices per day and dimension value, with each value's share of the daily total."""
    day_total = F.sum("devices").over(Window.partitionBy("log_date", "dimension"))
    return (
        active.withColumn("is_new", F.col("log_date") == _device_first_date())
        .unpivot(["log_date", "is_new"], list(dimensions), "dimension", "segment")
        .groupBy("log_date", "dimension", "segment")
        .agg(F.count("*").alias("devices"), F.count_if("is_new").alias("new_devices"))
        .withColumn("share", F.col("devices") / day_total)
    )


def compute_retention(active: DataFrame) -> DataFrame:
    """Compute cohort retention: how many of each day's new devices are active ``day_offset`` days later."""
    cohort_size = F.max("devices").over(Window.partitionBy("cohort_date"))
    return (
        active.withColumn("cohort_date", _device_first_date())
        .groupBy(
            "cohort_date", F.datediff("log_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("devices"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("rate", F.col("devices") / F.col("cohort_size"))
    )


def rolling_active(active: DataFrame) -> DataFrame:
    """Compute exact 1-, 7- and 30-day active device counts and stickiness (DAU/MAU) for each day with activity.

    On any day only a device's latest visit is counted, so a visit is valid until the device's next
    one. This lets visits be pre-aggregated before they are exploded over the following days.
    """
    next_visit = F.lead("log_date").over(Window.partitionBy("mid").orderBy("log_date"))

    def count_active_within(days: int) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col("visits")))

    return (
        active.select(
            "log_date",
            F.least(F.datediff(next_visit, "log_date"), F.lit(30)).alias("lasts"),
        )
        .groupBy("log_date", "lasts")
        .agg(F.count("*").alias("visits"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("log_date", F.col("age")).alias("log_date"))
        .agg(
            count_active_within(1).alias("dau"),
            count_active_within(7).alias("active_7d"),
            count_active_within(30).alias("active_30d"),
        )
        .filter(F.col("dau").isNotNull())
        .withColumn("stickiness", F.col("dau") / F.col("active_30d"))
    )


def _with_batch_number(startups: DataFrame, batch_seconds: int) -> DataFrame:
    return startups.withColumn(
        "batch_no", floor_div(arrival_ms(), batch_seconds * SECOND_MS)
    )


def exclude_seen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop startups whose (log_date, mid) is already in ``seen``, such as the stored daily-active table."""
    join_keys = ["log_date", "mid"]
    return join_lookup(startups, seen.select(*join_keys), join_keys, "left_anti")


def exclude_seen_in_earlier_batches(
    startups: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Drop startups whose device was already seen that day in an earlier arrival batch."""
    batched = _with_batch_number(with_log_date_and_hour(startups), batch_seconds)
    first_batches = batched.groupBy("log_date", "mid").agg(
        F.min("batch_no").alias("batch_no")
    )
    unseen = join_lookup(batched, first_batches, first_batches.columns, "left_semi")
    return unseen.select("msg_id", "batch_no", "log_date", "mid", "ts")


def deduplication_counts(
    startups: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count startups per arrival batch: those received, those from devices not yet seen that day, and those stored."""
    batched = _with_batch_number(startups, batch_seconds)
    received_counts = batched.groupBy("batch_no").agg(F.count("*").alias("received"))
    deduplicated_counts = (
        with_log_date_and_hour(batched)
        .groupBy("log_date", "mid", "batch_no")
        .count()
        .groupBy("log_date", "mid")
        .agg(
            F.min("batch_no").alias("batch_no"),
            F.min_by("count", "batch_no").alias("count"),
        )
        .groupBy("batch_no")
        .agg(F.sum("count").alias("unseen"), F.count("*").alias("stored"))
    )
    return received_counts.join(deduplicated_counts, "batch_no", "left").fillna(
        0, ["unseen", "stored"]
    )
