"""Streaming jobs that maintain the in-app event tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.actions import is_view
from tillflow.functions.times import day_of
from tillflow.operators.keyed import top_n_per_key
from tillflow.operators.screening import LATE_AFTER_SECONDS, is_late
from tillflow.streaming.intake import EVENT_TIME, IntakeStage
from tillflow.streaming.job import Job

# Deduplication key: events that match on these columns are the same action, sent more than once.
ACTION_COLUMNS = ("mid", "uid", "evid", "pgid", "npgid", "itemid", "ts")


def keep_distinct_actions(
    job: Job, events: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> None:
    """Append deduplicated actions once the watermark passes them. Late events go to a separate table.

    Uses ``groupBy`` rather than ``dropDuplicates`` because partial aggregation removes duplicates before
    the shuffle, so a client stuck in a retry loop cannot overload a single task.
    """
    job.pin("distinct_actions", late_after_seconds)
    late = is_late(late_after_seconds)

    def append_late_events(batch_df: DataFrame, batch: str) -> None:
        layouts.LATE_EVENTS.at(job.store).append(batch_df.filter(late), batch)

    actions = (
        IntakeStage(
            job,
            "action_events",
            events,
            lambda df: df.filter(~late),
            [*ACTION_COLUMNS],
            append_late_events,
        )
        .stream(late_after_seconds)
        .groupBy(EVENT_TIME, *ACTION_COLUMNS)
        .count()
        .select(*ACTION_COLUMNS, day_of(F.col("ts")).alias("log_date"))
    )
    job.start("distinct_actions", actions, layouts.ACTIONS.at(job.store).append)


def keep_trending_items(
    job: Job,
    events: DataFrame,
    size: int = 10,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    late_after_seconds: int = LATE_AFTER_SECONDS,
) -> None:
    """Append the most viewed items of each sliding window once it is closed."""
    job.pin("trending_items", window_minutes, slide_minutes, late_after_seconds)
    is_valid_view = (
        is_view() & F.col("itemid").isNotNull() & ~is_late(late_after_seconds)
    )
    view_counts = (
        IntakeStage(
            job,
            "trending_views",
            events,
            lambda df: df.filter(is_valid_view),
            ["itemid", "ts"],
        )
        .stream(late_after_seconds)
        .groupBy(
            F.window(
                EVENT_TIME, f"{window_minutes} minutes", f"{slide_minutes} minutes"
            ),
            "itemid",
        )
        .agg(F.count("*").alias("views"))
        .select(F.unix_millis("window.end").alias("window_end"), "itemid", "views")
    )

    def select_top_items(closed_windows: DataFrame) -> DataFrame:
        return top_n_per_key(
            closed_windows, ["window_end"], [F.desc("views"), "itemid"], size
        )

    job.start(
        "trending_items",
        view_counts,
        layouts.TRENDING_ITEMS.at(job.store).append,
        condense=select_top_items,
    )
