"""Report order headers and lines that are still unmatched when their join window expires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.times import SECOND_MS, floor_div
from tillflow.operators.joins import join_lookup
from tillflow.operators.orders import clean_headers, clean_lines
from tillflow.session import run_concurrently
from tillflow.streaming.intake import EVENT_TIME, IntakeStage
from tillflow.streaming.job import Job
from tillflow.streaming.matching import StreamJoinSpec


def _start_intake(job: Job, side: str, messages: DataFrame) -> IntakeStage:
    is_line = side == "line"
    columns = [
        F.lit(side).alias("side"),
        F.col("order_id" if is_line else "id").alias("order_id"),
        F.when(F.lit(is_line), F.col("id")).alias("order_detail_id"),
    ]
    clean_fn = clean_lines if is_line else clean_headers
    return IntakeStage(
        job, f"{side}_arrivals", messages, clean_fn, columns, time="arrival_ms"
    )


def _unmatched_intervals(arrivals: DataFrame, wait_seconds: int) -> DataFrame:
    """Return the interval (``first`` to ``last``) of unmatched arrivals per order, join side and time block.

    Each block is ``wait_seconds`` long. Only two arrivals from the other side affect it: the last one
    before the block ends and the first one after it starts.
    """
    wait_ms = wait_seconds * SECOND_MS
    arrival = F.col("arrival_ms")
    block_start = F.unix_millis("window.start") + wait_ms
    block_end = block_start + wait_ms

    def build_interval(side: str) -> Column:
        is_same_side = F.col("side") == side
        in_block = F.when(
            is_same_side & (arrival >= block_start) & (arrival < block_end), arrival
        )
        matched_until = F.max(
            F.when(~is_same_side & (arrival < block_end), arrival + wait_ms)
        )
        matched_from = F.min(
            F.when(~is_same_side & (arrival >= block_start), arrival - wait_ms)
        )
        first = F.greatest(F.min(in_block), matched_until + 1)
        last = F.least(F.max(in_block), matched_from - 1)
        has_interval = F.min(in_block).isNotNull() & (first <= last)
        return F.when(
            has_interval,
            F.struct(
                F.lit(side).alias("side"), first.alias("first"), last.alias("last")
            ),
        )

    return (
        arrivals.select(
            "order_id",
            "side",
            arrival,
            F.window(
                EVENT_TIME, f"{3 * wait_seconds} seconds", f"{wait_seconds} seconds"
            ),
        )
        .groupBy("order_id", "window")
        .agg(
            F.array_compact(
                F.array(build_interval("header"), build_interval("line"))
            ).alias("stretches")
        )
        .select(
            "order_id",
            floor_div(block_start, wait_ms).alias("block"),
            F.inline("stretches"),
        )
    )


def keep_expired_messages(
    job: Job,
    headers: DataFrame,
    lines: DataFrame,
    wait_seconds: int = StreamJoinSpec.wait_seconds,
) -> None:
    """Append each valid header or line that has no match within ``wait_seconds``, for later repair.

    An outer join would pair every header with every line of its order just to find the unmatched rows.
    Instead, the first stage records each arrival. The second keeps a few timestamps per order as
    state, and rereads arrivals only for the unmatched intervals.
    """
    job.pin("expiry_wait", wait_seconds)
    expired_table = layouts.EXPIRED_MESSAGES.at(job.store)
    wait_ms = wait_seconds * SECOND_MS
    arrival = F.col("arrival_ms")

    def append_expired(intervals: DataFrame, batch: str) -> None:
        time_range = intervals.agg(F.min("first"), F.max("last")).first()
        recent_arrivals = header_intake.between(*time_range).unionByName(
            line_intake.between(*time_range)
        )
        candidates = join_lookup(
            recent_arrivals.withColumn("block", floor_div(arrival, wait_ms)),
            intervals,
            ["order_id", "side", "block"],
        )
        unmatched_df = candidates.filter(arrival.between(F.col("first"), F.col("last")))
        expired_table.append(
            unmatched_df.withColumn("expired_ms", arrival + wait_ms), batch
        )

    header_intake, line_intake = run_concurrently(
        job.spark,
        lambda: _start_intake(job, "header", headers),
        lambda: _start_intake(job, "line", lines),
    )
    arrivals = header_intake.stream().unionByName(line_intake.stream())
    job.start(
        "expired_messages", _unmatched_intervals(arrivals, wait_seconds), append_expired
    )
