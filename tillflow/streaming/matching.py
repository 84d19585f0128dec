"""Stream-stream interval join of order headers and lines on arrival time.

Messages are buffered in two tables. Each batch is joined with the buffered messages for its orders and time
ranges using running maxima, so the cost stays linear in the number of headers and lines per order.
Both sides have ``order_id`` and ``arrival_ms``, and a ``header_version`` or a ``line_version``.
"""

from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.times import SECOND_MS
from tillflow.operators.joins import join_nearby, join_lookup
from tillflow.session import run_concurrently
from tillflow.sources.ranges import Ranges
from tillflow.sources.tables import WRITE_NUMBER, Table
from tillflow.streaming.clock import END_OF_TIME_MS
from tillflow.streaming.job import Job

# Arrival times are looked up in buckets of 10^6 milliseconds, about a quarter of an hour.
_SLOT_DIGITS = 6


@dataclass(frozen=True)
class StreamJoinSpec:
    """A header and a line of the same order match if they arrive at most ``wait_seconds`` apart.

    A buffered message is evicted once the other topic has advanced past its join window. With ``any_order``,
    arrival times may be arbitrarily out of order, so messages are never evicted.
    """

    wait_seconds: int = 300
    any_order: bool = False

    def __post_init__(self) -> None:
        if self.wait_seconds < 1:
            raise ValueError("the wait must be at least 1")

    @property
    def wait_ms(self) -> int:
        """The join window in milliseconds."""
        return self.wait_seconds * SECOND_MS


class StreamJoiner:
    """Buffers and joins a job's headers and lines. For each batch, write its ``matches`` and call ``let_wait``."""

    def __init__(self, job: Job, matching: StreamJoinSpec):
        job.pin("matching", matching.wait_seconds, matching.any_order)
        self._job, self._matching = job, matching
        self._headers = layouts.WAITING_HEADERS.at(job.store)
        self._lines = layouts.WAITING_LINES.at(job.store)

    def matches(self, headers: DataFrame, lines: DataFrame) -> DataFrame:
        """Return each line that gains a match from this batch, joined to the latest such header."""
        wait_ms = self._matching.wait_ms
        headers = headers.drop(WRITE_NUMBER)
        lines = lines.drop(WRITE_NUMBER)
        if self._headers.commits() or self._lines.commits():
            arrivals = headers.select("arrival_ms").union(lines.select("arrival_ms"))
            arrival_ranges = Ranges.around(
                arrivals, "arrival_ms", _SLOT_DIGITS, wait_ms
            )

            def union_buffered(
                new_df: DataFrame, buffer_table: Table, other_df: DataFrame
            ) -> DataFrame:
                order_ids = other_df.select("order_id").distinct()
                return new_df.unionByName(
                    join_lookup(
                        buffer_table.read(arrival_ranges),
                        order_ids,
                        ["order_id"],
                        "left_semi",
                    )
                )

            headers, lines = union_buffered(
                headers, self._headers, lines
            ), union_buffered(lines, self._lines, headers)
        header = F.struct(
            "header_version", "order_status", "create_time", "user_id", "dt"
        ).alias("header")
        candidate_headers = headers.select("order_id", "arrival_ms", header)
        matched = join_nearby(
            lines, candidate_headers, "order_id", "arrival_ms", "header", wait_ms
        )
        return matched.select(*lines.columns, "header.*").drop("arrival_ms")

    def let_wait(
        self, headers: DataFrame, lines: DataFrame, batch: str, write_future: Future
    ) -> None:
        """Buffer the new messages and evict the expired ones.

        This commits only after ``write_future`` has written the matches, so a replay still has the state it needs.
        An out-of-order message is still joined, but its counterpart may already be evicted, so it is also
        quarantined to signal that a repair is needed.
        """

        def update_buffer(
            buffer_table: Table,
            new_df: DataFrame,
            other_topic: str,
            other_df: DataFrame,
        ) -> None:
            cutoff_ms = -END_OF_TIME_MS
            if not self._matching.any_order:
                clock_state = self._job.clock.read(other_topic, other_df, batch)
                self._job.quarantine_disordered(
                    other_topic, other_df, clock_state.limit, batch
                )
                cutoff_ms = clock_state.horizon - self._matching.wait_ms
            retention_range = Ranges("arrival_ms", [(cutoff_ms, END_OF_TIME_MS)])
            expired = [
                commit
                for commit in buffer_table.commits()
                if not commit.may_hold(retention_range)
            ]
            buffer_table.append(
                new_df.filter(retention_range.condition()),
                batch,
                expired,
                complete=lambda files: write_future.result(),
            )

        run_concurrently(
            self._job.spark,
            write_future.result,
            partial(update_buffer, self._headers, headers, "sale_lines", lines),
            partial(update_buffer, self._lines, lines, "sale_headers", headers),
        )
