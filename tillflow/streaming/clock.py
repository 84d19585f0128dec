"""A job-level clock driven by message arrival time.

A message's event time ``ts`` may be far in the future. If it drove the watermark, one such message would
make Spark drop all subsequent ones. Arrival time only moves forward, and it gives an exact bound on future
input: an on-time message has a ``ts`` no older than its arrival time minus the allowed lateness.
"""

import time
from datetime import date
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import SECOND_MS, day_start_ms
from tillflow.sources.files import Folder
from tillflow.sources.inputs import file_stream_reader
from tillflow.sources.tables import WRITE_NUMBER

# Default tolerance for messages that a topic delivers out of arrival order.
DISORDER_SECONDS = 60

END_OF_TIME_MS = day_start_ms(date(2200, 1, 1))


class ClockState(NamedTuple):
    """A topic's clock state after a batch.

    Arrivals before ``limit`` were out of order in this batch. ``horizon`` is the cutoff for the next batch.
    """

    limit: int = 0
    horizon: int = 0
    latest: int = 0
    last_write: int = 0


class ArrivalClock:
    """A clock advanced by message arrivals and by heartbeats, which are stored as small files in a folder."""

    def __init__(self, folder: Folder, disorder_seconds: int = DISORDER_SECONDS):
        self.disorder_ms = disorder_seconds * SECOND_MS
        self._folder = folder
        self._lock = Lock()
        heartbeat_times = {
            int(name.removesuffix(".txt"))
            for name in folder.names()
            if name.endswith(".txt")
        }
        self._last_beat = max(heartbeat_times - {END_OF_TIME_MS}, default=0)
        self._is_heard = False
        self._quiet_from = self._last_beat
        self._quiet_since = time.monotonic()

    def advance(self, timestamp_ms: int) -> None:
        """Emit a heartbeat at ``timestamp_ms`` so that windows close on an idle topic."""
        self._write_beat(timestamp_ms)
        self._last_beat = max(self._last_beat, timestamp_ms)

    def close(self) -> None:
        """Signal end of input: no messages will arrive beyond those already available."""
        self._write_beat(END_OF_TIME_MS)

    def is_closed(self) -> bool:
        """Return whether ``close`` was called in this run or an earlier one."""
        return (self._folder / f"{END_OF_TIME_MS}.txt").exists()

    def heartbeats(self, topic: str) -> DataFrame:
        """Return a stream of all heartbeat timestamps (``beat_ms``) for a stage that consumes ``topic``."""
        with self._lock:
            self._is_heard = True
            self._restart_quiet(
                ClockState(*self._notes(topic).last_step(ClockState())).latest
            )
        heartbeat_df = file_stream_reader(self._folder.spark).text(
            self._folder.create().path
        )
        return heartbeat_df.select(F.col("value").cast("long").alias("beat_ms"))

    def read(self, topic: str, arrivals: DataFrame, batch: str) -> ClockState:
        """Advance a topic's clock from a batch's ``arrival_ms`` values. A replayed batch returns the same state.

        Messages within a single topic write are unordered, so the clock pauses while a write spans several batches.
        """
        write_col = (
            F.col(WRITE_NUMBER) if WRITE_NUMBER in arrivals.columns else F.lit(0)
        )
        latest_ms, min_write, max_write = arrivals.agg(
            F.max("arrival_ms"), F.min(write_col), F.max(write_col)
        ).first()

        def update_state(saved_state: tuple[int, ...]) -> ClockState:
            prev = ClockState(*saved_state)
            is_same_write = prev.last_write and (
                latest_ms is None or min_write == prev.last_write
            )
            limit = max(
                prev.horizon,
                max(0 if is_same_write else prev.latest, self._last_beat)
                - self.disorder_ms,
            )
            if latest_ms is None:
                return prev._replace(limit=limit, horizon=limit)
            horizon = limit if max_write else max(limit, latest_ms - self.disorder_ms)
            return ClockState(limit, horizon, max(prev.latest, latest_ms), max_write)

        with self._lock:
            if latest_ms is not None:
                self._restart_quiet(latest_ms)
            return ClockState(
                *self._notes(topic).step(batch, ClockState(), update_state)[1]
            )

    def tick(self) -> None:
        """Advance an idle job's clock with a heartbeat at the last arrival time plus the elapsed idle time.

        Wall-clock time is not used, so historical input is safe. Heartbeats back off the longer the job is idle.
        """
        with self._lock:
            idle_ms = int((time.monotonic() - self._quiet_since) * SECOND_MS)
            now_ms = self._quiet_from + idle_ms
            is_due = now_ms - max(self._last_beat, self._quiet_from) >= max(
                SECOND_MS, idle_ms // 100
            )
            if self._is_heard and self._quiet_from and is_due:
                self.advance(now_ms)

    def _restart_quiet(self, latest_ms: int) -> None:
        self._quiet_from, self._quiet_since = (
            max(self._quiet_from, latest_ms),
            time.monotonic(),
        )

    def _notes(self, topic: str) -> Folder:
        return self._folder / f"_readings/{topic}"

    def _write_beat(self, timestamp_ms: int) -> None:
        if not (self._folder / f"{timestamp_ms}.txt").exists():
            self._folder.put_text(f"{timestamp_ms}.txt", str(timestamp_ms))
