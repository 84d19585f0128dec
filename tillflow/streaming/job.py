"""Runtime context for a streaming job: its sources, sinks and stage triggers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import partial
from threading import Lock
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow import layouts
from tillflow.operators.messages import TOPIC_BY_SOURCE, decode
from tillflow.operators.screening import build_quarantine_records
from tillflow.schemas import MESSAGE_SCHEMAS
from tillflow.session import (
    SHUFFLE_PARTITIONS,
    cached,
    session_settings,
    run_concurrently,
)
from tillflow.sources.files import Folder
from tillflow.sources.inputs import stream_input
from tillflow.sources.tables import WRITE_NUMBER
from tillflow.sources.topics import FolderTopics, Topics
from tillflow.streaming.clock import DISORDER_SECONDS, ArrivalClock

log = logging.getLogger(__name__)

_AQE_ENABLED = "spark.sql.adaptive.enabled"
# Micro-batches are small and cached only for seconds. Compressing them, keeping empty partitions and
# rendering detailed query plans would each cost more than the processing itself.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.ui.explainMode": "simple",
}
_MIN_READ_PARTITIONS = "spark.sql.files.minPartitionNum"
_START_LOCK = Lock()

BatchWriter = Callable[[DataFrame, str], object]


class Job:
    """Runtime context for a streaming job. Exiting its ``with`` block waits for all stages to terminate.

    ``source`` holds the input tables, ``output`` the output tables and ``progress`` the checkpoints.
    Running again with the same ``progress`` resumes where the last run stopped.

    With a trigger ``interval`` such as '5 seconds' the job runs until it is stopped. Without one it
    processes the available input, ``files_per_batch`` at a time, and terminates. A ``final`` run also marks
    the end of input, which closes all open windows, sessions and pending joins. In a running job they
    also close automatically when the input is idle.

    Windows and joins expect input in arrival order, with a tolerance of ``disorder_seconds``. Messages
    later than that go to ``quarantine/<stage>/out_of_order``.

    ``topics`` default to folders in the output. ``partitions`` overrides the session's shuffle partition
    count; Spark keeps the value from a job's first run for the lifetime of its checkpoints.
    A large batch of any one feed or topic is also read by that many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | None,
        output: str,
        progress: str,
        *,
        interval: str | None = None,
        files_per_batch: int | None = None,
        final: bool = False,
        disorder_seconds: int = DISORDER_SECONDS,
        topics: Topics | None = None,
        partitions: int | None = None,
    ):
        if final and (interval or files_per_batch):
            raise ValueError(
                "a final run takes all remaining input at once; catch up in an ordinary run first"
            )
        self.spark = spark
        self.store = Folder(spark, output)
        self.topics = topics or FolderTopics(self.store)
        self._source = source
        self._progress = Folder(spark, progress)
        self._interval = interval
        self.files_per_batch = files_per_batch
        self._settings = {SHUFFLE_PARTITIONS: str(partitions)} if partitions else {}
        # A file stream reads this on every batch from the session that defined it, not from its query's cloned session.
        self._while_open = {_MIN_READ_PARTITIONS: str(partitions)} if partitions else {}
        self._opened = ExitStack()
        self.stages: dict[str, StreamingQuery] = {}
        self.clock = ArrivalClock(self._progress / "clock", disorder_seconds)
        if final:
            self.clock.close()
        elif self.clock.is_closed():
            raise ValueError(
                f"a final run has closed {self._progress.path}; use a new progress folder"
            )

    def run(
        self, define_stages: Callable[..., None], *inputs: str, **options: object
    ) -> None:
        """Call ``define_stages(job, *streams, **options)`` on the named input tables and await termination."""
        with self:
            define_stages(self, *map(self.stream, inputs), **options)

    def pin(self, name: str, *values: object) -> None:
        """Persist parameters that the job's state depends on, and raise if it resumes with different values."""
        requested = quote("_".join(map(str, values)), safe="").replace("%", "~")
        if (pinned := self._progress.remember(name, requested)) != requested:
            raise ValueError(
                f"{self._progress.path} was started with {name} {pinned} and cannot resume with {requested}"
            )

    def step(self, name: str, batch: str, value: int) -> tuple[int, int]:
        """Advance a persisted high-water mark and return its previous and current values. Idempotent per batch."""
        (previous,), (current,) = (self._progress / name).step(
            batch, [0], lambda state: [max(*state, value)]
        )
        return previous, current

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream."""
        if self._source is None:
            raise ValueError(f"reading {name} needs a folder of input tables")
        df = stream_input(self.spark, self._source, name, self.files_per_batch)
        return df.withColumn("row_pos", F.lit(0)) if name in MESSAGE_SCHEMAS else df

    def listen(self, topic: str, from_latest: bool = False) -> DataFrame:
        """Stream a topic's JSON messages. ``from_latest`` skips those published before the job first subscribed."""
        return self.topics.subscribe(
            topic, self._progress, from_latest, self.files_per_batch
        )

    def subscribe(self, name: str, from_latest: bool = False) -> DataFrame:
        """Stream a source's topic, decoded into the same row format as ``stream``."""
        return decode(self.listen(TOPIC_BY_SOURCE[name], from_latest), name)

    def quarantine(self, name: str, source: str) -> BatchWriter:
        """Return a writer that quarantines a source's invalid messages under ``name``, with the reason and no phone number."""
        table = layouts.quarantine(name, source).at(self.store)

        def write_invalid(messages: DataFrame, batch: str) -> None:
            invalid_df = build_quarantine_records(messages, source)
            if not invalid_df.isEmpty():
                log.info(
                    "%s: quarantined %d messages of %s",
                    name,
                    table.append(invalid_df, batch),
                    source,
                )

        return write_invalid

    def quarantine_disordered(
        self, name: str, df: DataFrame, cutoff_ms: int, batch: str
    ) -> None:
        """Quarantine rows whose ``arrival_ms`` is before the cutoff, under the stage's name."""
        late_df = df.filter(F.col("arrival_ms") < cutoff_ms).drop(WRITE_NUMBER)
        if cutoff_ms and not late_df.isEmpty():
            table = layouts.out_of_order(name, late_df.schema).at(self.store)
            count = table.append(
                late_df.withColumn("reason", F.lit("out_of_order")), batch
            )
            log.warning(
                "%s: quarantined %d messages that came out of arrival order",
                name,
                count,
            )

    def start(
        self,
        stage: str,
        stream_df: DataFrame,
        *writers: BatchWriter,
        condense: Callable[[DataFrame], DataFrame] | None = None,
        mode: str = "append",
        ahead: bool = False,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Start a stage that passes each non-empty micro-batch of ``stream_df`` to all ``writers`` concurrently.

        The batch is computed once, after the optional ``condense`` transform. Each writer also receives a
        batch ID that is stable across replays. With ``ahead`` the call blocks until the backlog is processed,
        so that downstream stages can read the output. ``settings`` apply to this stage only.
        """
        checkpoint = self._progress / stage
        # A new checkpoint restarts batch numbering at 0, so batch IDs are prefixed with a checkpoint ID.
        checkpoint_id = checkpoint.remember("writer", uuid4().hex[:12])
        # Spark disables adaptive execution in a stateful query, but the writers' joins are batch queries.
        writer_settings = {
            _AQE_ENABLED: self.spark.conf.get(_AQE_ENABLED)
        } | _SMALL_BATCH_SETTINGS

        # Wrapping rows in a struct hides the state's partitioning from the batch. Otherwise Spark would miss
        # the cache when a plan uses the batch twice, and would rerun the stateful operators.
        wrapped_df = stream_df.select(F.struct("*").alias("row"))

        def process_batch(micro_batch: DataFrame, epoch_id: int) -> None:
            batch_df = micro_batch.select("row.*")
            batch_df = condense(batch_df) if condense else batch_df
            with session_settings(batch_df.sparkSession, writer_settings), cached(
                batch_df
            ):
                # count() evaluates every partition, which state stores require even if there is nothing to write.
                if batch_df.count():
                    run_concurrently(
                        self.spark,
                        *[
                            partial(writer, batch_df, f"{checkpoint_id}_{epoch_id}")
                            for writer in writers
                        ],
                    )

        def start_query(**trigger: object) -> StreamingQuery:
            writer = (
                wrapped_df.writeStream.outputMode(mode)
                .foreachBatch(process_batch)
                .trigger(**trigger)
            )
            # A query copies the session's settings when it starts.
            with _START_LOCK, session_settings(
                self.spark, {**self._settings, **(settings or {})}
            ):
                self.stages[stage] = writer.start(checkpointLocation=checkpoint.path)
            return self.stages[stage]

        if ahead:
            start_query(availableNow=True).awaitTermination()
        if self._interval:
            start_query(processingTime=self._interval)
        elif not ahead:
            start_query(availableNow=True)

    def catch_up(self) -> None:
        """Block until every stage of a running job has processed all available input."""
        for query in self.stages.values():
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all stages. Any in-flight batch is replayed by the next run."""
        for query in self.stages.values():
            query.stop()

    def __enter__(self) -> Job:
        self._opened.enter_context(session_settings(self.spark, self._while_open))
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        try:
            pending = [] if exc_type else list(self.stages.values())
            while pending:
                pending[0].awaitTermination(1)
                # awaitTermination() raises the exception of a failed stage.
                pending = [
                    query
                    for query in pending
                    if query.isActive or not query.awaitTermination(1)
                ]
                if self._interval and all(map(_is_idle, self.stages.values())):
                    self.clock.tick()
        finally:
            with self._opened:
                self.stop()


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query's last trigger found no new data. A query with a backlog is never idle."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
