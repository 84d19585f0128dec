"""The first stage of a windowed job: detect late messages so that none is silently dropped.

Spark discards rows that are behind the watermark, so this stage quarantines them first. The
remaining rows are stored, and the windowed stage reads them with a watermark that drops none of them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillflow import layouts
from tillflow.functions.times import arrival_ms
from tillflow.sources.ranges import Ranges
from tillflow.sources.tables import WRITE_NUMBER
from tillflow.streaming.job import BatchWriter, Job

EVENT_TIME = "event_time"


def _to_event_time(millis: Column) -> Column:
    """Convert epoch milliseconds to event time. The added microsecond keeps time 0 ahead of the initial watermark."""
    return F.timestamp_micros(millis * 1000 + 1)


class IntakeStage:
    """Starts the stage ``name``, which applies ``preprocess`` to ``messages`` and stores the selected ``columns``.

    Stored rows also include msg_id, row_pos and arrival_ms. ``time`` is the event-time column used for
    windowing. The ``writers`` receive all messages, unfiltered.
    """

    def __init__(
        self,
        job: Job,
        name: str,
        messages: DataFrame,
        preprocess: Callable[[DataFrame], DataFrame],
        columns: list[Column | str],
        *writers: BatchWriter,
        time: str = "ts",
    ):
        def prepare_rows(df: DataFrame) -> DataFrame:
            metadata_columns = [
                name
                for name in ("msg_id", "row_pos", WRITE_NUMBER)
                if name in df.columns
            ]
            return preprocess(df).select(
                *columns, *metadata_columns, arrival_ms().alias("arrival_ms")
            )

        def write_batch(batch_df: DataFrame, batch: str) -> None:
            df = prepare_rows(batch_df)
            clock_state = job.clock.read(name, df, batch)
            job.quarantine_disordered(name, df, clock_state.limit, batch)
            clock_columns = {
                "limit_ms": F.lit(clock_state.limit),
                "horizon_ms": F.lit(clock_state.horizon),
            }
            self._table.append(
                df.filter(F.col("arrival_ms") >= clock_state.limit).withColumns(
                    clock_columns
                ),
                batch,
            )

        self._job = job
        self._name = name
        self._time = time
        self._table = layouts.intake(
            name, prepare_rows(messages).drop(WRITE_NUMBER).schema, time
        ).at(job.store)
        job.start(name, messages, write_batch, *writers, ahead=True)

    def between(self, start_ms: int, end_ms: int) -> DataFrame:
        """Return the stored rows whose event time is in the inclusive range."""
        return self._table.read(Ranges(self._time, [(start_ms, end_ms)])).drop(
            "limit_ms", "horizon_ms"
        )

    def stream(self, allowed_lateness_seconds: int = 0) -> DataFrame:
        """Stream the stored rows with an ``event_time`` column and a watermark that lags the arrival clock."""
        clock = self._job.clock
        files_per_batch = self._job.files_per_batch
        stored_df = self._table.stream(files_per_batch=files_per_batch)
        # With a file limit, a stored batch can span micro-batches, so rows before its horizon may still be unread.
        watermark_ms = F.col("limit_ms" if files_per_batch else "horizon_ms")
        watermark_df = (
            stored_df.select(_to_event_time(watermark_ms).alias(EVENT_TIME))
            .union(
                clock.heartbeats(self._name).select(
                    _to_event_time(F.col("beat_ms") - clock.disorder_ms)
                )
            )
            .withWatermark(EVENT_TIME, f"{allowed_lateness_seconds} seconds")
        )
        data_df = stored_df.drop("limit_ms", "horizon_ms", WRITE_NUMBER)
        # These rows only advance the watermark, then explode to zero rows. Padding with null columns instead
        # would let the optimizer prune this branch, and the watermark with it, under any downstream filter.
        empty_df = watermark_df.select(
            EVENT_TIME, F.inline(F.array().cast(ArrayType(data_df.schema)))
        )
        return empty_df.unionByName(
            data_df.withColumn(EVENT_TIME, _to_event_time(F.col(self._time)))
        )
