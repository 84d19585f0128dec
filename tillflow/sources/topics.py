"""Topics of unkeyed JSON messages, backed by folders or a Kafka broker.

A message consists of a JSON payload (``value``), its position in producer order (``msg_id`` and ``row_pos``),
and its receive timestamp (``ts``). Publishing also requires a ``topic`` column.
"""

import time
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.files import Folder
from tillflow.sources.tables import FamilyLayout

_TOPIC_LAYOUT = FamilyLayout(
    "topics",
    "msg_id bigint, row_pos int, ts bigint, value string, topic string",
    format="json",
    merges=False,
    split_by="topic",
)
_ENVELOPE_COLUMNS = ("msg_id", "row_pos", "ts")


class Topics(Protocol):
    """The message broker interface used by jobs."""

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Send each message of a named batch to its topic."""

    def subscribe(
        self,
        topic: str,
        progress: Folder,
        from_latest: bool,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Read a topic as a stream. With ``from_latest``, a new subscriber skips previously published messages."""


def _get_or_init_start_offset(progress: Folder, topic: str, current_offset: int) -> int:
    """Return the subscriber's start offset, persisting ``current_offset`` on the first run and reusing it later."""
    return int((progress / "subscriptions").remember(topic, str(current_offset)))


class FolderTopics:
    """Topics backed by folders of JSON Lines files in a store. Publishing a batch is idempotent."""

    def __init__(self, store: Folder):
        self._files = _TOPIC_LAYOUT.at(store)

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Append each message of a named batch to its topic's folder."""
        self._files.append(messages, batch)

    def subscribe(
        self,
        topic: str,
        progress: Folder,
        from_latest: bool,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Read a topic's folder as a stream."""
        table = self._files.member(topic)
        return table.stream(
            (
                _get_or_init_start_offset(progress, topic, table.last_write())
                if from_latest
                else 0
            ),
            files_per_batch,
        )

    def read(self) -> DataFrame:
        """Return all messages published so far, including the ``topic`` column."""
        return self._files.read()


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records. Envelope columns become headers, so the value stays plain JSON."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _ENVELOPE_COLUMNS
    ]
    return messages.select("topic", "value", F.array(*headers).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    If the producer sent no headers, ordering falls back to broker timestamp, then partition, then offset.
    These take 42, 12 and 40 bits respectively, packed into ``msg_id`` and ``row_pos``.
    """

    def get_header(name: str) -> Column:
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return F.get(matching_headers, 0)["value"].cast("string").try_cast("long")

    fallback_id = F.expr(
        "shiftleft(unix_millis(timestamp), 21) + shiftleft(partition, 9) + shiftright(offset, 31)"
    )
    return records.select(
        F.coalesce(get_header("msg_id"), fallback_id).alias("msg_id"),
        F.coalesce(get_header("row_pos"), F.col("offset") % 2**31)
        .cast("int")
        .alias("row_pos"),
        F.coalesce(get_header("ts"), F.unix_millis("timestamp")).alias("ts"),
        F.col("value").cast("string"),
    )


class KafkaTopics:
    """Topics on a Kafka broker. Requires the ``spark-sql-kafka-0-10`` package on Spark's classpath.

    A replayed batch is resent with the same message IDs, which leaves keyed tables unchanged.
    ``files_per_batch`` is ignored; limit the batch size with the ``maxOffsetsPerTrigger`` option.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._options = {
            "kafka.bootstrap.servers": servers,
            "includeHeaders": "true",
            **(options or {}),
        }

    def publish(self, messages: DataFrame, batch: str) -> None:
        """Send each message to its topic."""
        to_kafka_records(messages).write.format("kafka").options(**self._options).save()

    def subscribe(
        self,
        topic: str,
        progress: Folder,
        from_latest: bool,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Read a topic as a stream. Each query tracks offsets in its own checkpoint, so it sees every message."""
        start_options = {"startingOffsets": "earliest"}
        if from_latest:
            start_ms = _get_or_init_start_offset(
                progress, topic, time.time_ns() // 1_000_000
            )
            start_options = {
                "startingTimestamp": str(start_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return from_kafka_records(
            self._spark.readStream.load(
                format="kafka", subscribe=topic, **start_options, **self._options
            )
        )
