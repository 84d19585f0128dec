"""Packing documents into training sequences of bounded length, splitting only those that are too long.

Spark counts the chunks of each length. That histogram has at most ``capacity`` rows and is used to build
one packing plan for the whole corpus; see ``bin_packing``. Spark then ranks the chunks of each length
and joins them to the plan's slots. This wastes no space at shard boundaries, and the result does
not depend on how the input is partitioned.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.bin_packing import BinPattern, plan_bins
from tillflow.llm.blocks import BLOCK_BYTES, to_binary_slices, rebatch
from tillflow.llm.text import lengths_to_offsets, null_to_empty, positions_within_runs
from tillflow.llm.token_ids import TextEncoder
from tillflow.operators.ordered import rows_before, with_running_aggregates
from tillflow.sources.scratch import minimize_disk_usage

CAPACITY = 4096

_ID_TYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise rows (doc_id, text), append ``eos_id``, and split into chunks of ``capacity`` tokens plus any remainder.

    Returns doc_id, ``piece`` (the zero-based chunk index), its ``start`` in the document, its ``length``, and its
    ``ids`` as little-endian uint32 values. Null or empty text yields one chunk containing only ``eos_id``.
    Duplicate rows and null ids each produce their own chunks. Other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def generate_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_broadcast.value)
        for block in rebatch(batches, BLOCK_BYTES):
            encoded = encoder.encode(block["text"])
            token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
            ).astype(_ID_TYPE, copy=False)
            chunk_counts = token_counts // capacity + 1
            doc_indices = np.repeat(np.arange(len(block)), chunk_counts)
            chunk_indices = positions_within_runs(chunk_counts)
            lengths = np.minimum(
                token_counts[doc_indices] + 1 - chunk_indices * capacity, capacity
            )
            packed_ids = to_binary_slices(ids, lengths_to_offsets(lengths))
            columns = [
                block["doc_id"].take(doc_indices),
                chunk_indices.astype(np.int32),
                chunk_indices * capacity,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "piece", "start", "length", "ids"]
            )

    def chunk_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from generate_chunks(batches)
        # The Python worker is reused and would otherwise hold the word cache's memory through all later stages.
        pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
    )
    return texts.mapInArrow(
        chunk_partition, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_slot_table(plan: list[BinPattern]) -> pa.Table:
    """Build one row per pattern and chunk length, mapping a range of chunk ranks to sequences and offsets."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, num_sequences in plan:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + per_sequence * num_sequences,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def assign_pieces_to_sequences(
    chunks: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each chunk (doc_id, piece, length) a zero-based ``sequence_id`` and a gapless ``offset`` in that sequence.

    Chunks of equal length are assigned slots in order of doc_id and piece; each duplicate row gets its
    own slot. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    keyed_chunks = chunks.drop("sequence_id", "offset").select(
        "length", "doc_id", "piece", F.struct("*").alias("row")
    )
    with minimize_disk_usage(spark):
        ranked = with_running_aggregates(
            keyed_chunks, ["length"], ["doc_id", "piece"], rank=rows_before()
        )
    counts = dict(
        ranked.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    # Safe to broadcast: the plan has only a few patterns per possible length, so capacity bounds the table size.
    slots = F.broadcast(
        spark.createDataFrame(_build_slot_table(plan_bins(counts, capacity)))
    )
    in_slot = (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("end_rank")
    )
    return (
        ranked.join(slots, "length")
        .filter(in_slot)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate assigned chunks into sequences: sequence_id, ``length``, ``ids``, and chunk metadata in ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
