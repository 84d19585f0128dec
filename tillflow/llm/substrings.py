"""Remove duplicate passages from a corpus, using a count-min sketch as a prefilter.

1. Each document block builds a sketch of its word windows. Sketches are merged per shard, so the
   merged sketch scales with the corpus and is never held on a single node.
2. Each block looks up which of its counters reached two. The sketch never underestimates, so the candidates
   include every duplicate window plus a few false positives. Only candidates are grouped, by a 128-bit hash.
3. Candidates that occur only once are discarded, and the remaining windows are removed from the texts.

The texts themselves are never shuffled; see ``blocks``.
"""

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tillflow.llm.blocks import (
    BLOCK_BYTES,
    BlockStore,
    pack_column,
    build_shard_payloads,
    unpack_all,
    unpack_column,
)
from tillflow.llm.text import (
    dictionary_encode_words,
    lengths_to_offsets,
    positions_within_runs,
    split_words,
)
from tillflow.sources.scratch import materialize, minimize_disk_usage

WINDOW_WORDS = 35

# Odd multipliers: the rolling hash base and the SplitMix64 finalizer constants.
_BASE = 0x9E3779B97F4A7C15
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_WORD_WITH_SPACING = re.compile(rb"\s*\S+\s*")


def _window_starts(word_counts: np.ndarray, window: int) -> np.ndarray:
    return np.flatnonzero(positions_within_runs(word_counts) >= window - 1) - (
        window - 1
    )


def _window_hashes(words: pa.Array, starts: np.ndarray, window: int) -> np.ndarray:
    """Compute each window's polynomial rolling hash modulo 2^64 from differences of prefix sums."""
    hashes, codes = dictionary_encode_words(words)
    powers, inverses = (
        np.cumprod(np.full(len(words), base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    prefix_sums = np.cumulative_sum(hashes[codes] * powers, include_initial=True)
    return (prefix_sums[starts + window] - prefix_sums[starts]) * inverses[starts]


@dataclass(frozen=True)
class _CountMinSketchSpec:
    """Dimensions of a count-min sketch of windows: ``depth`` rows, split into shards of ``shard_cells`` counters."""

    window: int
    depth: int
    shard_cells: int
    shards_per_row: int

    def _cells(self, words: pa.Array, starts: np.ndarray) -> np.ndarray:
        """Return each window's counter in every row, as an index into the flattened sketch."""
        row_indices = np.arange(self.depth, dtype=np.uint64)[:, None]
        hashes = _window_hashes(words, starts, self.window) + row_indices * np.uint64(
            _BASE
        )
        for multiplier in _MIXERS:
            hashes ^= hashes >> 31
            hashes *= np.uint64(multiplier)
        width = self.shard_cells * self.shards_per_row
        return ((hashes >> 8) % width + row_indices * width).view(np.int64)

    def of_block(self, docs: pa.RecordBatch) -> pa.Table:
        """Return the non-zero counters of a block's sketch, capped at two since that suffices to detect duplicates."""
        words, word_counts = split_words(docs["text"])
        cells, counts = np.unique(
            self._cells(words, _window_starts(word_counts, self.window)),
            return_counts=True,
        )
        shard_ids, offsets = np.divmod(cells, self.shard_cells)
        return build_shard_payloads(
            shard_ids,
            cells=offsets.astype(np.uint32),
            counts=np.minimum(counts, 2).astype(np.uint8),
        )

    def merge(self, payloads: pa.Table) -> pa.Table:
        """Sum one shard's counters across all blocks and return, per block, which of its counters reached two."""
        cells, offsets = unpack_column(payloads["cells"], np.uint32)
        merged_counts = np.zeros(self.shard_cells, np.uint32)
        np.add.at(
            merged_counts,
            cells,
            unpack_all(payloads["counts"], np.uint8).astype(np.uint32),
        )
        threshold_flags = pack_column(merged_counts[cells] >= 2, offsets)
        return pa.table(
            {
                "block": payloads["block"],
                "shard": payloads["shard"],
                "reached": threshold_flags,
            }
        )

    def suspects(self, docs: pa.RecordBatch, responses: pa.Table) -> pa.Table:
        """Return the start offset and hash (as two longs) of each window with an estimated count of at least two."""
        words, word_counts = split_words(docs["text"])
        starts = _window_starts(word_counts, self.window)
        _, inverse_indices = np.unique(self._cells(words, starts), return_inverse=True)
        starts = starts[
            unpack_all(responses.sort_by("shard")["reached"], np.bool_)[
                inverse_indices
            ].all(axis=0)
        ]

        word_list = pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary()))
        joined_words = pc.binary_join(word_list, b" ")[0].as_py()
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        spans = zip(offsets[starts], offsets[starts + self.window] - 1, strict=True)
        digests = np.fromiter(
            (xxh3_128_digest(joined_words[start:end]) for start, end in spans),
            "V16",
            len(starts),
        )
        high, low = digests.view(np.int64).reshape(-1, 2).T
        return pa.table({"start": starts, "high": high, "low": low})


def _remove_marked_windows(
    docs: pa.RecordBatch, marks: pa.Table, window: int
) -> pa.Table:
    _, word_counts = split_words(docs["text"])
    offsets = lengths_to_offsets(word_counts)
    starts = marks["start"].to_numpy()
    weights = marks["vote"].to_numpy()
    start_counts, end_counts = (
        np.bincount(indices, weights, offsets[-1] + 1)
        for indices in (starts, starts + window)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    n_removed = np.diff(lengths_to_offsets(is_removed)[offsets])

    texts = docs["text"].cast(pa.binary()).to_pylist()
    for doc_index in np.flatnonzero(n_removed):
        keep_mask = ~is_removed[offsets[doc_index] : offsets[doc_index + 1]]
        texts[doc_index] = b"".join(
            compress(_WORD_WITH_SPACING.findall(texts[doc_index]), keep_mask.tolist())
        )
    cleaned_texts = pa.array(texts, pa.binary()).view(pa.string())
    return pa.table(
        {
            "text": cleaned_texts,
            "row": docs["row"],
            "n_words": word_counts,
            "n_removed": n_removed,
        }
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    depth: int = 2,
    cells_per_byte: float = 1.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every word covered by a sequence of ``window`` words that repeats in the corpus.

    Duplicates are detected on the original input and all occurrences are removed, including those within one
    document, so duplicate rows all end up empty. Words are compared exactly, ignoring the whitespace between
    them, and remaining words keep their spacing. Null texts and texts shorter than the window are unchanged.
    All rows and columns are preserved; ``n_words`` (before removal) and ``n_removed`` are added or overwritten.

    The sketch has ``depth`` rows with ``cells_per_byte`` counters per input byte. Its size affects
    how many false positives are grouped, but never the result.
    """
    if window < 1 or depth < 1:
        raise ValueError("window and depth must be at least 1")
    passthrough_cols = F.struct("*").withField("text", F.lit(None).cast("string"))
    input_df = docs.drop("n_words", "n_removed").select(
        F.col("text").alias("text"), passthrough_cols.alias("row")
    )
    with minimize_disk_usage(docs.sparkSession):
        blocks = BlockStore(input_df, block_bytes)
        sketch = _CountMinSketchSpec(
            window,
            depth,
            max(int(cells_per_byte * block_bytes), 1),
            max(blocks.count, 1),
        )
        responses_df = (
            blocks.map(sketch.of_block, "shard long, cells binary, counts binary")
            .groupBy("shard")
            .applyInArrow(
                lambda payloads: sketch.merge(payloads),
                "block long, shard long, reached binary",
            )
        )
        candidates_df = materialize(
            blocks.map_with(
                responses_df, sketch.suspects, "start long, high long, low long"
            )
        )

    # Selecting candidates that occur only once avoids a join back, so very frequent passages cause no key skew.
    false_positives_df = (
        candidates_df.groupBy("high", "low")
        .agg(
            F.count("*").alias("copies"),
            F.min("block").alias("block"),
            F.min("start").alias("start"),
        )
        .filter(F.col("copies") == 1)
    )
    marks_df = candidates_df.select(
        "block", "start", F.lit(1).alias("vote")
    ).unionByName(false_positives_df.select("block", "start", F.lit(-1).alias("vote")))
    schema = (
        StructType([*input_df.schema]).add("n_words", "long").add("n_removed", "long")
    )
    cleaned_df = blocks.map_with(
        marks_df, partial(_remove_marked_windows, window=window), schema
    )
    return cleaned_df.withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    ).select("row.*", "n_words", "n_removed")
