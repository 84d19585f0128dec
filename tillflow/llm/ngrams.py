"""Corpus-wide n-gram counting with 64-bit keys.

A document's tokens are its ASCII-lowercased words followed by an end marker. A leading start marker
serves only as context. A token's key is its hash. An n-gram's key combines the keys of its *context*
(all but the last token) and its *suffix* (all but the first), so any two of the three determine the third.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.blocks import (
    BlockStore,
    compress_array,
    build_shard_payloads,
    sort_hashes,
    is_run_start,
    decompress_array,
    unpack_all,
)
from tillflow.llm.text import (
    dictionary_encode_words,
    hash_words,
    lengths_to_offsets,
    null_to_empty,
    split_words,
)

# Words never contain spaces, so no word can be mistaken for one of these markers.
START, END, UNKNOWN = (
    hash_words(pa.array(["start mark", "end mark", "unknown word"]))
    .view(np.int64)
    .tolist()
)
NO_KEY = 0


def _tokenise(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, word_counts = split_words(pc.ascii_lower(docs["text"]))
    hashes, codes = dictionary_encode_words(words)
    doc_ids = pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
    is_counted = docs["counted"].to_numpy(zero_copy_only=False)
    arrays = {
        "counted": is_counted,
        "word_counts": word_counts,
        "hashes": hashes,
        "codes": codes,
    }
    return pa.record_batch(
        {"doc_ids": doc_ids}
        | {name: [compress_array(values)] for name, values in arrays.items()}
    )


def build_token_blocks(
    docs: DataFrame, block_bytes: int, is_counted: Column | bool = True
) -> BlockStore:
    """Tokenise documents (doc_id, text) once for all passes. Only rows matching ``is_counted`` contribute to counts."""
    prepared_docs = docs.select(
        F.col("doc_id").cast("long"),
        null_to_empty("text"),
        F.lit(is_counted).eqNullSafe(True),
    )
    return BlockStore(
        prepared_docs.toDF("doc_id", "text", "counted"), block_bytes, _tokenise
    )


def ngram_keys(block: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token of a block (one row per n) and the document start offsets.

    An n-gram that would extend back past its document's start marker gets ``NO_KEY``.
    """
    offsets = lengths_to_offsets(
        decompress_array(block["word_counts"][0], np.int64) + 2
    )
    starts, ends = offsets[:-1], offsets[1:] - 1
    keys = np.zeros((order, offsets[-1]), np.uint64)
    tokens = keys[0].view(np.int64)
    tokens[starts], tokens[ends] = START, END
    tokens[tokens == NO_KEY] = decompress_array(block["hashes"][0], np.int64)[
        decompress_array(block["codes"][0], np.int32)
    ]
    for length in range(1, order):
        contexts = keys[length - 1, :-1]
        suffixes = keys[length - 1, 1:]
        keys[length, 1:] = (contexts << length | contexts >> (64 - length)) ^ suffixes
        keys[length, np.minimum(starts + np.arange(length)[:, None], ends)] = NO_KEY
    return keys, starts


def suffix_key(key: Column, context: Column, order: int) -> Column:
    """Derive an n-gram's suffix key from its own key and its context key."""
    length = order - 1
    return key.bitwiseXOR(
        F.shiftleft(context, length).bitwiseOR(
            F.shiftrightunsigned(context, 64 - length)
        )
    )


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition unsigned keys into equal-width shards, so sorted keys are also sorted by shard."""
    return (keys >> 32) * shards >> 32


def _count_block_ngrams(
    block: pa.RecordBatch, order: int, share: tuple[int, int], shards: int
) -> pa.Table:
    keys, starts = ngram_keys(block, order)
    is_counted = decompress_array(block["counted"][0], np.bool_).repeat(
        np.diff(starts, append=keys.shape[1])
    )
    split_index, num_splits = share
    tables = []
    for length, order_keys in enumerate(keys):
        positions = np.flatnonzero(
            (order_keys.astype(np.uint16) * np.uint32(num_splits) >> 16 == split_index)
            & is_counted
        )
        sorted_keys, sort_indices = sort_hashes(order_keys[positions])
        run_starts = np.flatnonzero(is_run_start(sorted_keys) & (sorted_keys != NO_KEY))
        distinct_keys = sorted_keys[run_starts]
        counts = np.diff(run_starts, append=len(positions)).astype(np.uint32)
        contexts = (
            keys[length - 1, positions[sort_indices[run_starts]] - 1]
            if length
            else np.zeros_like(distinct_keys)
        )
        payloads = build_shard_payloads(
            shard_of(distinct_keys, shards),
            keys=distinct_keys,
            contexts=contexts,
            counts=counts,
        )
        tables.append(
            payloads.append_column("order", pa.repeat(length + 1, len(payloads)))
        )
    return pa.concat_tables(tables)


def _merge_shard_counts(payloads: pa.Table, min_count: int) -> pa.Table:
    keys = unpack_all(payloads["keys"], np.int64)
    sorted_keys, sort_indices = sort_hashes(keys.view(np.uint64))
    run_starts = np.flatnonzero(is_run_start(sorted_keys))
    counts = np.add.reduceat(
        unpack_all(payloads["counts"], np.uint32)[sort_indices],
        run_starts,
        dtype=np.int64,
    )
    meets_min_count = counts >= (min_count if payloads["order"][0].as_py() > 1 else 1)
    retained_indices = sort_indices[run_starts[meets_min_count]]
    rare_counts, count_of_counts = np.unique(
        counts[~meets_min_count], return_counts=True
    )
    contexts = unpack_all(payloads["contexts"], np.int64)
    merged = pa.concat_tables(
        [
            pa.table(
                {
                    "key": keys[retained_indices],
                    "context": contexts[retained_indices],
                    "count": counts[meets_min_count],
                }
            ),
            pa.table({"count": rare_counts, "tally": count_of_counts}),
        ],
        promote_options="default",
    )
    return merged.append_column("order", pa.repeat(payloads["order"][0], len(merged)))


def count_ngrams(
    blocks: BlockStore, order: int, min_count: int, share: tuple[int, int] = (0, 1)
) -> DataFrame:
    """Return exact counts (order, key, context, count) of n-grams up to ``order`` in ``build_token_blocks`` output.

    N-grams of two or more tokens with a count below ``min_count`` are pruned. In rows with a null key, ``tally``
    is the number pruned with that count. ``share=(i, n)`` counts only the i-th of n disjoint splits of the keys.
    """
    shards = blocks.count // share[1] + 1
    partial_counts = blocks.map(
        partial(_count_block_ngrams, order=order, share=share, shards=shards),
        "shard long, keys binary, contexts binary, counts binary, order long",
    )
    return partial_counts.groupBy("order", "shard").applyInArrow(
        lambda payloads: _merge_shard_counts(payloads, min_count),
        "key long, context long, count long, tally long, order long",
    )
