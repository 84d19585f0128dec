"""Request/response protocol between blocks and shards for training a Katz backoff model on the corpus it scores.

A table of all n-grams and their keys is several times larger than the text. A block can recompute its
keys at any time, so only the values are stored, in key order.

First, the shards aggregate the n-gram counts and mark one of the blocks containing each n-gram as its
*leader*. Then, for each order, every block pre-aggregates the n-grams it leads by context, and the shards
merge these partial sums into each context's total and backoff weight. This avoids skew: even for a frequent
context, the continuations are never collected in one task.

Tokens are partitioned into *shares* by the preceding token. An n-gram, its suffixes of two or more tokens and
all other continuations of its context have that token in common, so shares can be processed independently.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.blocks import (
    pack_column,
    build_shard_payloads,
    sort_hashes,
    is_run_start,
    decompress_array,
    unpack_all,
    unpack_column,
)
from tillflow.llm.ngrams import END, START, shard_of
from tillflow.llm.text import lengths_to_offsets

_ROUTING_SCHEMA = "shard long, order long, share long"
COUNT_REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, count binary"
COUNT_RESPONSE_SCHEMA = f"block long, {_ROUTING_SCHEMA}, count binary, leads binary, tallies array<long>, occurrences long"
CONTEXT_REQUEST_SCHEMA = f"{_ROUTING_SCHEMA}, keys binary, count binary, freed binary, below binary, backs_off binary"
CONTEXT_RESPONSE_SCHEMA = f"block long, {_ROUTING_SCHEMA}, total binary, backoff binary"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ModelConstants(NamedTuple):
    """Per-order ``discounts``, the unigram denominator ``total``, and the probability of an ``unknown`` word."""

    discounts: Sequence[Sequence[float]]
    total: int
    unknown: float

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        """Apply the discounts for the given order to n-gram counts."""
        return counts * np.array([1.0, *self.discounts[order - 1], 1.0]).take(
            counts, mode="clip"
        )


class _DistinctKeys:
    """Sorted distinct ``keys``, the index of each key's ``first`` occurrence, and the inverse indices (``places``)."""

    def __init__(self, keys: np.ndarray):
        sorted_keys, sort_indices = sort_hashes(keys)
        is_new = is_run_start(sorted_keys)
        run_starts = np.flatnonzero(is_new)
        self.keys = sorted_keys[run_starts]
        self.first = sort_indices[run_starts]
        self.places = np.empty_like(sort_indices)
        increments = is_new.astype(np.int64)
        increments[:1] = 0
        self.places[sort_indices] = np.cumsum(increments, out=increments)

    def sums(self, values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        return np.bincount(self.places, values, len(self.keys)).astype(
            dtype, copy=False
        )


class _NgramLevel(NamedTuple):
    """The n-grams of one order, with the end position (``at``) and context key of each occurrence."""

    order: int
    at: np.ndarray
    grams: _DistinctKeys
    contexts: np.ndarray


class _BlockTokens:
    """A block's dictionary-encoded tokens. ``codes`` index ``hashes``, which ends with the start and end markers."""

    def __init__(self, block: pa.RecordBatch):
        self.hashes = np.append(
            decompress_array(block["hashes"][0], np.int64), [START, END]
        ).view(np.uint64)
        self.start_code = len(self.hashes) - 2
        self.lengths = decompress_array(block["word_counts"][0], np.int64) + 2
        offsets = lengths_to_offsets(self.lengths)
        self.starts, ends = offsets[:-1], offsets[1:] - 1
        self.codes = np.empty(offsets[-1], np.int32)
        is_word = np.ones(offsets[-1], np.bool_)
        is_word[self.starts] = is_word[ends] = False
        self.codes[is_word] = decompress_array(block["codes"][0], np.int32)
        self.codes[self.starts], self.codes[ends] = self.start_code, self.start_code + 1
        self.is_counted = decompress_array(block["counted"][0], np.bool_).repeat(
            self.lengths
        )
        self.is_counted[self.starts] = False

    def levels(self, order: int, share: tuple[int, int]) -> Iterator[_NgramLevel]:
        """Yield a share's n-grams for orders 2 to ``order``. N-grams never cross document boundaries."""
        share_index, shares = share
        is_in_share = (
            self.hashes.astype(np.uint16) * np.uint32(shares) >> 16 == share_index
        )
        is_in_share[-1] = False
        prev_positions = np.flatnonzero(is_in_share.take(self.codes))
        positions = prev_positions + 1
        first_codes = self.codes.take(prev_positions)
        last_hashes = self.hashes.take(self.codes.take(positions))
        context_keys = self.hashes.take(first_codes)
        for n in range(2, order + 1):
            if n > 2:
                can_extend = first_codes != self.start_code
                positions = positions[can_extend]
                last_hashes = last_hashes[can_extend]
                first_codes = self.codes.take(positions - (n - 1))
                context_keys = context_keys[
                    can_extend
                ] * _HASH_MULTIPLIER + self.hashes.take(first_codes)
            yield _NgramLevel(
                n,
                positions,
                _DistinctKeys(context_keys * _HASH_MULTIPLIER + last_hashes),
                context_keys,
            )


def _asks(
    keys: np.ndarray, order: int, share: int, shards: int, **values: np.ndarray
) -> pa.Table:
    payloads = build_shard_payloads(shard_of(keys, shards), keys=keys, **values)
    return payloads.add_column(1, "order", pa.repeat(order, len(payloads))).add_column(
        2, "share", pa.repeat(share, len(payloads))
    )


def _build_responses(
    asks: pa.Table, offsets: np.ndarray, **values: np.ndarray
) -> pa.Table:
    routing_columns = {
        name: asks[name] for name in ("block", "shard", "order", "share")
    }
    return pa.table(
        routing_columns
        | {name: pack_column(array, offsets) for name, array in values.items()}
    )


def _unpack_response_column(
    answers: pa.Table, order: int, share: int, name: str, dtype: type
) -> np.ndarray:
    """Unpack one column of a block's responses, in the same order as its request keys."""
    is_match = pc.and_(
        pc.equal(answers["order"], order), pc.equal(answers["share"], share)
    )
    return unpack_all(
        answers.select(["shard", name])
        .filter(is_match)
        .drop_null()
        .sort_by("shard")[name],
        dtype,
    )


def ask_word_counts(block: pa.RecordBatch, shards: int) -> pa.Table:
    """Build count requests for a block's distinct tokens, with their counts in its training documents."""
    tokens = _BlockTokens(block)
    words = _DistinctKeys(tokens.hashes)
    counts = np.bincount(tokens.codes, tokens.is_counted, len(tokens.hashes))
    return _asks(words.keys, 1, 0, shards, count=words.sums(counts, np.uint32))


def ask_ngram_counts(
    block: pa.RecordBatch, order: int, share: tuple[int, int], shards: int
) -> pa.Table:
    """Build count requests for a share's distinct n-grams of orders 2 to ``order``, with block-local training counts."""
    tokens = _BlockTokens(block)
    return pa.concat_tables(
        _asks(
            ngrams.keys,
            n,
            share[0],
            shards,
            count=ngrams.sums(tokens.is_counted[positions], np.uint32),
        )
        for n, positions, ngrams, _ in tokens.levels(order, share)
    )


def serve_count_requests(asks: pa.Table, max_count: int) -> pa.Table:
    """Return corpus-wide counts for the n-grams of one order and shard, and flag each n-gram's leader block.

    The first row also holds the sum of the counts (``occurrences``) and the count-of-counts histogram
    (``tallies``), with one bin per count from 0 to ``max_count`` and an overflow bin for higher counts.
    """
    asks = asks.sort_by("block")
    keys, offsets = unpack_column(asks["keys"], np.uint64)
    ngrams = _DistinctKeys(keys)
    counts = ngrams.sums(unpack_all(asks["count"], np.uint32), np.int64)
    is_leader = np.zeros(len(keys), np.bool_)
    is_leader[ngrams.first] = counts > 0
    null_padding = [None] * (len(asks) - 1)
    return (
        _build_responses(asks, offsets, count=counts[ngrams.places], leads=is_leader)
        .append_column(
            "tallies",
            pa.array(
                [np.bincount(np.minimum(counts, max_count + 1)).tolist(), *null_padding]
            ),
        )
        .append_column("occurrences", pa.array([int(counts.sum()), *null_padding]))
    )


def _compute_unigram_stats(
    tokens: _BlockTokens, answers: pa.Table, constants: ModelConstants
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram count and probability for each token code."""
    counts = _unpack_response_column(answers, 1, 0, "count", np.int64)[
        _DistinctKeys(tokens.hashes).places
    ]
    return counts, np.where(
        counts > 0, constants.discounted(counts, 1) / constants.total, constants.unknown
    )


def _extend_probabilities(
    token_probs: np.ndarray,
    level: _NgramLevel,
    share: int,
    answers: pa.Table,
    constants: ModelConstants,
) -> None:
    """Update ``token_probs`` in place for a level's tokens, from the previous order to the level's order."""
    n, positions, ngrams, context_keys = level
    context_indices = _DistinctKeys(context_keys[ngrams.first]).places
    counts = _unpack_response_column(answers, n, share, "count", np.int64)
    discounted_probs = (
        constants.discounted(counts, n)
        / _unpack_response_column(answers, n, share, "total", np.int64)[context_indices]
    )
    backoff_probs = (
        _unpack_response_column(answers, n, share, "backoff", np.float64)[
            context_indices
        ]
        * token_probs[positions[ngrams.first]]
    )
    token_probs[positions] = np.where(counts > 0, discounted_probs, backoff_probs)[
        ngrams.places
    ]


def _compute_context_sums(
    tokens: _BlockTokens,
    token_probs: np.ndarray,
    answers: pa.Table,
    order: int,
    share: tuple[int, int],
    constants: ModelConstants,
) -> dict[str, np.ndarray]:
    share_index = share[0]
    *lower_levels, (_, positions, ngrams, context_keys) = tokens.levels(order, share)
    for level in lower_levels:
        _extend_probabilities(token_probs, level, share_index, answers, constants)
    counts = _unpack_response_column(answers, order, share_index, "count", np.int64)
    is_leader = _unpack_response_column(answers, order, share_index, "leads", np.bool_)
    contexts = _DistinctKeys(context_keys[ngrams.first])
    leader_counts = counts * is_leader
    return {
        "keys": contexts.keys,
        "count": contexts.sums(leader_counts, np.int64),
        "freed": contexts.sums(
            leader_counts - constants.discounted(leader_counts, order)
        ),
        "below": contexts.sums(token_probs[positions[ngrams.first]] * is_leader),
        "backs_off": contexts.sums(counts == 0, np.bool_),
    }


def ask_contexts(
    block: pa.RecordBatch,
    answers: pa.Table,
    order: int,
    shares: Sequence[tuple[int, int]],
    shards: int,
    constants: ModelConstants,
) -> pa.Table:
    """Build context requests for one order and the given shares, with partial sums over the n-grams the block leads.

    The sums are the ``count``, the mass ``freed`` by discounting, and the lower-order probability (``below``).
    """
    tokens = _BlockTokens(block)
    token_probs = _compute_unigram_stats(tokens, answers, constants)[1].take(
        tokens.codes
    )
    sums_by_share = {
        share[0]: _compute_context_sums(
            tokens, token_probs, answers, order, share, constants
        )
        for share in shares
    }
    return pa.concat_tables(
        _asks(order=order, share=share_index, shards=shards, **sums)
        for share_index, sums in sums_by_share.items()
    )


def answer_contexts(asks: pa.Table) -> pa.Table:
    """Return the discounted-count denominator and the backoff weight for each context of one order and shard.

    If discounting freed no mass, one count is reserved for backoff. A block that never backs off from a
    context receives 1 instead of the weight, which compresses to almost nothing.
    """
    asks = asks.sort_by("block")
    keys, offsets = unpack_column(asks["keys"], np.uint64)
    contexts = _DistinctKeys(keys)
    counts = contexts.sums(unpack_all(asks["count"], np.int64), np.int64)
    freed_mass, lower_order_mass = (
        contexts.sums(unpack_all(asks[name], np.float64)) for name in ("freed", "below")
    )
    totals = counts + (freed_mass == 0)
    backoff_weights = (totals - counts + freed_mass) / totals / (1 - lower_order_mass)
    response_weights = np.where(
        unpack_all(asks["backs_off"], np.bool_), backoff_weights[contexts.places], 1.0
    )
    return _build_responses(
        asks, offsets, total=totals[contexts.places], backoff=response_weights
    )


def evaluate(
    block: pa.RecordBatch,
    answers: pa.Table,
    order: int,
    shares: int,
    constants: ModelConstants,
) -> pa.Table:
    """Return each document's total and in-vocabulary token counts, and its summed log counts and log probabilities."""
    tokens = _BlockTokens(block)
    counts, unigram_probs = _compute_unigram_stats(tokens, answers, constants)
    token_probs = unigram_probs.take(tokens.codes)
    token_probs[tokens.starts] = 1.0
    for share_index in range(shares):
        for level in tokens.levels(order, (share_index, shares)):
            _extend_probabilities(token_probs, level, share_index, answers, constants)
    return pa.table(
        {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": tokens.lengths - 1,
            "n_known": np.add.reduceat(
                np.sign(counts).take(tokens.codes), tokens.starts
            ),
            "log_counts": np.add.reduceat(
                np.log10(counts + 1).take(tokens.codes), tokens.starts
            ),
            "score": np.add.reduceat(np.log10(token_probs), tokens.starts),
        }
    )
