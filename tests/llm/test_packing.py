"""Tests for bin packing against optimal solutions, and for packed sequences against tokenizer output."""

import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    data_dir,
    collect_sorted_rows,
    create_session_with_conf,
    make_df,
)
from tillflow.llm import queries, token_ids
from tillflow.llm.bin_packing import best_fit_decreasing, plan_bins, reduce_by_dominance
from tillflow.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_pieces_to_sequences,
)
from tillflow.session import PIECE_ROWS

CAPACITY = 30
SIZES = st.lists(st.integers(1, CAPACITY), max_size=10) | st.lists(
    st.integers(6, 16), max_size=10
)


@cache
def fewest_bins(sizes, rooms=()):
    if not sizes:
        return len(rooms)
    size, placements = sizes[0], [(*rooms, CAPACITY - sizes[0])]
    placements += [
        (*rooms[:i], free_space - size, *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
        if free_space >= size
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(placement))) for placement in placements
    )


def expand_bins(plan):
    return [pattern.sizes for pattern in plan for _ in range(pattern.bins)]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@settings(max_examples=500, deadline=None, database=None)
@given(SIZES)
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(sizes), CAPACITY)
    remaining_sizes = tuple(Counter(remaining_counts).elements())
    assert sorted(sum(expand_bins(fixed_patterns), remaining_sizes)) == sorted(sizes)
    assert all(sum(bin_items) <= CAPACITY for bin_items in expand_bins(fixed_patterns))
    assert len(expand_bins(fixed_patterns)) + fewest_bins(
        remaining_sizes
    ) == fewest_bins(tuple(sorted(sizes, reverse=True)))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_best_fit_on_counts_matches_per_item_reference(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        loads.append(0)
        loads[
            loads.index(max(load for load in loads if load + size <= CAPACITY))
        ] += size
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(sizes), CAPACITY)))
    ) == sorted(filter(None, loads))


def test_dominance_reduction_fixes_singles_pairs_and_triples_but_skips_ambiguous_cases():
    assert reduce_by_dominance({95: 7, 70: 10**9, 30: 10**9}, 100) == (
        [((95,), 7), ((70, 30), 10**9)],
        {},
    )
    assert expand_bins(plan_bins({50: 1, 28: 1, 22: 1, 21: 1}, 100)) == [
        (50, 28, 22),
        (21,),
    ]
    assert reduce_by_dominance({40: 9, 32: 9, 28: 9}, 100) == ([((28, 40, 32), 9)], {})
    assert reduce_by_dominance({40: 9, 32: 9, 11: 9}, 100) == (
        [],
        {11: 9, 32: 9, 40: 9},
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(token_ids, "_REMEMBERED_WORDS", 40)
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(name))
    encoder = token_ids.TextEncoder(tokenizer.to_str())
    rng = random.Random(1)
    fragments = [
        *"aB's` \n ́ΣİÅ中7.",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "?!",
        "Éß",
        "'ll",
        "the",
    ]
    for batch in range(30):
        texts = [
            "".join(rng.choices(fragments[batch % 8 :], k=rng.randrange(30)))
            for _ in range(batch)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_sequences_contain_each_piece_once_without_gaps(spark):
    rng = random.Random(2)
    rows = [
        (i, generate_text(rng, rng.randrange(40)) if i % 3 else "one hot length")
        for i in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (1000, "a " * 63),
        (1001, "a " * 64),
        (1002, "very long " * 5000),
    ]
    docs = with_conflicting_columns(
        documents(create_session_with_conf(spark, {PIECE_ROWS: 40}), rows), "length"
    )
    pieces_df = chunk_documents(
        docs, queries.tokenizer_file(queries.PACKING_TOKENIZER), 1, 64
    )
    sequences = assemble_sequences(
        assign_pieces_to_sequences(with_conflicting_columns(pieces_df, "offset"), 64)
    ).collect()

    actual = []
    for sequence in sequences:
        assert len(sequence.ids) == 4 * sequence.length <= 4 * 64
        for offset, doc_id, piece, length in sequence.pieces:
            actual.append(
                (
                    doc_id,
                    piece,
                    64 * piece,
                    length,
                    bytes(sequence.ids[4 * offset : 4 * (offset + length)]),
                )
            )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected_pieces(rows, 64))
    assert len(sequences) <= 1.02 * sum(sequence.length for sequence in sequences) / 64


def test_packing_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    pieces_df = chunk_documents(
        documents(spark, []), queries.tokenizer_file(queries.PACKING_TOKENIZER), 1
    )
    assert assign_pieces_to_sequences(pieces_df).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(
            make_df(
                spark, "doc_id long, piece int, length long", [(1, 0, 9), (2, 0, None)]
            ),
            8,
        )


def test_query_packs_sample_within_one_percent_of_lower_bound(spark):
    expected = list(
        expected_pieces(
            sample_rows("documents", "doc_id", "text", scale="sf0.01"), 4096
        )
    )
    actual = queries.packed_pieces(spark, data_dir("sf0.01")).collect()
    assert collect_sorted_rows(row[:5] for row in actual) == collect_sorted_rows(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        len({row.sequence_id for row in actual})
        <= 1.01 * sum(row.length for row in actual) / 4096
    )
