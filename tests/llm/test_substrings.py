"""Tests for repeated passage removal against a brute-force reference implementation."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import data_dir, connect_duckdb, collect_sorted_rows
from tillflow.llm import queries, queries_sql, substrings
from tillflow.llm.substrings import remove_repeated_passages
from tillflow.sources.scratch import materialize


def brute_force_dedup(rows, window):
    def extract_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    counts = Counter(ngram for _, text in rows for ngram in extract_ngrams(text))
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, [
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        ], len(words(text)), len(removed_positions)


@pytest.mark.parametrize(
    ("window", "cells_per_byte"), [(1, 1.0), (3, 0.001), (35, 1.0)]
)
def test_result_is_exact_despite_sketch_collisions(spark, window, cells_per_byte):
    rng = random.Random(window)
    shared_passages = [generate_text(rng, length) for length in (34, 35, 60)]
    rows = [
        (
            n,
            f"{generate_text(rng, rng.randrange(50))}\n{shared_passages[n % 3] * (n % 2)}\t{generate_text(rng, 9)}",
        )
        for n in range(120)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "la " * 36),
        (201, "lo " * 35),
        (202, generate_text(rng, 30_000)),
        (203, shared_passages[1].upper()),
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window, cells_per_byte=cells_per_byte, block_bytes=5000
    )
    actual = [
        (doc_id, words(text), n_words, n_removed)
        for doc_id, text, n_words, n_removed in deduped_df.collect()
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        brute_force_dedup(rows, window)
    )


def test_sketch_filters_out_most_unique_windows_before_grouping(spark, monkeypatch):
    candidate_dfs = []
    monkeypatch.setattr(
        substrings,
        "materialize",
        lambda df: candidate_dfs.append(materialize(df)) or candidate_dfs[-1],
    )
    rng = random.Random(1)
    remove_repeated_passages(
        documents(spark, [(n, generate_text(rng, 1034)) for n in range(50)]),
        block_bytes=50_000,
    )
    assert 0 < candidate_dfs[0].count() < 0.05 * 50_000


def test_preserves_whitespace_null_text_and_other_columns(spark):
    rows = [
        (1, " Keep\tthis  a b\nc and\r\nthat "),
        (2, "a  b c"),
        (3, None),
        (4, "ends with a b"),
        (5, "c starts\n"),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows), "n_words"), window=3
    )
    expected_texts = [
        " Keep\tthis  and\r\nthat ",
        "",
        None,
        "ends with a b",
        "c starts\n",
    ]
    expected_counts = [(7, 3), (3, 3), (0, 0), (4, 0), (2, 0)]
    assert collect_sorted_rows(deduped_df) == [
        (n + 1, expected_texts[n], *CONFLICTING_COLUMNS, *expected_counts[n])
        for n in range(5)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_corpus_without_full_windows_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


def test_repeated_passages_query_matches_reference_sql(spark):
    expected = (
        connect_duckdb(data_dir("sf0.001"), ["documents"])
        .sql(queries_sql.REPEATED_PASSAGES)
        .fetchall()
    )
    assert collect_sorted_rows(
        queries.repeated_passages(spark, data_dir("sf0.001"))
    ) == collect_sorted_rows(expected)
