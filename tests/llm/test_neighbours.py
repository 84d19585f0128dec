"""Tests for vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from tests.llm.corpora import sample_rows, with_conflicting_columns
from tests.support import data_dir, make_df
from tillflow.llm import queries
from tillflow.llm.neighbours import PRUNING_FACTOR, build_index, recall, search
from tillflow.llm.vantage_tree import TreeSearch, build_tree

SCHEMA = "vec_id long, embedding array<double>"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def brute_force_top_k(rows, query_ids, k):
    results = []
    for query_id, query in rows:
        if query_id in query_ids:
            candidates = sorted(
                (-math.sumprod(query, vector), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            )
            results += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(candidates[:k], 1)
            ]
    return results


def search_one_tree(vectors, query_vectors, factor):
    order, radii = build_tree(vectors, 32)
    return TreeSearch(order, vectors[order], radii, query_vectors, None, 10, factor)


def test_pruning_factor_one_is_exact_across_shards_and_blocks_with_ties_and_duplicates(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (600, 4)) * rng.choice([1, 1, 8], (600, 1)) + 0.5
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_df(spark, SCHEMA, rows)
    index = build_index(embeddings_df, shard_values=800, leaf_rows=8)
    result_df = search(
        index, embeddings_df.filter("vec_id % 10 = 0"), 7, factor=1, block_values=100
    )
    assert index.select("shard").distinct().count() == 3
    assert sorted(result_df.collect()) == brute_force_top_k(rows, range(0, 600, 10), 7)


@pytest.mark.parametrize("length_spread", [0.0, 1.0])
def test_larger_pruning_factor_reduces_comparisons_with_high_recall(length_spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(30, 16))[rng.integers(30, size=4000)] + 0.3 * rng.normal(
        size=(4000, 16)
    )
    vectors *= rng.lognormal(0, length_spread, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    top_k_ids = np.argsort(-(vectors[:100] @ vectors.T), axis=1)[:, :10]
    exact, approximate = (
        search_one_tree(vectors, vectors[:100], factor)
        for factor in (1, PRUNING_FACTOR)
    )
    assert (exact.ids == top_k_ids).all()
    assert approximate.compared < exact.compared < 100 * 4000
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(top_k_ids, approximate.ids, strict=True)
            ]
        )
        >= 0.9
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 1.0]),
        (2, [1e200, 0.0]),
        (3, [1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        valid_rows[1],
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, SCHEMA, rows), "id", "vector", "score"
    )
    result_df = search(
        build_index(embeddings_df), embeddings_df.filter("vec_id NOT IN (2, 3)"), 20
    )
    assert sorted(result_df.collect()) == brute_force_top_k(valid_rows, (0, 1), 20)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, SCHEMA, [])
    single_row_df = make_df(spark, SCHEMA, [(1, [1.0])])
    assert search(build_index(empty_df), single_row_df, 3).isEmpty()
    assert search(build_index(single_row_df), empty_df, 3).isEmpty()


def test_query_recall_is_at_least_90_percent(spark):
    rows = sample_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    expected = brute_force_top_k(
        rows, {vec_id for vec_id, _ in rows if vec_id % 20 == 0}, 20
    )
    result_df = queries.nearest_neighbours(spark, data_dir("sf0.1"))
    assert result_df.count() == len(expected)
    assert recall(result_df, make_df(spark, RESULT_SCHEMA, expected)) >= 0.9
