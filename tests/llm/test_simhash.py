"""Tests for SimHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import data_dir, collect_sorted_rows, make_df
from tillflow.llm import queries
from tillflow.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_pairs(fingerprints, radius=3):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_clusters(rows):
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    distinct_hashes = {simhash for _, simhash in doc_hashes}
    components = find_components(distinct_hashes, find_near_pairs(distinct_hashes))
    for doc_id, simhash in doc_hashes:
        member_ids = (
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[simhash] and other_id is not None
        )
        yield doc_id, simhash, min(member_ids, default=None)


@pytest.mark.parametrize("radius", [0, 1, 3])
def test_some_mask_excludes_any_bit_flips_within_radius_at_each_level(radius):
    fixed_bits = 0
    for _ in range(3):
        masks = build_covering_masks(radius, fixed_bits)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(not mask & sum(flipped_bits) for mask in masks)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        fixed_bits = masks[0]


@pytest.mark.parametrize("bucket_limit", [24, 1024])
def test_edges_preserve_connected_components_for_skewed_fingerprints(
    spark, bucket_limit
):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 4))) - 2**63
        for _ in range(400)
    }
    edges = build_fingerprint_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), 3, bucket_limit
    ).collect()
    expected = find_components(fingerprints, find_near_pairs(fingerprints))
    assert 10 < len(set(expected.values())) < 300
    assert find_components(fingerprints, edges) == expected


def test_groups_are_transitive_and_dedup_keeps_one_row_per_group(spark):
    rng = random.Random(2)
    base_text = generate_text(rng, 400)
    rows = [(n, f"{base_text} {generate_text(rng, n)}") for n in range(40)] + [
        (n, generate_text(rng, n - 40)) for n in range(41, 70)
    ]
    rows += [(n, "A hot COPY of one text") for n in range(100, 140)] + [
        (None, "a hot copy\nof one text")
    ]
    rows += [*EDGE_CASE_ROWS, (200, generate_text(rng, 70_000))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = list(brute_force_clusters(rows))
    actual = [
        (doc_id, simhash % 2**64, canonical_id)
        for doc_id, simhash, canonical_id in find_near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)

    canonical_rows = {
        (*row, *CONFLICTING_COLUMNS)
        for row, (_, _, canonical_id) in zip(rows, expected, strict=True)
        if row[0] == canonical_id
    }
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        canonical_rows
    )


def test_empty_corpus_has_no_groups(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_near_duplicates_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force_clusters(sample_rows("documents", "doc_id", "text"))
    actual_df = queries.near_duplicates(spark, data_dir("sf0.001"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        (doc_id, f"{simhash:016x}", canonical_id)
        for doc_id, simhash, canonical_id in expected
    )
