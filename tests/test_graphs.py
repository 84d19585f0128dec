"""Tests for graph algorithms on long chains, hubs and cycles."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_rows_equal, data_dir, connect_duckdb, make_df
from tillflow.operators.graphs import (
    connected_components,
    find_roots,
    find_nearest_sources,
    page_rank,
)
from tillflow.plans.shoppers import page_importance


def test_connected_components_on_long_chain_hub_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(2000, 2001), (2001, 2000)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        make_df(spark, "a int, b int", edges)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(501)),
        set(range(1000, 1300)),
        {2000, 2001},
    ]


def test_finds_nearest_source_and_breaks_ties_by_smallest_id(spark):
    groups = {"g1": "sx", "g2": "tx", "g3": "ty", "g4": "xy", "g5": "yz", "g6": "uv"}
    memberships = [(node, group) for group, nodes in groups.items() for node in nodes]
    sources_df = make_df(spark, "node string", [("s",), ("t",), ("t",), ("alone",)])
    assert_rows_equal(
        find_nearest_sources(
            make_df(spark, "node string, group string", memberships), sources_df
        ),
        [
            ("s", 0, "s"),
            ("t", 0, "t"),
            ("alone", 0, "alone"),
            ("x", 1, "s"),
            ("y", 1, "t"),
            ("z", 2, "t"),
        ],
    )


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain_rows = [(n, n - 1) for n in range(70)]
    cyclic_rows = [
        (100, 100),
        (101, 100),
        (200, 201),
        (201, 202),
        (202, 200),
        (203, 202),
    ]
    roots_df = find_roots(
        make_df(spark, "id int, parent int", [*chain_rows, *cyclic_rows, (300, None)])
    ).drop("parent")
    assert_rows_equal(
        roots_df,
        [(n, 0, n) for n, _ in chain_rows]
        + [(n, None, None) for n, _ in cyclic_rows]
        + [(300, 300, 0)],
    )


def _exact_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_page_rank_converges_with_periodic_component(spark):
    edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        ("c", "a", 5),
        ("c", "dead end", 1),
        ("d", "d", 9),
        ("d", "c", 1),
    ]
    ranked = page_rank(
        make_df(spark, "source string, target string, weight bigint", edges)
    ).collect()
    assert {row.node: row.score for row in ranked} == pytest.approx(
        _exact_page_rank(edges), rel=1e-3
    )


def test_page_importance_matches_exact_page_rank_on_sample_tables(spark):
    input_dir = data_dir("sf0.001")
    edges = (
        connect_duckdb(input_dir)
        .sql(
            "SELECT pgid, npgid, 1 FROM event_log WHERE pgid NOTNULL AND npgid NOTNULL"
        )
        .fetchall()
    )
    pages = page_importance(spark, input_dir).collect()
    assert {row.page: row.score for row in pages} == pytest.approx(
        _exact_page_rank(edges), rel=1e-3
    )
    assert sum(row.score for row in pages) == pytest.approx(1, abs=1e-9)
    for row in pages:
        assert row.moves_out == sum(source == row.page for source, _, _ in edges)
        assert row.moves_in == sum(target == row.page for _, target, _ in edges)
