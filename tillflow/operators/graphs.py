"""Graph algorithms as iterative joins. Each pass is materialized to scratch space, and all run to convergence."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero
from tillflow.operators.joins import join_lookup
from tillflow.session import piece_rows, shuffle_partitions
from tillflow.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
    release,
)


def _pick_representatives(
    edges: DataFrame, seed: int, num_partitions: int
) -> DataFrame:
    """Map each node to a representative in three hops, each to the lowest-hash node among itself and its neighbours."""
    a, b = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    next_hop = materialize(
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("first")
        )
        .groupBy("node")
        .agg(F.min("first")["node"].alias("leader"))
        .coalesce(num_partitions)
    )
    representatives = materialize(
        _relabel(_relabel(next_hop, "leader", next_hop), "leader", next_hop).coalesce(
            num_partitions
        )
    )
    release(next_hop)
    return representatives


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    labels = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_label")
    )
    return (
        join_lookup(df, labels, [column], "left")
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (a, b) with its connected ``component``.

    Every pass merges each node into a randomly ranked neighbour, which shrinks the graph by a
    constant factor whatever its shape (randomised contraction; Bögeholz, Brand and Todor, 2020).
    Nodes that have only self-loops are omitted.
    """
    mappings: list[DataFrame] = []
    to_release: list[DataFrame] = []
    num_partitions = shuffle_partitions(edges.sparkSession)
    while True:
        canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges, edge_count = materialize_with_count(
            canonical_edges.distinct().coalesce(num_partitions)
        )
        # Use fewer partitions as the graph shrinks, to reduce the number of tasks and output files.
        num_partitions = edge_count // piece_rows(edges.sparkSession) + 1
        release(*to_release)
        to_release = [edges]
        if mappings and not edge_count:
            break
        mappings.append(_pick_representatives(edges, len(mappings), num_partitions))
        edges = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
    # Compose the mappings in reverse, smallest first, so the large initial mapping is joined only once.
    labels = reduce(
        lambda acc, mapping: _relabel(mapping, "leader", acc), reversed(mappings)
    )
    return labels.select("node", F.col("leader").alias("component"))


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from ``sources`` (node), where nodes sharing a group in (node, group) are neighbours.

    Returns each reachable node with its ``hops`` and the smallest ``source`` at that distance. Each iteration
    joins nodes to groups and back, which avoids pairing group members with each other. Each group is visited
    once. The frontier and its groups are both materialized, so memberships are not shuffled while those are small.
    """
    initial_frontier = sources.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("source")
    )
    frontier, frontier_size = materialize_with_count(initial_frontier.distinct())
    layers, prev_groups = [frontier], []
    for hops in count(1):
        if not frontier_size:
            return reduce(DataFrame.unionByName, layers)
        min_source = F.min("source").alias("source")
        groups = (
            join_lookup(memberships, frontier, ["node"])
            .groupBy("group")
            .agg(min_source)
        )
        # No full visited set is needed: visited groups here led to this frontier; new ones have no visited node outside it.
        groups = materialize(
            groups.join(prev_groups[0], "group", "left_anti") if prev_groups else groups
        )
        release(*prev_groups)
        prev_groups = [groups]
        neighbours = (
            join_lookup(memberships, groups, ["group"])
            .groupBy("node")
            .agg(F.lit(hops).alias("hops"), min_source)
        )
        frontier, frontier_size = materialize_with_count(
            neighbours.join(frontier, "node", "left_anti")
        )
        layers.append(frontier)


def find_roots(nodes: DataFrame) -> DataFrame:
    """Add ``root_id`` and ``depth`` to nodes (id, parent). Both are null if the parent chain leads to a cycle.

    A node whose parent is not among the nodes is a root. Pointer jumping doubles the distance covered
    in every pass, so a chain of n nodes takes about log2(n) passes.
    """
    nodes = materialize(nodes)
    children = materialize(
        join_lookup(
            nodes.select("id", "parent").dropna(),
            nodes.select(F.col("id").alias("parent")),
            ["parent"],
            "left_semi",
        )
    )
    paths = children.select(
        "id",
        F.col("parent").alias("ancestor"),
        F.lit(1).alias("depth"),
        F.lit(False).alias("done"),
    )
    resolved_count = 0
    prev_resolved_count = -1
    to_release = []
    # If a pass resolves no new nodes, the remaining ones can never reach a root.
    while resolved_count > prev_resolved_count:
        ancestor_paths = paths.select(
            F.col("id").alias("ancestor"),
            F.struct("ancestor", "depth", "done").alias("next"),
        )
        extended = join_lookup(
            paths.filter(~F.col("done")), ancestor_paths, ["ancestor"], "left"
        ).select(
            "id",
            F.coalesce("next.ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + coalesce_zero("next.depth")).alias("depth"),
            F.coalesce("next.done", F.lit(True)).alias("done"),
        )
        prev_resolved_count = resolved_count
        paths, resolved_count = materialize_with_metric(
            paths.filter("done").unionByName(extended), F.count_if("done")
        )
        release(*to_release)
        to_release = [paths]
    is_root = F.col("done").isNull()
    return nodes.join(paths, "id", "left").select(
        *nodes.columns,
        F.when(is_root, F.col("id"))
        .when(F.col("done"), F.col("ancestor"))
        .alias("root_id"),
        F.when(is_root, 0).when(F.col("done"), F.col("depth")).alias("depth"),
    )


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-4,
    steps_per_pass: int = 6,
) -> DataFrame:
    """Compute ``weight_in``, ``weight_out`` and PageRank ``score`` per node of directed edges (source, target, weight).

    Dangling nodes teleport uniformly to all nodes. Iteration stops once no score changes by more than a
    small fraction of the per-node teleport mass, which keeps every relative error under ``tolerance``.
    """
    edges = materialize(edges)
    endpoints = edges.select(
        F.col("source").alias("node"), F.col("weight").alias("weight_out")
    ).unionByName(
        edges.select(F.col("target").alias("node"), F.col("weight").alias("weight_in")),
        allowMissingColumns=True,
    )
    degrees = [
        coalesce_zero(F.sum(name)).alias(name) for name in ("weight_in", "weight_out")
    ]
    nodes, node_count = materialize_with_count(endpoints.groupBy("node").agg(*degrees))
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))

    transitions = join_lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).select(
        "node",
        "target",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    # A zero-weight self-loop keeps each node in every iteration and carries its previous score and teleport probability.
    teleport_prob = F.when(F.col("weight_out") == 0, 1.0).otherwise(1 - damping)
    self_loops = nodes.select(
        "node",
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
        teleport_prob.alias("jumps"),
    )
    links = materialize(transitions.unionByName(self_loops, allowMissingColumns=True))

    score = F.col("score")
    scores = nodes.withColumn("score", F.lit(1.0))
    teleport_per_node = 1 - damping
    to_release = []
    while True:
        for _ in range(steps_per_pass):
            scores = (
                join_lookup(links, scores.select("node", score), ["node"])
                .groupBy(F.col("target").alias("node"))
                .agg(
                    (teleport_per_node + F.sum(score * F.col("share"))).alias("score"),
                    F.max_by(score, "jumps").alias("before"),
                    F.max("jumps").alias("jumps"),
                )
            )
        metrics = F.array(
            F.sum(score),
            F.sum(score * F.col("jumps")),
            F.max(F.abs(score - F.col("before"))),
        )
        scores, (total_score, teleport_mass, max_delta) = materialize_with_metric(
            scores, metrics
        )
        release(*to_release)
        to_release = [scores]
        if max_delta <= tolerance / 2 * teleport_per_node:
            return nodes.join(
                scores.select("node", (score / total_score).alias("score")), "node"
            )
        teleport_per_node = teleport_mass / node_count
