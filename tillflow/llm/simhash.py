"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are bucketed by their bits under each mask of a *covering family* (Pagh, 2016): for any
``radius`` bits, some mask excludes all of them. Two fingerprints within the Hamming radius therefore always
share a bucket, so there are no false negatives. Exact duplicates share a fingerprint and are bucketed only once.
"""

import random
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillflow.llm.text import map_texts
from tillflow.operators.graphs import connected_components
from tillflow.operators.joins import join_lookup
from tillflow.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_LIMIT = 1024

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (_BITS - 1) << _BITS)


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in more than half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text with too few words forms a single shingle; null or blank text returns zero.
    """
    return map_texts(
        partial(_compute_simhash, shingle_words=shingle_words), text, pa.int64()
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build masks that all include ``fixed_mask``, such that for any ``radius`` other bits some mask excludes them all.

    Each free bit is assigned a non-zero label of radius + 1 bits, and each non-zero vector selects
    the bits whose label has an odd dot product with it. Any ``radius`` labels span a proper
    subspace, so some vector is orthogonal to all of them. Unit labels are assigned first, so every mask
    includes a free bit as long as there are more than ``radius`` free bits.
    """
    vectors = range(1, 2 ** (radius + 1))
    labels = sorted(
        random.Random(_SEED).sample(vectors, len(vectors)),
        key=lambda label: label.bit_count() > 1,
    )
    free_bits = [bit for bit in range(_BITS) if not fixed_mask >> bit & 1]
    bit_labels = [(bit, labels[i % len(labels)]) for i, bit in enumerate(free_bits)]
    masks = {
        sum(1 << bit for bit, label in bit_labels if (label & vector).bit_count() % 2)
        for vector in vectors
    }
    return sorted(fixed_mask | _to_signed_int64(mask) for mask in masks)


def _find_spanning_edges(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Connect each fingerprint in a bucket to the first one in its component, using BFS within the Hamming radius."""
    edges, unvisited = [], members
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier):
            is_adjacent = (
                np.bitwise_count((frontier[:, None] ^ unvisited).view(np.uint64))
                <= radius
            ).any(axis=0)
            frontier = unvisited[is_adjacent]
            unvisited = unvisited[~is_adjacent]
            edges += zip(repeat(root), frontier.tolist())
    return edges


def _build_candidate_buckets(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Build buckets of 2 to ``bucket_limit`` ``members`` so that any two fingerprints within the radius share one.

    Members of an oversized bucket agree on its masked bits, so they differ only in the remaining bits. These
    are re-bucketed with a new covering family, roughly halving the free bits each time, until no bucket is oversized.
    """
    pending_df, oversized_masks, bucket_dfs = (
        fingerprints_df.withColumn("table", F.lit(0).cast("long")),
        {0: 0},
        [],
    )
    fan_out = 2 ** (radius + 1)
    while True:
        # The number of hash tables depends only on the radius and the 64-bit width, never on the data.
        masks_by_table = {
            table: build_covering_masks(radius, mask)
            for table, mask in oversized_masks.items()
        }
        map_args = ", ".join(
            f"{table}L, array({'L, '.join(map(str, masks))}L)"
            for table, masks in masks_by_table.items()
        )
        masks_col = F.expr(f"map({map_args})")[F.col("table")]
        bucketed_df = pending_df.select(
            "*", F.posexplode(masks_col).alias("place", "mask")
        ).select(
            "fingerprint",
            (F.col("table") * fan_out + F.col("place")).alias("table"),
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bits"),
        )
        sizes_df = materialize(
            bucketed_df.groupBy("bits", "table").count().filter(F.col("count") > 1)
        )
        bucketed_df = join_lookup(bucketed_df, sizes_df, ["bits", "table"])
        is_oversized = F.col("count") > bucket_limit
        small_buckets = bucketed_df.filter(~is_oversized).groupBy("bits", "table")
        bucket_dfs.append(
            small_buckets.agg(
                F.sort_array(F.collect_list("fingerprint")).alias("members")
            ).select("members")
        )
        oversized_tables = (
            sizes_df.filter(is_oversized).select("table").distinct().collect()
        )
        if not oversized_tables:
            return reduce(DataFrame.unionByName, bucket_dfs)
        oversized_masks = {
            table: masks_by_table[table // fan_out][table % fan_out]
            for (table,) in oversized_tables
        }
        pending_df = materialize(
            bucketed_df.filter(is_oversized).select("fingerprint", "table")
        )


def build_fingerprint_edges(
    fingerprints_df: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build edges (a, b) connecting exactly the distinct ``fingerprint`` values reachable by hops within the radius.

    Each bucket yields fewer edges than it has members. ``bucket_limit`` bounds the work per bucket, not the result.
    """
    if bucket_limit < 2**radius:
        raise ValueError(
            f"bucket_limit must be at least {2**radius}: so many fingerprints can't be told apart"
        )

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def spanning_edges_udf(buckets: pa.Array) -> pa.Array:
        edges = [
            _find_spanning_edges(members.values.to_numpy(), radius)
            for members in buckets
        ]
        return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    buckets_df = _build_candidate_buckets(
        fingerprints_df.select("fingerprint"), radius, bucket_limit
    )
    return buckets_df.select(F.inline(spanning_edges_udf("members")))


def _min_member_per_component(
    fingerprints_df: DataFrame, member_col: str, radius: int, bucket_limit: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum ``member_col`` in its connected component, as ``first``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(member_col).alias("first"))
    )
    edges_df, n_edges = materialize_with_count(
        build_fingerprint_edges(distinct_df, radius, bucket_limit).distinct()
    )
    if not n_edges:
        return distinct_df
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes_df = materialize(distinct_df.join(components_df, "fingerprint", "left"))
    connected_df = nodes_df.filter(F.col("component").isNotNull())
    isolated_df = nodes_df.filter(F.col("component").isNull())
    canonical_df = connected_df.groupBy("component").agg(F.min("first").alias("first"))
    return isolated_df.unionByName(
        join_lookup(connected_df.drop("first"), canonical_df, ["component"])
    ).drop("component")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Assign each (doc_id, text) row a ``fingerprint`` and a ``component_id``, the minimum id in its component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and blank
    texts have fingerprint zero and are matched like any other. Duplicate rows each produce an output row.
    ``component_id`` is null only if all ids in the group are null. Other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    canonical_df = _min_member_per_component(
        fingerprints_df, "doc_id", max_distance, bucket_limit
    )
    return join_lookup(fingerprints_df, canonical_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Deduplicate to one row, with all its columns, per group found by ``find_near_duplicate_groups``.

    Keeps the row with the minimum id, ordering nulls last. Ties are broken by text hash, then
    arbitrarily. All null and blank texts belong to the same group.
    """
    row_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    fingerprints_df = materialize(
        docs.select(
            row_key.alias("identity"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    canonical_df = _min_member_per_component(
        fingerprints_df, "identity", max_distance, bucket_limit
    )
    keyed_df = docs.select(
        row_key.alias("first"), F.struct("*").alias("row")
    ).dropDuplicates(["first"])
    return keyed_df.join(
        canonical_df.select("first").distinct(), "first", "left_semi"
    ).select("row.*")
