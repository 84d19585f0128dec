"""Approximate maximum inner product search, with one vantage-point tree per shard.

Vectors are hash-partitioned into shards of bounded size, so neither dense clusters nor duplicates
cause skew. Queries are batched into blocks of bounded size. Each task searches one shard for one
block, and only each query's top results per shard are merged.

Vectors are dropped if they are null, empty or all zero, contain a null or non-finite component, or have
a null id. Only vectors of the same dimension are compared. Other columns are ignored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.vantage_tree import TreeSearch, build_tree
from tillflow.sources.scratch import materialize, materialize_with_metric

# Vector components per shard or block, e.g. 16,384 vectors of 64 dimensions.
VALUES_PER_TASK = 2**20
PRUNING_FACTOR = 2.0


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col("vector")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(vector_column).alias("vector"),
        )
        .where(F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0))
        .withColumn("dimensions", F.size(vector))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_values: int = VALUES_PER_TASK,
    leaf_rows: int = 256,
) -> DataFrame:
    """Index all valid vectors. The index is a plain table, which can be written and read back for later searches.

    Rows are deduplicated by id and vector.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    num_shards = math.ceil(
        (valid_vectors.agg(F.sum("dimensions")).first()[0] or 1) / shard_values
    )
    sharded = valid_vectors.distinct().withColumn(
        "shard", F.pmod(F.hash("id", "vector"), num_shards)
    )

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        tree_order, radii = build_tree(_to_matrix(shard), leaf_rows)
        tree = shard.take(tree_order).append_column(
            "place", pa.array(np.arange(len(shard)))
        )
        return tree.append_column("radius", pa.array(radii, from_pandas=True))

    schema = f"{sharded.schema.toDDL()}, place long, radius double"
    return materialize(
        sharded.groupBy("shard", "dimensions").applyInArrow(build_shard_tree, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = PRUNING_FACTOR,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_values: int = VALUES_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, as (query_id, rank, vec_id, score).

    The score is the double-precision inner product of the original vectors, with ties broken by the
    smaller id. A subtree is pruned if it cannot improve the result once its triangle-inequality distance
    bound is multiplied by ``factor``. A factor of 1 gives exact search; larger values trade recall for speed.
    Queries are deduplicated by id, keeping the lexicographically greatest vector.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    deduplicated_queries = (
        _filter_valid_vectors(queries, id_column, vector_column)
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )
    query_vectors, total_values = materialize_with_metric(
        deduplicated_queries, F.sum("dimensions")
    )
    num_blocks = math.ceil((total_values or 1) / block_values)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
        if not len(tree) or not len(block):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        tree = tree.sort_by("place")
        query_ids = block["id"].to_numpy()
        excluded_ids = query_ids if exclude_self else None
        results = TreeSearch(
            tree["id"].to_numpy(),
            _to_matrix(tree),
            tree["radius"].to_numpy(),
            _to_matrix(block),
            excluded_ids,
            k,
            factor,
        )
        hit_indices = np.nonzero(results.scores > -np.inf)
        return pa.table(
            {
                "query_id": query_ids[hit_indices[0]],
                "vec_id": results.ids[hit_indices],
                "score": results.scores[hit_indices],
            }
        )

    group_keys = ("shard", "block", "dimensions")
    trees = index.withColumn("block", _explode_range(num_blocks))
    query_blocks = query_vectors.withColumn(
        "block", F.pmod(F.hash("id"), num_blocks)
    ).withColumn("shard", _explode_range(num_shards))
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        trees.groupBy(*group_keys)
        .cogroup(query_blocks.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of (query_id, vec_id) pairs in ``exact`` that were retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit")).distinct()
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate
