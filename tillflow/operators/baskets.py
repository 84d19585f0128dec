"""Market basket analysis: products that are bought together.

Enumerating a basket's pairs is quadratic in its size, and most pairs of a huge basket occur nowhere
else, so the largest (bulk) baskets are never expanded. Each product instead carries a bit mask of the bulk
baskets that contain it, and one bitwise ``AND`` gives those that a pair shares. Counts stay exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.numbers import coalesce_zero
from tillflow.operators.joins import join_lookup
from tillflow.sources.scratch import materialize, materialize_with_count

_MASK_BITS = 63


def _bit_mask(index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), index)


def _generate_product_pairs(members: DataFrame, bucket_size: int) -> DataFrame:
    """Self-join (group, size, product) rows into pairs (a, b) per group, about ``bucket_size`` squared per join key."""
    num_buckets = F.ceil(F.col("size") / bucket_size).cast("int")
    bucket = F.pmod(F.hash("product.sku_id"), num_buckets)
    all_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left = members.select(
        "group",
        bucket.alias("lane_a"),
        all_buckets.alias("lane_b"),
        F.col("product").alias("a"),
    )
    right = members.select(
        "group",
        all_buckets.alias("lane_a"),
        bucket.alias("lane_b"),
        F.col("product").alias("b"),
    )
    return left.join(right, ["group", "lane_a", "lane_b"]).filter(
        F.col("a.sku_id") < F.col("b.sku_id")
    )


def _shared_bulk_mask() -> Column:
    return F.col("a.bulk").bitwiseAND(F.col("b.bulk"))


def _pairs_in_two_bulk_baskets(products: DataFrame, bucket_size: int) -> DataFrame:
    """Return the pairs that share two or more bulk baskets. All of them qualify for the final result."""
    bits = F.transform(F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)), _bit_mask)
    first_bit = F.col("first")
    overlaps = (
        products.filter(F.bit_count("product.bulk") > 1)
        .withColumn(
            "bits",
            F.filter(bits, lambda bit: bit.bitwiseAND(F.col("product.bulk")) != 0),
        )
        .withColumn("first", F.explode("bits"))
        .withColumn("second", F.explode(F.filter("bits", lambda bit: bit > first_bit)))
        .select((first_bit + F.col("second")).alias("group"), "product")
    )
    members = join_lookup(
        overlaps, overlaps.groupBy("group").agg(F.count("*").alias("size")), ["group"]
    )
    # Deduplicate by keeping a pair only in the group of its first two shared baskets.
    other_bits = _shared_bulk_mask() - F.col("group")
    return _generate_product_pairs(members, bucket_size).filter(
        (other_bits == 0) | (other_bits.bitwiseAND(-other_bits) > F.col("group"))
    )


def find_co_purchased_pairs(order_lines: DataFrame, bulk_size: int = 128) -> DataFrame:
    """Return product pairs that share at least two baskets, with their basket counts and lift."""
    items = materialize(
        order_lines.filter(F.col("sku_id").isNotNull())
        .select("order_id", "sku_id")
        .distinct()
    )
    basket_sizes, basket_count = materialize_with_count(
        items.groupBy("order_id").agg(F.count("*").alias("size"))
    )
    bulk_baskets = (
        basket_sizes.filter(F.col("size") > bulk_size)
        .orderBy(F.desc("size"), "order_id")
        .limit(_MASK_BITS)
        .agg(F.sort_array(F.collect_list("order_id")).alias("ids"))
        .select(F.posexplode("ids").alias("index", "order_id"))
    )
    indexed_items = items.join(F.broadcast(bulk_baskets), "order_id", "left")
    products = materialize(
        indexed_items.groupBy("sku_id")
        .agg(
            F.count("*").alias("baskets"),
            coalesce_zero(F.bit_or(_bit_mask(F.col("index")))).alias("bulk"),
        )
        .filter(F.col("baskets") > 1)
        .select("sku_id", F.struct("sku_id", "baskets", "bulk").alias("product"))
    )
    non_bulk = join_lookup(
        indexed_items.filter(F.col("index").isNull()),
        basket_sizes.filter(F.col("size") > 1),
        ["order_id"],
    )
    members = join_lookup(non_bulk, products, ["sku_id"]).withColumnRenamed(
        "order_id", "group"
    )
    co_occurrences = (
        _generate_product_pairs(members, bulk_size)
        .select("a", "b", F.lit(1).alias("ordinary"))
        .unionByName(
            _pairs_in_two_bulk_baskets(products, bulk_size).select(
                "a", "b", F.lit(0).alias("ordinary")
            )
        )
    )
    pair_count = F.col("together").cast("double")
    return (
        co_occurrences.groupBy("a", "b")
        .agg((F.sum("ordinary") + F.bit_count(_shared_bulk_mask())).alias("together"))
        .filter(F.col("together") > 1)
        .select(
            F.col("a.sku_id").alias("sku_a"),
            F.col("b.sku_id").alias("sku_b"),
            "together",
            F.col("a.baskets").alias("baskets_a"),
            F.col("b.baskets").alias("baskets_b"),
            (
                pair_count
                * basket_count
                / (F.col("a.baskets").cast("double") * F.col("b.baskets"))
            ).alias("lift"),
        )
    )
