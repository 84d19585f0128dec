"""Product recommendations from consecutive purchases.

The model is an item-to-item graph in which two products are linked each time they are consecutive in a
buyer's purchase history. This adds one link per purchase, so the cost is linear rather than quadratic,
even for a reseller with a million purchases. A buyer's recommendations are the one-hop neighbours of
the products that the buyer owns.

Rankings and scores are exact. To avoid joining every owner of a best seller with all its links, links are
read in descending weight order, and the depth grows only for buyers whose top N an unread link could change.
Likewise, full scores are computed only for products that the unread links could still move into the top N.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.functions.numbers import coalesce_zero
from tillflow.functions.times import day_start_ms
from tillflow.models.quality import report_quality
from tillflow.operators.joins import join_lookup
from tillflow.operators.keyed import top_n_per_key
from tillflow.operators.ordered import max_before, rows_before, with_running_aggregates
from tillflow.session import piece_rows, shuffle_partitions, spread
from tillflow.sources.files import Folder
from tillflow.sources.scratch import materialize, materialize_with_metric, release

MODEL = "recommendations"

_CHOICE = ["user_id", "sku_id"]
_DIGITS = 6

# These decide only how the work is split into passes, not the result.
_FIRST_DEPTH = 64
_DEEPENING = 16
_STEPS_PER_TASK = 1_000_000


def _build_product_links(purchases: DataFrame) -> DataFrame:
    """Return each link with its ``weight``, its product's ``degree`` and its 0-based rank by descending weight (``place``)."""
    order_by = ["create_ms", "order_detail_id"]
    sequence = with_running_aggregates(
        purchases,
        ["user_id"],
        order_by,
        previous=max_before(F.struct(*order_by, "sku_id")),
    )
    pair = F.col("sku_id"), F.col("previous.sku_id")
    bidirectional = F.array(
        *[
            F.struct(src.alias("sku_id"), dst.alias("linked"))
            for src, dst in (pair, pair[::-1])
        ]
    )
    links = (
        sequence.filter(pair[0] != pair[1])
        .select(F.inline(bidirectional))
        .groupBy("sku_id", "linked")
        .count()
    )
    totals = links.groupBy("sku_id").agg(
        F.sum("count").alias("total"), F.count("*").alias("degree")
    )
    # Owning a best seller says less about a buyer's preferences, so its links are down-weighted.
    weighted = join_lookup(links, totals, ["sku_id"]).withColumns(
        {"weight": F.col("count") / F.sqrt("total"), "rarity": -F.col("count")}
    )
    ranked = with_running_aggregates(
        weighted, ["sku_id"], ["rarity", "linked"], place=rows_before()
    )
    return ranked.select("sku_id", "linked", "weight", "place", "degree")


def _follow_links(sources: DataFrame, links: DataFrame, *on: str) -> DataFrame:
    """Join ``sources`` to ``links`` and return (user_id, sku_id, weight) for each link's target product."""
    return join_lookup(sources.select("user_id", *on), links, on).select(
        "user_id", F.col("linked").alias("sku_id"), "weight"
    )


def _rescored(
    candidates: DataFrame, unfinished: DataFrame, unread: DataFrame
) -> DataFrame:
    """Add the weights of the ``unread`` links from each buyer's ``unfinished`` products to the candidates' weights.

    Each product is joined through the smaller of two sets: its unread links or its owner's candidates. This limits
    the join fan-out for both best sellers (many links) and resellers (many candidates).
    """
    with_counts = join_lookup(
        unfinished, candidates.groupBy("user_id").count(), ["user_id"]
    )
    has_few_links = F.col("degree") - F.col("place") <= F.col("count")
    targets = candidates.select("user_id", F.col("sku_id").alias("linked"))
    pairs = join_lookup(
        targets, with_counts.filter(~has_few_links).select(*_CHOICE), ["user_id"]
    )
    deltas = _follow_links(with_counts.filter(has_few_links), unread, "sku_id").union(
        _follow_links(pairs, unread, "sku_id", "linked")
    )
    return (
        candidates.withColumn("is_candidate", F.lit(True))
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_CHOICE)
        .agg(
            F.sum("weight").alias("weight"),
            F.min("rank").alias("rank"),
            F.max("is_candidate").alias("is_candidate"),
        )
        .filter("is_candidate")
        .drop("is_candidate")
    )


def _ranking_order() -> list[Column | str]:
    return [F.desc("score"), F.asc_nulls_last("rank"), "sku_id"]


def _prune_candidates(steps: DataFrame, size: int, num_partitions: int) -> DataFrame:
    """Sum the weights of ``steps`` per unpurchased product, and keep those that could still reach a buyer's top ``size``.

    Weights only increase as more links are read, so the lowest weight now in the top N is a lower bound (``bar``) on
    the final one. A product can gain at most the buyer's ``unread`` weight, minus the part (``spent``) belonging to
    owned products whose link to it has already been read. To limit skew, a reseller's steps are hashed into
    ``lanes`` buckets, each with its own lower bound.
    """
    bucket_key = ["user_id", "lane"]
    partial_scores = (
        steps.withColumn("lane", F.pmod(F.xxhash64("sku_id"), F.col("lanes")))
        .repartition(num_partitions, *bucket_key)
        .groupBy(*bucket_key, "sku_id")
        .agg(
            coalesce_zero(F.sum("weight")).alias("weight"),
            (F.max("unread") - coalesce_zero(F.sum("spent"))).alias("gain"),
            F.min("rank").alias("rank"),
            F.max("is_owned").alias("is_owned"),
        )
        .filter(F.col("is_owned").isNull())
        .withColumn("score", F.round("weight", _DIGITS))
    )
    window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*_ranking_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Weights that differ in the last digit may still round to the same score.
    can_reach_top_n = F.col("weight") + F.col("gain") >= F.col("bar") - 2 * 10**-_DIGITS
    return (
        partial_scores.withColumns(
            {
                "pos": F.row_number().over(window),
                "bar": F.nth_value("weight", max(size, 1)).over(window),
            }
        )
        .filter((F.col("pos") <= size) | can_reach_top_n)
        .select(*_CHOICE, "weight", "rank")
    )


def _top_candidates_with_bound(
    owned: DataFrame, links: DataFrame, best_sellers: DataFrame, size: int, depth: int
) -> DataFrame:
    """Return each buyer's top ``size`` by full score, among best sellers and the targets of the first ``depth`` links.

    The ranking includes a sentinel row, flagged ``is_bound``, that is an upper bound for any other product. To reach that
    score a product must tie with the first unread link of every owned product, so its id cannot sort before any of theirs.
    """
    spark = owned.sparkSession
    link_rank = F.col("place")
    # A product's boundary is its first unread link, or its last link if all are read.
    boundary_links = links.filter(
        link_rank == F.least(F.lit(depth), F.col("degree") - 1)
    )
    owned_boundaries = materialize(
        join_lookup(owned, boundary_links, ["sku_id"], "left")
    )
    unread_weight = F.when(link_rank == depth, F.col("weight"))
    buyers, step_count = materialize_with_metric(
        owned_boundaries.groupBy("user_id").agg(
            (F.sum(coalesce_zero(link_rank) + 1) + size).alias("steps"),
            F.sum(unread_weight).alias("unread"),
            F.max(F.when(link_rank == depth, F.col("linked"))).alias("sku_id"),
        ),
        coalesce_zero(F.sum("steps")),
    )
    bucket_counts = buyers.select(
        "user_id", "unread", F.ceil(F.col("steps") / piece_rows(spark)).alias("lanes")
    )
    sources = join_lookup(
        owned_boundaries.select(*_CHOICE, unread_weight.alias("spent")),
        bucket_counts,
        ["user_id"],
    )
    best_sellers_and_owned = best_sellers.unionByName(
        owned.withColumn("is_owned", F.lit(True)), allowMissingColumns=True
    )
    steps = (
        join_lookup(sources, links.filter(link_rank < depth), ["sku_id"])
        .withColumn("sku_id", F.col("linked"))
        .unionByName(
            join_lookup(best_sellers_and_owned, bucket_counts, ["user_id"]),
            allowMissingColumns=True,
        )
    )
    candidates = materialize(
        _prune_candidates(
            steps, size, max(shuffle_partitions(spark), step_count // _STEPS_PER_TASK)
        )
    )
    upper_bounds = buyers.select(
        *_CHOICE, F.col("unread").alias("weight"), F.lit(True).alias("is_bound")
    ).dropna()
    scored = (
        _rescored(
            candidates,
            owned_boundaries.filter(link_rank == depth),
            links.filter(link_rank >= depth),
        )
        .unionByName(upper_bounds, allowMissingColumns=True)
        .withColumn("score", F.round("weight", _DIGITS))
    )
    top_candidates = materialize(
        top_n_per_key(scored, ["user_id"], _ranking_order(), size)
    )
    release(owned_boundaries, buyers, candidates)
    return top_candidates


def _compute_top_recommendations(
    owned: DataFrame, links: DataFrame, best_sellers: DataFrame, size: int
) -> DataFrame:
    """Return each buyer's exact top ``size`` products, reading more links until the upper bound drops out of the list."""
    results, depth = [], _FIRST_DEPTH
    while True:
        top_candidates = _top_candidates_with_bound(
            owned, links, best_sellers, size, depth
        )
        pending_buyers = top_candidates.filter("is_bound").select("user_id")
        results.append(top_candidates.join(pending_buyers, "user_id", "left_anti"))
        if pending_buyers.isEmpty():
            return reduce(DataFrame.unionByName, results)
        owned, best_sellers = (
            join_lookup(df, pending_buyers, ["user_id"], "left_semi")
            for df in (owned, best_sellers)
        )
        depth *= _DEEPENING


def _best_seller_candidates(owned: DataFrame, size: int) -> DataFrame:
    """Return enough best sellers per buyer, with their ``rank``, to include ``size`` unpurchased products."""
    popularity = owned.groupBy("sku_id").agg((-F.count("*")).alias("rarity"))
    ranked = with_running_aggregates(
        popularity, [], ["rarity", "sku_id"], rank=rows_before()
    )
    owned_counts = spread(owned.groupBy("user_id").count())
    buyer_ranks = owned_counts.select(
        "user_id",
        F.explode(F.sequence(F.lit(0), F.col("count") + size - 1)).alias("rank"),
    )
    return join_lookup(buyer_ranks, ranked, ["rank"]).select(*_CHOICE, "rank")


def _compute_hit_rates(
    predictions: dict[str, DataFrame], holdout: DataFrame
) -> DataFrame:
    """Compute each predictor's hit rate: the share of ``holdout`` buyers who bought a product it recommended to them."""
    for name, recommendations in predictions.items():
        holdout = holdout.join(
            recommendations.select(*_CHOICE, F.lit(1.0).alias(name)), _CHOICE, "left"
        )
    return (
        holdout.groupBy("user_id")
        .agg(*[coalesce_zero(F.max(name)).alias(name) for name in predictions])
        .agg(*[F.avg(name).alias(name) for name in predictions])
        .unpivot([], list(predictions), "predictor", "value")
    )


def recommend(
    store: Folder, sales: DataFrame, cutoff: date, size: int = 10
) -> DataFrame:
    """Store and return ``size`` unpurchased products for each buyer with a purchase before ``cutoff``.

    Lists with too few linked products are padded with best sellers, at score 0. Later purchases
    are held out and only used to report the hit rate against a best-seller baseline.
    """
    purchases = materialize(
        sales.select(*_CHOICE, "create_ms", "order_detail_id").dropna()
    )
    in_training = F.col("create_ms") < day_start_ms(cutoff)
    owned = materialize(
        spread(purchases.filter(in_training).select(*_CHOICE).distinct())
    )
    best_sellers = materialize(_best_seller_candidates(owned, size))
    links = materialize(_build_product_links(purchases.filter(in_training)))
    table = layouts.RECOMMENDATIONS.at(store)
    table.replace(_compute_top_recommendations(owned, links, best_sellers, size))

    baseline = top_n_per_key(
        best_sellers.join(owned, _CHOICE, "left_anti"), ["user_id"], ["rank"], size
    )
    new_purchases = (
        purchases.filter(~in_training)
        .select(*_CHOICE)
        .distinct()
        .join(owned, _CHOICE, "left_anti")
    )
    holdout = join_lookup(
        new_purchases, owned.select("user_id").distinct(), ["user_id"], "left_semi"
    )
    report_quality(
        store,
        MODEL,
        "hit_share",
        _compute_hit_rates({"score": table.read(), "most_bought": baseline}, holdout),
    )
    return table.read()
