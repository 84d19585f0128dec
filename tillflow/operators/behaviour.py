"""User behaviour analytics: conversion funnels, channel attribution and page navigation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.actions import is_cart_addition, is_claim, is_view
from tillflow.functions.times import HOUR_MS, day_of, floor_div
from tillflow.operators.graphs import page_rank
from tillflow.operators.joins import join_as_of, join_lookup


def build_conversion_funnel(
    startups: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the accounts per day that reach each funnel step in sequence: startup, item view, add to cart, order."""
    keys = ["uid", "dt"]

    def select_event_times(df: DataFrame) -> DataFrame:
        return df.filter(F.col("uid").isNotNull()).select(
            "uid", day_of(F.col("ts")).alias("dt"), "ts"
        )

    later_steps = {
        "viewed": events.filter(is_view()),
        "carted": events.filter(is_cart_addition()),
        "ordered": orders.select(
            F.col("user_id").alias("uid"), F.col("create_ms").alias("ts")
        ),
    }
    reached = (
        select_event_times(startups).groupBy(*keys).agg(F.min("ts").alias("since"))
    )
    funnel = reached.withColumn("step", F.lit("started"))
    for step, step_events in later_steps.items():
        in_sequence = join_lookup(
            select_event_times(step_events), reached, keys
        ).filter(F.col("ts") >= F.col("since"))
        reached = in_sequence.groupBy(*keys).agg(F.min("ts").alias("since"))
        funnel = funnel.unionByName(reached.withColumn("step", F.lit(step)))
    # Counting ``since`` rather than rows keeps the plans for both uses of a step identical, so Spark computes it once.
    counts = [
        F.count(F.when(F.col("step") == step, F.col("since"))).alias(step)
        for step in ("started", *later_steps)
    ]
    return funnel.filter(F.col("dt").isNotNull()).groupBy("dt").agg(*counts)


def claim_conversion(
    events: DataFrame, sales: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Compute coupon conversion per item: claims where the same account buys the item within ``within_hours``.

    Time is bucketed into periods of that length. A claim's conversion window covers the rest of its own
    period and the start of the next, so only each period's last and first purchase are needed.
    """
    window_ms = within_hours * HOUR_MS
    join_keys = ["uid", "itemid", "period"]
    claims = events.filter(is_claim()).select("uid", "itemid", "ts").dropna().distinct()
    purchase_period = floor_div(F.col("create_ms"), window_ms)
    is_purchase_period = F.col("period") == purchase_period
    purchases = (
        sales.select(
            F.col("user_id").alias("uid"), F.col("sku_id").alias("itemid"), "create_ms"
        )
        .withColumn("period", F.explode(F.array(purchase_period - 1, purchase_period)))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(is_purchase_period, F.col("create_ms"))).alias(
                "last_in_period"
            ),
            F.min(F.when(~is_purchase_period, F.col("create_ms"))).alias(
                "first_in_next"
            ),
        )
    )
    ts = F.col("ts")
    is_converted = (F.col("last_in_period") >= ts) | (
        F.col("first_in_next") <= ts + window_ms
    )
    return (
        join_lookup(
            claims.withColumn("period", floor_div(ts, window_ms)),
            purchases,
            join_keys,
            "left",
        )
        .groupBy("itemid")
        .agg(
            F.count("*").alias("claims"),
            F.count_distinct("uid").alias("accounts"),
            F.count_if(is_converted).alias("converted"),
        )
        .withColumn("rate", F.col("converted") / F.col("claims"))
    )


def revenue_by_channel(startups: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate daily order count and amount by the install channel of the buyer's latest startup before the order."""
    launches = startups.select(
        "uid", "ts", F.struct("ts", "msg_id", "ch").alias("launch")
    )
    order_events = orders.select(
        "id",
        F.col("user_id").alias("uid"),
        F.col("create_ms").alias("ts"),
        F.col("create_date").alias("dt"),
        "total_amount",
    )
    return (
        join_as_of(order_events, launches, "uid", "ts", "launch")
        .groupBy(
            "dt",
            F.col("launch").isNotNull().alias("attributed"),
            F.col("launch.ch").alias("ch"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("order_amount"),
        )
    )


def _count_page_transitions(events: DataFrame) -> DataFrame:
    return (
        events.filter(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
        .groupBy("pgid", "npgid")
        .agg(F.count("*").alias("moves"), F.count_distinct("mid").alias("devices"))
    )


def rank_next_pages(events: DataFrame) -> DataFrame:
    """Rank each page's next pages by transition count, with their device count and share of transitions."""
    page_window = Window.partitionBy("pgid")
    return _count_page_transitions(events).withColumns(
        {
            "share": F.col("moves") / F.sum("moves").over(page_window),
            "pos": F.row_number().over(page_window.orderBy(F.desc("moves"), "npgid")),
        }
    )


def rank_pages(events: DataFrame) -> DataFrame:
    """Return each page's inbound and outbound transition counts and its transition-weighted PageRank score."""
    edges = (
        _count_page_transitions(events)
        .select("pgid", "npgid", "moves")
        .toDF("source", "target", "weight")
    )
    return page_rank(edges).toDF("page", "moves_in", "moves_out", "score")
