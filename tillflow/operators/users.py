"""User accounts: latest records, attribute history and buyer value metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import arrival_ms, trunc_div
from tillflow.operators.joins import join_as_of, join_lookup
from tillflow.operators.keyed import latest_per_key
from tillflow.operators.ordered import (
    max_before,
    min_after,
    rows_before,
    sum_before,
    with_running_aggregates,
)
from tillflow.operators.screening import filter_valid
from tillflow.schemas import TOTAL_TYPE, USER_FIELDS
from tillflow.sources.scratch import materialize, materialize_with_metric

ATTRIBUTES = tuple(name for name in USER_FIELDS if name != "id")


def get_latest_users(messages: DataFrame) -> DataFrame:
    """Return the latest valid record for each user."""
    return latest_per_key(filter_valid(messages, "user_info"), ["id"], ["msg_id"])


def build_attribute_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user and version, skipping messages that change no attributes."""
    snapshots = filter_valid(messages, "user_info").select(
        "id",
        "msg_id",
        arrival_ms().alias("from_ms"),
        F.struct(*ATTRIBUTES).alias("state"),
    )
    changes = (
        with_running_aggregates(
            snapshots,
            ["id"],
            ["msg_id"],
            previous=max_before(F.struct("msg_id", "state")),
        )
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    return with_running_aggregates(
        changes,
        ["id"],
        ["msg_id"],
        earlier=rows_before(),
        to_msg_id=min_after("msg_id"),
    ).select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "state.*",
        F.col("msg_id").alias("from_msg_id"),
        "to_msg_id",
        "from_ms",
        F.col("to_msg_id").isNull().alias("is_current"),
    )


def join_buyers_as_of_order(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Enrich each order with the buyer's level and gender as of order time, plus their current level."""
    user_history = filter_valid(messages, "user_info").select(
        F.col("id").alias("user_id"),
        arrival_ms().alias("at"),
        F.struct("msg_id", "user_level", "gender").alias("then"),
    )
    order_times = orders.select(
        F.col("id").alias("order_id"),
        "user_id",
        "create_time",
        F.col("create_ms").alias("at"),
    )
    current_levels = get_latest_users(messages).select(
        F.col("id").alias("user_id"), F.col("user_level").alias("level_now")
    )
    return join_lookup(
        join_as_of(order_times, user_history, "user_id", "at", "then"),
        current_levels,
        ["user_id"],
        "left",
    ).select(
        "order_id",
        "user_id",
        "create_time",
        F.col("then.msg_id").alias("user_msg_id"),
        F.col("then.user_level").alias("level_then"),
        F.col("then.gender").alias("gender_then"),
        "level_now",
    )


def buyer_totals(orders: DataFrame) -> DataFrame:
    """Compute each buyer's order count, total amount and recency in days, relative to the latest order by any buyer."""
    totals = (
        orders.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max(F.unix_date("create_date")).alias("last_day"),
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("order_amount"),
        )
    )
    materialized_totals, latest_day = materialize_with_metric(totals, F.max("last_day"))
    recency = F.lit(latest_day).cast("int") - F.col("last_day")
    return materialized_totals.select(
        "user_id", recency.alias("recency_days"), "order_count", "order_amount"
    )


def rfm_scores(buyers: DataFrame, max_score: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to ``max_score`` by the fraction of buyers ranked lower.

    Distinct values are ranked, not buyers, so equal values get equal scores.
    """
    metrics = {
        "r_score": (-F.col("recency_days")).cast(TOTAL_TYPE),
        "f_score": F.col("order_count").cast(TOTAL_TYPE),
        "m_score": F.col("order_amount"),
    }
    histogram = (
        buyers.withColumns(metrics)
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
    )
    score = 1 + trunc_div(
        max_score * F.col("worse"), buyers.select(F.count("*")).scalar()
    )
    score_lookup = materialize(
        with_running_aggregates(
            histogram.count(), ["measure"], ["merit"], worse=sum_before("count")
        ).select("measure", "merit", score.cast("int").alias("score"))
    )
    scored_buyers = buyers
    for name, metric in metrics.items():
        metric_scores = score_lookup.filter(F.col("measure") == name).select(
            "merit", F.col("score").alias(name)
        )
        scored_buyers = join_lookup(
            scored_buyers.withColumn("merit", metric), metric_scores, ["merit"]
        )
    return scored_buyers.select(*buyers.columns, *metrics)
