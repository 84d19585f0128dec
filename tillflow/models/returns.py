"""Predict which devices will start the app again in the coming week.

The model is trained on a snapshot from one week earlier, whose labels are known by the cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.models.classifier import Classifier
from tillflow.models.quality import area_under_roc, report_quality
from tillflow.sources.files import Folder
from tillflow.sources.scratch import materialize

MODEL = "device_return"


def _build_activity_features(
    active: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Compute active, idle and known days and the ``returned`` label for each cutoff and device seen before it."""
    days_ago = F.datediff("cutoff", "log_date")
    days_before_cutoff = F.when(days_ago > 0, days_ago)
    return (
        active.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("cutoff", "mid")
        .agg(
            F.count(days_before_cutoff).cast("int").alias("active_days"),
            F.min(days_before_cutoff).alias("idle_days"),
            F.max(days_before_cutoff).alias("known_days"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(F.col("active_days") > 0)
    )


def _features() -> list[Column]:
    repeat_rate = (F.col("active_days") - 1) / (F.col("known_days") + 1)
    return [F.log("idle_days"), F.log("active_days"), repeat_rate]


def predict_returns(
    store: Folder, active: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict ``p_return``, the probability of a startup within the horizon, for each device active before ``cutoff``."""
    training_cutoff = cutoff - timedelta(horizon_days)
    snapshots = materialize(
        _build_activity_features(active, [training_cutoff, cutoff], horizon_days)
    )
    devices = snapshots.filter(F.col("cutoff") == cutoff).withColumn(
        "recency", 1 / (1 + F.col("idle_days"))
    )
    model = Classifier(store, MODEL, _features())
    if model.train(snapshots.filter(F.col("cutoff") == training_cutoff), "returned"):
        scored = model.score(devices, "p_return")
    else:
        scored = devices.withColumn("p_return", F.col("recency"))
    report_quality(
        store,
        MODEL,
        "area_under_roc",
        area_under_roc(scored, "returned", "p_return", "recency"),
    )
    return scored.select("mid", "active_days", "idle_days", "returned", "p_return")
