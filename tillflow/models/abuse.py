"""Score devices for coupon abuse with a classifier trained on analyst reviews.

The alert rule only covers a five-minute window. These features cover a device's full history, so they
also detect devices that switch accounts slowly or occasionally view an item.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.actions import is_cart_addition, is_claim, is_view
from tillflow.functions.times import day_of, day_start_ms
from tillflow.models.classifier import Classifier
from tillflow.models.quality import area_under_roc, report_quality
from tillflow.operators.keyed import latest_per_key
from tillflow.operators.screening import filter_valid
from tillflow.sources.files import Folder
from tillflow.sources.scratch import materialize

MODEL = "coupon_abuse"


def build_device_features(events: DataFrame) -> DataFrame:
    """Aggregate valid events per device into event counts by type and account counts by usage pattern."""
    event_counts = {
        "events": F.count("*"),
        "claims": F.count_if(is_claim()),
        "views": F.count_if(is_view()),
        "carts": F.count_if(is_cart_addition()),
    }
    has_account = F.col("uid").isNotNull()
    is_coupon_account = has_account & (F.col("claims") > 0)
    return (
        filter_valid(events, "event_log")
        .groupBy("mid", "uid")
        .agg(
            *[count.alias(name) for name, count in event_counts.items()],
            (day_of(F.min("ts")) == day_of(F.max("ts"))).alias("one_day"),
        )
        .groupBy("mid")
        .agg(
            *[F.sum(name).alias(name) for name in event_counts],
            F.count("uid").alias("accounts"),
            F.count_if(is_coupon_account).alias("coupon_accounts"),
            F.count_if(is_coupon_account & (F.col("views") == 0)).alias(
                "blind_accounts"
            ),
            F.count_if(has_account & F.col("one_day")).alias("one_day_accounts"),
        )
    )


def _features() -> list[Column]:
    count_cols = (
        "events",
        "claims",
        "accounts",
        "coupon_accounts",
        "blind_accounts",
        "one_day_accounts",
    )
    return [
        *map(F.log1p, count_cols),
        *[F.col(name) / F.col("events") for name in ("claims", "views", "carts")],
    ]


def _build_labels(reviews: DataFrame, test_start: date) -> DataFrame:
    latest_reviews = latest_per_key(
        reviews.filter(F.col("is_abuse").isNotNull()),
        ["mid"],
        ["reviewed_ts", "review_id"],
    )
    split = F.when(
        F.unix_millis("reviewed_ts") < day_start_ms(test_start), "train"
    ).otherwise("test")
    return latest_reviews.select(
        "mid", split.alias("split"), F.col("is_abuse").alias("label")
    )


def score_devices(
    store: Folder, events: DataFrame, reviews: DataFrame, test_start: date
) -> DataFrame:
    """Train on devices last reviewed before ``test_start``, score all devices, and evaluate on those reviewed since."""
    devices = materialize(
        build_device_features(events)
        .join(_build_labels(reviews, test_start), "mid", "left")
        .fillna("none", "split")
    )
    model = Classifier(store, MODEL, _features())
    if model.train(devices.filter(F.col("split") == "train"), "label"):
        scored = model.score(devices, "score")
    else:
        scored = devices.withColumn("score", F.lit(0.5))
    test_set = scored.filter(F.col("split") == "test")
    report_quality(
        store,
        MODEL,
        "area_under_roc",
        area_under_roc(test_set, "label", "score", "coupon_accounts"),
    )
    return scored.select("mid", "split", "label", "coupon_accounts", "score")
