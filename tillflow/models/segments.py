"""Buyer segmentation: k-means on log-transformed, standardised recency, frequency and monetary (RFM) features."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.models.quality import MAX_ITERATIONS, warn_if_not_converged
from tillflow.sources.files import Folder


def _log_features() -> list[Column]:
    feature_columns = ("recency_days", "order_count", "order_amount")
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in feature_columns
    ]


def _standardized_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(_log_features(), means, stddevs, strict=True)
    ]


def fit_segments(store: Folder, buyers: DataFrame, num_segments: int = 5) -> None:
    """Cluster ``buyer_totals``, and store the scaling parameters and centroids for ``assign_segments``."""
    table = layouts.SEGMENT_CENTRES.at(store)
    means, stddevs = buyers.agg(
        F.array(*map(F.avg, _log_features())),
        F.array(
            *[
                F.when(
                    F.min(feature) < F.max(feature), F.stddev_pop(feature)
                ).otherwise(0.0)
                for feature in _log_features()
            ]
        ),
    ).first()
    if means[0] is None:
        return
    vectors = buyers.select(
        array_to_vector(F.array(*_standardized_features(means, stddevs))).alias(
            "features"
        )
    )
    model = KMeans(k=num_segments, seed=1, tol=0.01, maxIter=MAX_ITERATIONS).fit(
        vectors
    )
    warn_if_not_converged("buyer_segments", model.summary.numIter)
    centroids = model.clusterCenters()
    table.replace(
        store.spark.range(1, numPartitions=1).select(
            F.posexplode(F.lit([centroid.tolist() for centroid in centroids])).alias(
                "segment", "centre"
            ),
            F.lit(means).alias("means"),
            F.lit(stddevs).alias("deviations"),
        )
    )


def assign_segments(store: Folder, buyers: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid to ``buyer_totals`` rows, including those of new buyers."""

    def squared_distance(segment: Row) -> Column:
        coordinates = zip(
            _standardized_features(segment.means, segment.deviations),
            segment.centre,
            strict=True,
        )
        return sum((feature - centroid) ** 2 for feature, centroid in coordinates)

    segments = layouts.SEGMENT_CENTRES.at(store).read().collect()
    distances = [
        F.struct(squared_distance(segment), F.lit(segment.segment))
        for segment in segments
    ]
    nearest = F.array_min(
        F.array(*distances).cast("array<struct<distance:double,segment:int>>")
    )
    return buyers.withColumn("segment", nearest["segment"])
