"""Evaluate a model against a simple baseline and store the metrics alongside the model."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow import layouts
from tillflow.sources.files import Folder

log = logging.getLogger(__name__)

MAX_ITERATIONS = 500


def area_under_roc(df: DataFrame, label_col: str, *score_cols: str) -> DataFrame:
    """Compute ROC AUC per score column: the probability that a positive outranks a negative, with ties counting half.

    Rows are first aggregated by score, so scores should have low cardinality, such as counts or rounded values.
    """
    cumulative_negatives = F.sum("false").over(
        Window.partitionBy("predictor").orderBy("rank")
    )
    concordant_pairs = F.col("true") * (cumulative_negatives - F.col("false") / 2)
    return (
        df.select(label_col, *[F.col(name).cast("double") for name in score_cols])
        .unpivot(label_col, list(score_cols), "predictor", "rank")
        .groupBy("predictor", "rank")
        .agg(
            F.count_if(label_col).cast("double").alias("true"),
            F.count_if(~F.col(label_col)).alias("false"),
        )
        .withColumn("wins", concordant_pairs)
        .groupBy("predictor")
        .agg(F.try_divide(F.sum("wins"), F.sum("true") * F.sum("false")).alias("value"))
    )


def warn_if_not_converged(model: str, iterations: int) -> None:
    """Log a warning if training stopped at ``MAX_ITERATIONS`` instead of converging."""
    if iterations >= MAX_ITERATIONS:
        log.warning(
            "%s: training had not converged after %d iterations", model, iterations
        )


def report_quality(
    store: Folder, model: str, metric_name: str, metrics: DataFrame
) -> None:
    """Store and log a metric, given as one (predictor, value) row for the model and one for its baseline."""
    table = layouts.model_quality(model).at(store)
    table.replace(metrics.withColumn("measure", F.lit(metric_name)))
    if log.isEnabledFor(logging.INFO):
        log.info("%s, %s: %s", model, metric_name, load_quality_metrics(store, model))


def load_quality_metrics(store: Folder, model: str) -> dict[str, float | None]:
    """Return the latest metrics stored by ``report_quality`` for a model, keyed by predictor."""
    return {
        row.predictor: row.value
        for row in layouts.model_quality(model).at(store).read().collect()
    }
