"""Logistic regression over numeric columns, persisted with incrementing version numbers."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.models.quality import MAX_ITERATIONS, warn_if_not_converged
from tillflow.sources.files import Folder


class Classifier:
    """A named, versioned binary classifier in a store. Scoring always loads the latest saved version."""

    def __init__(self, store: Folder, name: str, features: Sequence[Column]):
        self._folder = store / f"models/{name}"
        self._features = array_to_vector(
            F.array(*[feature.cast("double") for feature in features])
        )

    def train(self, examples: DataFrame, label_col: str) -> bool:
        """Fit and save a new model version. Return False without saving if either class is missing."""
        if examples.select(label_col).dropna().distinct().count() < 2:
            return False
        estimator = LogisticRegression(regParam=0.01, maxIter=MAX_ITERATIONS, tol=1e-4)
        model = estimator.fit(
            examples.select(
                self._features.alias("features"),
                F.col(label_col).cast("double").alias("label"),
            )
        )
        warn_if_not_converged(self._folder.path, model.summary.totalIterations)
        model.save((self._folder / f"version={self._newest_version() + 1}").path)
        return True

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``, rounded to six decimal places."""
        model = LogisticRegressionModel.load(
            (self._folder / f"version={self._newest_version()}").path
        )
        scored = model.transform(df.withColumn("features", self._features))
        return scored.select(
            *df.columns,
            F.round(vector_to_array(F.col("probability"))[1], 6).alias(output_col),
        )

    def _newest_version(self) -> int:
        return max(
            (
                int(name.removeprefix("version="))
                for name in self._folder.names("version=")
            ),
            default=0,
        )
