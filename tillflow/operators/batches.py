"""Split historical data into consecutive batches of roughly equal size."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_range_boundaries(df: DataFrame, column: str, num_ranges: int) -> list[int]:
    """Return ascending values of an integer column that split ``df`` into at most ``num_ranges`` similarly sized ranges."""
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return sorted(
        {
            int(value)
            for value in df.approxQuantile(column, probabilities, 0.1 / num_ranges)
        }
    )


def split_into_batches(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches by ranges of an integer column, which must not contain nulls."""
    batches = []
    for start, end in pairwise(
        [None, *compute_range_boundaries(df, column, num_batches), None]
    ):
        batch = df if start is None else df.filter(F.col(column) >= start)
        batches.append(batch if end is None else batch.filter(F.col(column) < end))
    return batches
