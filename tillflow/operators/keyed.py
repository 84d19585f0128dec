"""Top-N selection and deduplication by key.

Filtering on ``row_number`` makes Spark plan a window group limit: each task keeps only its local top
rows per key before the shuffle, so no single task receives all the rows of a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``pos``."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("pos", position).filter(F.col("pos") <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the SQL expressions ``order_by``. Tied rows must be identical."""
    return top_n_per_key(
        rows, keys, [F.expr(sort_expr) for sort_expr in order_by], 1
    ).drop("pos")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by the SQL expressions ``order_by``. Tied rows must be identical."""
    return top_n_per_key(
        rows, keys, [F.expr(sort_expr).desc() for sort_expr in order_by], 1
    ).drop("pos")
