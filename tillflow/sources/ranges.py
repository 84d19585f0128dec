"""Column value ranges for data skipping at the commit and Parquet row group level."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

Value = str | int | date

_MAX_CLUSTERS = 4096
_MAX_PUSHED_DOWN = 16


def rank(value: Value) -> list:
    """Return a value's sort key. Strings sort by length first so that numeric IDs keep their numeric order."""
    return (
        [len(value), value]
        if isinstance(value, str)
        else [value if isinstance(value, int) else value.toordinal()]
    )


def extremes(field: StructField) -> Column:
    """Return an aggregate expression for a column's ``[min, max]``, using the ordering defined by ``rank``."""
    column = F.col(field.name)
    if not isinstance(field.dataType, StringType):
        return F.array(F.min(column), F.max(column))
    sort_key = F.when(column.isNotNull(), F.struct(F.length(column), column))
    return F.array(F.min(sort_key)[field.name], F.max(sort_key)[field.name])


class Ranges(NamedTuple):
    """Inclusive ``bounds`` on a column, in ascending order."""

    column: str
    bounds: Sequence[tuple[Value, Value]]

    @classmethod
    def around(
        cls, df: DataFrame, column: str, digits: int = 3, margin: int = 0
    ) -> "Ranges | None":
        """Build one range per cluster of values that differ only in their last ``digits`` characters.

        Each range is padded by ``margin``. With clustering, an outlier adds a small range instead of widening
        a large one. Return None, which disables data skipping, if there are too many clusters.
        """
        string_col = F.col(column).cast("string")
        cluster_key = (
            F.length(string_col),
            F.left(string_col, F.length(string_col) - digits),
        )
        clusters_df = (
            df.filter(string_col.isNotNull())
            .groupBy(*cluster_key)
            .agg(F.min(column), F.max(column))
        )
        bounds = sorted(
            (row[2:] for row in clusters_df.limit(_MAX_CLUSTERS + 1).collect()),
            key=lambda pair: rank(pair[0]),
        )
        if len(bounds) > _MAX_CLUSTERS:
            return None
        return cls(
            column,
            (
                [(low - margin, high + margin) for low, high in bounds]
                if margin
                else bounds
            ),
        )

    def meets(self, min_key: list, max_key: list) -> bool:
        """Return whether any range overlaps the inclusive interval between two ``rank`` sort keys."""
        return any(
            rank(low) <= max_key and min_key <= rank(high) for low, high in self.bounds
        )

    def condition(self) -> Column:
        """Build a filter for Parquet predicate pushdown.

        If there are too many ranges, adjacent ones with the longest common prefix are merged, so the
        filter may match extra rows.
        """
        bounds = self.bounds
        if not bounds:
            return F.lit(False)
        split_indices = sorted(
            range(1, len(bounds)),
            key=lambda i: _common_prefix_length(
                str(bounds[i - 1][1]), str(bounds[i][0])
            ),
        )
        groups = [
            bounds[start:end]
            for start, end in pairwise(
                [0, *sorted(split_indices[: _MAX_PUSHED_DOWN - 1]), len(bounds)]
            )
        ]
        return reduce(
            or_,
            [
                F.col(self.column).between(
                    min(group)[0], max(high for _, high in group)
                )
                for group in groups
            ],
        )


def _common_prefix_length(left: str, right: str) -> int:
    return len(commonprefix([left, right])) if len(left) == len(right) else -1
