"""A vantage-point tree for a single shard, with batched top-k search.

The tree partitions the *normalized* vectors by Euclidean distance. It is stored implicitly in row
order: the first row of a range is the vantage point, followed by the nearer half of the remaining rows
and then the farther half. The ``radius`` separating the halves is stored on the vantage point's row.
A range whose first row has no radius is a leaf.
"""

import numpy as np

# Floating-point tolerances, so that exact search never drops a neighbour or a tie.
_DISTANCE_TOLERANCE = 1e-6
_SCORE_TOLERANCE = 1e-10


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    norms = max_abs * np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    return vectors / norms, norms.ravel()


def _distances(unit_vectors: np.ndarray, vantage_point: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (unit_vectors @ vantage_point), 0))


def _split_subtrees(rows: range) -> tuple[range, range]:
    middle = 1 + len(rows) // 2
    return rows[1:middle], rows[middle:]


def build_tree(vectors: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the permutation that puts the vectors in tree order, and the radius at each position (NaN in leaves)."""
    unit_vectors, _ = _normalize_vectors(vectors)
    order = np.arange(len(vectors))
    radii = np.full(len(vectors), np.nan)
    stack = [range(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) > max(leaf_size, 2):
            # Pick the last row: it is the farthest from the parent's vantage point, and outliers split best.
            *others, vantage_idx = order[rows.start : rows.stop]
            distances = _distances(unit_vectors[others], unit_vectors[vantage_idx])
            order[rows.start : rows.stop] = [
                vantage_idx,
                *np.take(others, np.argsort(distances, kind="stable")),
            ]
            radii[rows.start] = np.median(distances)
            stack += _split_subtrees(rows)
    return order, radii


class TreeSearch:
    """Finds the top ``k`` rows of a tree by inner product for each query.

    After construction, ``scores`` and ``ids`` hold one row per query, sorted by descending score; unfilled
    slots score ``-inf``. ``compared`` counts the query-row pairs that were not pruned. Rows whose id equals
    the query's entry in ``exclude_ids`` are excluded from its results.
    """

    def __init__(
        self,
        row_ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        k: int,
        factor: float,
    ):
        self._row_ids = row_ids
        self._vectors = vectors
        self._radii = radii
        self._queries = queries
        self._own_ids = exclude_ids
        self._k = k
        self._factor = factor
        self._directions, self._lengths = _normalize_vectors(vectors)
        self._query_directions, self._query_lengths = _normalize_vectors(queries)
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.compared = 0
        self._visit(range(len(vectors)), np.arange(len(queries)))

    def _visit(self, rows: range, query_idx: np.ndarray) -> None:
        if not len(query_idx):
            return
        radius = self._radii[rows.start]
        if np.isnan(radius):
            self._compare(rows, query_idx)
            return
        self._compare(rows[:1], query_idx)
        inner, outer = _split_subtrees(rows)
        margins = (
            _distances(self._query_directions[query_idx], self._directions[rows.start])
            - radius
        )
        inside = margins <= 0
        # Search each query's own subtree first, which raises the score threshold for pruning the other one.
        self._visit(inner, query_idx[inside])
        self._visit(
            outer,
            np.concatenate(
                [
                    query_idx[~inside],
                    self._hopeful(outer, query_idx[inside], -margins[inside]),
                ]
            ),
        )
        self._visit(inner, self._hopeful(inner, query_idx[~inside], margins[~inside]))

    def _largest_products(self, rows: range, query_idx: np.ndarray) -> np.ndarray:
        return (
            self._query_lengths[query_idx] * self._lengths[rows.start : rows.stop].max()
        )

    def _hopeful(
        self, rows: range, query_idx: np.ndarray, min_distances: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the queries for which ``rows`` cannot be pruned.

        ``min_distances`` are triangle-inequality lower bounds on the distance between the normalized vectors.
        """
        max_cosine = (
            1
            - np.maximum(self._factor * min_distances - _DISTANCE_TOLERANCE, 0) ** 2 / 2
        )
        max_score = (
            np.maximum(max_cosine, 0) + _SCORE_TOLERANCE
        ) * self._largest_products(rows, query_idx)
        return query_idx[max_score >= self.scores[query_idx, -1]]

    def _compare(self, rows: range, query_idx: np.ndarray) -> None:
        self.compared += len(rows) * len(query_idx)
        approx_scores = (
            self._queries[query_idx] @ self._vectors[rows.start : rows.stop].T
        )
        if self._own_ids is not None:
            approx_scores[
                self._own_ids[query_idx, None] == self._row_ids[rows.start : rows.stop]
            ] = -np.inf
        threshold = self.scores[query_idx, -1]
        if len(rows) >= self._k:
            unfilled = np.isneginf(threshold)
            threshold[unfilled] = np.partition(
                approx_scores[unfilled], -self._k, axis=1
            )[:, -self._k]
        query_pos, row_pos = np.nonzero(
            approx_scores
            > (threshold - _SCORE_TOLERANCE * self._largest_products(rows, query_idx))[
                :, None
            ]
        )
        if len(query_pos):
            self._offer(query_idx[query_pos], rows.start + row_pos)

    def _offer(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        # Matrix product rounding depends on position. Rescore each pair so that identical vectors tie exactly.
        batch_size = max(2**20 // self._vectors.shape[1], 1)
        exact_scores = [
            (
                self._queries[query_idx[i : i + batch_size]]
                * self._vectors[row_idx[i : i + batch_size]]
            ).sum(axis=1)
            for i in range(0, len(row_idx), batch_size)
        ]
        unique_query_idx = np.unique(query_idx)
        merged_query_idx = np.concatenate(
            [np.repeat(unique_query_idx, self._k), query_idx]
        )
        scores = np.concatenate([self.scores[unique_query_idx].ravel(), *exact_scores])
        ids = np.concatenate(
            [self.ids[unique_query_idx].ravel(), self._row_ids[row_idx]]
        )
        order = np.lexsort((ids, -scores, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], unique_query_idx)[:, None]
            + np.arange(self._k)
        ]
        self.scores[unique_query_idx], self.ids[unique_query_idx] = (
            scores[top_k],
            ids[top_k],
        )
