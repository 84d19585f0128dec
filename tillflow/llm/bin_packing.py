"""Bin packing on a size histogram: the Martello and Toth (1990) reduction, then best-fit decreasing.

Items of equal size are interchangeable, so a plan is a list of *patterns*, each with the number of
bins that use it. Runtime and plan size depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A combination of item ``sizes`` and the number of ``bins`` packed with it."""

    sizes: tuple[int, ...]
    bins: int


def _find_dominant_fill(
    candidates: np.ndarray, free_space: int
) -> tuple[int, ...] | None:
    """Return up to two item sizes that dominate every other way to fill ``free_space``, or None if not found.

    ``candidates`` holds the sizes of the items that fit, in ascending order, with at most three of each size.
    """
    if not len(candidates):
        return ()
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[0] + candidates[1] > free_space
    ):
        return (largest,)
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # At most two items fit. Pair each item with the largest preceding item that still fits.
    partners = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[partners >= 0]
    smaller = candidates[partners[partners >= 0]]
    if (larger + smaller).max() <= largest:
        return (largest,)
    if partners[-1] >= 0 and smaller[-1] == smaller.max():
        return largest, int(smaller[-1])
    return None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that are part of some optimal packing, and the remaining item counts."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns, prev_num_patterns = [], -1
    while len(fixed_patterns) > prev_num_patterns:
        prev_num_patterns = len(fixed_patterns)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            free_space = capacity - size
            feasible_sizes = np.arange(free_space + 1)
            while remaining[size]:
                candidates = np.repeat(
                    feasible_sizes,
                    np.minimum(
                        remaining[: free_space + 1] - (feasible_sizes == size), 3
                    ),
                )
                if (
                    dominant_fill := _find_dominant_fill(candidates, free_space)
                ) is None:
                    break
                # Removing items creates no new alternatives, so the pattern stays dominant while enough items remain.
                items_per_bin = Counter((size, *dominant_fill))
                num_bins = min(
                    int(remaining[item_size]) // count
                    for item_size, count in items_per_bin.items()
                )
                remaining[list(items_per_bin)] -= [
                    num_bins * count for count in items_per_bin.values()
                ]
                fixed_patterns.append(BinPattern((size, *dominant_fill), num_bins))
    return fixed_patterns, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin it fits in. Identical bins are filled in bulk."""

    def get_free_space(pattern: BinPattern) -> int:
        return capacity - sum(pattern.sizes)

    sorted_patterns = [BinPattern((), sum(counts.values()))]
    for size, count in sorted(counts.items(), reverse=True):
        while count:
            best_fit = sorted_patterns.pop(
                bisect_left(sorted_patterns, size, key=get_free_space)
            )
            # The chosen bin stays the best fit for this size, so add as many items as it can hold.
            items_per_bin = min(get_free_space(best_fit) // size, count)
            num_bins = min(best_fit.bins, count // items_per_bin)
            count -= num_bins * items_per_bin
            insort(
                sorted_patterns,
                BinPattern(best_fit.sizes + (size,) * items_per_bin, num_bins),
                key=get_free_space,
            )
            if num_bins < best_fit.bins:
                insort(
                    sorted_patterns,
                    BinPattern(best_fit.sizes, best_fit.bins - num_bins),
                    key=get_free_space,
                )
    return sorted_patterns[
        : bisect_right(sorted_patterns, capacity - 1, key=get_free_space)
    ]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Plan a packing that uses few bins, given item counts by size. Sizes range from 1 to ``capacity``."""
    fixed_patterns, remaining = reduce_by_dominance(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)
