"""Bin packing over a histogram of item sizes, so the running time depends only on the capacity.

The reduction procedure of Martello and Toth (1990) first fixes bins that are known to belong to an
optimal packing. The remaining items are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, whose ``content`` is given as (size, count) pairs."""

    content: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(size_counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack items into bins, given the item count for each size from 1 to ``capacity``."""
    fixed, remaining = reduce_instance(size_counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_instance(
    size_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Repeatedly fix dominant bins of up to three items; return them and the remaining items.

    A bin stays dominant as items are removed, so it is repeated as often as the item counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(size_counts)] = list(size_counts.values())
    fixed, prev_n_fixed = [], None
    while prev_n_fixed != len(fixed):
        prev_n_fixed = len(fixed)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (content := _find_dominant_bin(size, counts)):
                n_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in content.items()
                )
                for item, per_bin in content.items():
                    counts[item] -= n_bins * per_bin
                fixed.append(BinPattern(tuple(content.items()), n_bins))
    return fixed, {size: int(counts[size]) for size in np.flatnonzero(counts).tolist()}


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Place each item, largest first, in the fullest bin it fits, updating identical bins in bulk."""
    open_bins: list[tuple[int, BinPattern]] = []
    for size, remaining in sorted(size_counts.items(), reverse=True):
        while remaining:
            index = bisect_left(open_bins, (size,))
            fits = index < len(open_bins)
            space, pattern = (
                open_bins.pop(index) if fits else (capacity, BinPattern((), remaining))
            )
            per_bin = min(space // size, remaining)
            n_bins = min(pattern.bins, remaining // per_bin)
            new_pattern = BinPattern((*pattern.content, (size, per_bin)), n_bins)
            insort(open_bins, (space - per_bin * size, new_pattern))
            if fits and n_bins < pattern.bins:
                insort(open_bins, (space, pattern._replace(bins=pattern.bins - n_bins)))
            remaining -= n_bins * per_bin
    return [pattern for _, pattern in open_bins]


def _find_dominant_bin(size: int, counts: np.ndarray) -> Counter | None:
    """Return a bin that dominates all other feasible bins for an item of this size, or None.

    Item set A dominates B if B can be split into groups, each no larger than a distinct item of A.
    """
    space = len(counts) - 1 - size
    other_counts = counts.copy()
    other_counts[size] -= 1
    candidates = np.repeat(
        np.arange(space + 1), np.minimum(other_counts[: space + 1], 3)
    )
    # Counts are capped at three per size because the checks below use at most three items.
    if not len(candidates):
        return Counter([size])
    largest = int(candidates[-1])
    if largest == space:
        return Counter([size, largest])
    if len(candidates) >= 3 and candidates[:3].sum() <= space:
        return None

    # At most two more items fit. Take the largest and the largest that fits with it. They dominate
    # unless a feasible pair has both items larger than the second and a sum larger than the first.
    second = candidates[:-1][candidates[:-1] <= space - largest][-1:].tolist()
    larger = candidates[candidates > sum(second)]
    pair_indices = np.searchsorted(larger, space - larger, side="right") - 1
    undominated = (pair_indices > np.arange(len(larger))) & (
        larger + larger[pair_indices] > largest
    )
    return None if undominated.any() else Counter([size, largest, *second])
