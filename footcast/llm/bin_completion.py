"""Bin packing by bin completion (Korf 2002), starting from the best-fit decreasing solution.

Items of equal size are interchangeable, so the input is a histogram, ``size_counts``, indexed by
item size from 0 to the bin capacity. A bin is a tuple of item sizes.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from operator import neg
from typing import NamedTuple

import numpy as np

Bin = tuple[int, ...]
# Complete the partial packing with best fit whenever the lower bound on the remaining bins drops
# to this fraction of its value at the previous attempt.
_MILESTONE_SHARE = 0.7


class PackingResult(NamedTuple):
    """The packed bins and whether the bin count is proven optimal."""

    bins: list[Bin]
    is_optimal: bool


def best_fit_decreasing(size_counts: np.ndarray) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    capacity = len(size_counts) - 1
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    for size in np.repeat(np.arange(len(size_counts)), size_counts)[::-1].tolist():
        index = bisect_left(free_spaces, size)
        free_space, items = capacity, ()
        if index < len(free_spaces):
            free_space, items = (
                free_spaces[index],
                bins_by_free_space[free_spaces[index]].pop(),
            )
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append((*items, size))
    return [items for bins in bins_by_free_space.values() for items in bins]


def bin_count_lower_bound(size_counts: np.ndarray) -> int:
    """Compute a lower bound from total item size plus unavoidable waste in large items' bins."""
    capacity = len(size_counts) - 1
    sizes = np.arange(len(size_counts))
    small = slice((capacity + 1) // 2)
    min_waste = np.cumsum(
        sizes[small] * (size_counts[::-1][small] - size_counts[small])
    ).max()
    return -int(-(sizes @ size_counts + min_waste) // capacity)


def _is_dominated(items: Bin, waste: int, unpacked: int) -> bool:
    """Check whether one unpacked item can replace a possibly empty subset of ``items`` and fit.

    Sets of sizes, including ``unpacked``, are represented as integer bitsets.
    """
    sums, multi_item_sums = 1, 0
    for size in items:
        multi_item_sums |= (sums - 1) << size
        sums |= sums << size
    return bool(multi_item_sums & unpacked) or any(
        sums << i & unpacked for i in range(1, waste + 1)
    )


class _BinCompletionSearch:
    """Depth-first search that fills one bin at a time, starting with the largest remaining item."""

    def __init__(self, size_counts: np.ndarray, max_steps: int):
        self.stock = size_counts.copy()
        self.steps_left = max_steps
        self.best = best_fit_decreasing(size_counts)
        self.capacity = len(size_counts) - 1
        self.total = int(np.arange(len(size_counts)) @ size_counts)
        self.closed: list[Bin] = []
        self.wasted = 0

    def _allowed_waste(self) -> int:
        """Return how much more space can be wasted while still improving on the best packing."""
        return (len(self.best) - 1) * self.capacity - self.total - self.wasted

    def completions(self) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, fullest first, within the allowed waste."""
        largest = int(np.flatnonzero(self.stock)[-1])
        free_space = self.capacity - largest
        if not free_space or self.stock[free_space] > (free_space == largest):
            # A single item that exactly fills the bin dominates every other completion.
            yield (largest, free_space) if free_space else (largest,)
            return
        remaining_counts = self.stock[: free_space + 1] - (
            np.arange(free_space + 1) == largest
        )
        sizes = np.flatnonzero(remaining_counts)[::-1].tolist()
        counts = remaining_counts.tolist()
        reachable_sums = [1]
        available_mask = 0
        capacity_mask = (2 << free_space) - 1
        for size in sizes:
            sums = reachable_sums[-1]
            for _ in range(min(counts[size], free_space // size)):
                sums |= sums << size & capacity_mask
            reachable_sums.append(sums)
            available_mask |= 1 << size

        def iter_subsets(target: int, num_sizes: int) -> Iterator[Bin]:
            """Yield item subsets that sum to ``target`` using the ``num_sizes`` largest sizes.
            Subsets that avoid small items come first, as later bins need those items most.
            """
            if not target:
                yield ()
                return
            for size_index in range(
                bisect_left(sizes, -target, hi=num_sizes, key=neg), num_sizes
            ):
                size = sizes[size_index]
                for copies in range(1, min(counts[size], target // size) + 1):
                    if reachable_sums[size_index] >> (target - copies * size) & 1:
                        for larger_items in iter_subsets(
                            target - copies * size, size_index
                        ):
                            yield larger_items + (size,) * copies

        for waste in range(
            free_space + 1 - reachable_sums[-1].bit_length(), free_space + 1
        ):
            for subset in iter_subsets(free_space - waste, len(sizes)):
                self.steps_left -= 1
                if waste > self._allowed_waste() or self.steps_left <= 0:
                    return
                exhausted_mask = sum(
                    {1 << s for s in subset if subset.count(s) == counts[s]}
                )
                if not _is_dominated(subset, waste, available_mask - exhausted_mask):
                    yield (largest, *subset)

    def _move(self, items: Bin, direction: int) -> None:
        for size in items:
            self.stock[size] -= direction
        self.wasted += direction * (self.capacity - sum(items))

    def run(self) -> PackingResult:
        """Search until the lower bound is met, all branches are pruned or the step limit is hit."""
        lower_bound = last_attempt_bound = bin_count_lower_bound(self.stock)
        branches = [self.completions()]
        while branches and len(self.best) > lower_bound and self.steps_left > 0:
            self.steps_left -= 1
            items = next(branches[-1], None)
            if items is None:
                branches.pop()
                if self.closed:
                    self._move(self.closed.pop(), -1)
                continue
            self.closed.append(items)
            self._move(items, 1)
            remaining_bound = bin_count_lower_bound(self.stock)
            if remaining_bound <= last_attempt_bound * _MILESTONE_SHARE:
                # Complete the partial packing with best fit, which may give a new incumbent.
                last_attempt_bound = remaining_bound
                self.best = min(
                    self.best, self.closed + best_fit_decreasing(self.stock), key=len
                )
            can_improve = 0 < remaining_bound < len(self.best) - len(self.closed)
            branches.append(self.completions() if can_improve else iter(()))
        return PackingResult(
            self.best, len(self.best) == lower_bound or self.steps_left > 0
        )


def solve_bin_packing(size_counts: np.ndarray, max_steps: int) -> PackingResult:
    """Pack all items. ``max_steps`` only limits the search for improvements over best fit."""
    return _BinCompletionSearch(size_counts, max_steps).run()
