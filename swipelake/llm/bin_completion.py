"""Bin packing by bin completion (Korf, 2002) for the items within a single task.

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at
a time: it takes the largest remaining item and branches on the undominated completions of its bin,
least waste first. A branch is pruned once the accumulated waste plus a lower bound on the remaining
waste rules out using fewer bins than the incumbent. Sets of sizes are stored as bitsets, where bit
``s`` represents size ``s``.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

Bins = list[list[int]]


def assign_bins(sizes: np.ndarray, capacity: int, max_steps: int) -> np.ndarray:
    """Return each item's bin ID. The packing is optimal if the search ends within ``max_steps``."""
    bins = _BinCompletionSearch(
        np.bincount(sizes, minlength=capacity + 1).tolist(), max_steps
    ).run()
    packed_sizes = [size for bin_items in bins for size in bin_items]
    bin_ids = np.repeat(np.arange(len(bins)), [len(bin_items) for bin_items in bins])
    assignments = np.empty(len(sizes), np.int64)
    assignments[np.argsort(sizes, kind="stable")] = bin_ids[
        np.argsort(packed_sizes, kind="stable")
    ]
    return assignments


def pack_best_fit(counts: list[int]) -> Bins:
    """Pack items with best-fit decreasing, given the item count for each size up to the capacity."""
    capacity, bins = len(counts) - 1, []
    bins_by_free_space = defaultdict(list)
    free_space_mask = 1 << capacity
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            feasible_mask = free_space_mask >> size
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            if free_space == capacity:
                bins.append(bin_items := [])
            else:
                bin_items = bins_by_free_space[free_space].pop()
                free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
            bin_items.append(size)
            bins_by_free_space[free_space - size].append(bin_items)
            free_space_mask |= 1 << free_space - size
    return bins


def waste_lower_bound(counts: list[int]) -> int:
    """Bound the waste in bins with an item over half the capacity (Martello and Toth, 1990)."""
    item_counts = np.array(counts)
    midpoint = len(counts) // 2
    free_space_counts = item_counts[::-1][:midpoint]
    return int(
        np.cumsum(
            (free_space_counts - item_counts[:midpoint]) * np.arange(midpoint)
        ).max()
    )


class _BinCompletionSearch:
    """Depth-first search that removes items as it packs them and restores them on backtracking."""

    def __init__(self, counts: list[int], max_steps: int):
        self.counts = counts
        self.capacity = len(counts) - 1
        self.steps = max_steps
        self.present = sum(1 << size for size, count in enumerate(counts) if count)
        self.total = sum(size * count for size, count in enumerate(counts))
        self.best = pack_best_fit(counts)

    @property
    def spare(self) -> int:
        """The maximum total waste of a packing that uses fewer bins than the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total

    def run(self) -> Bins:
        min_waste = waste_lower_bound(self.counts)
        stack = [self._completions(0)]
        completed_bins = []
        max_depth = 0
        while stack and self.steps > 0 and self.spare >= min_waste:
            del completed_bins[len(stack) - 1 :]
            bin_items, total_waste = next(stack[-1], (None, 0))
            if bin_items:
                completed_bins.append(bin_items)
                stack.append(self._completions(total_waste))
                continue
            stack.pop()
            if len(completed_bins) > max_depth or not self.present:
                max_depth = len(completed_bins)
                remaining_bins = pack_best_fit(self.counts)
                self.steps -= len(remaining_bins)
                self.best = min(self.best, completed_bins + remaining_bins, key=len)
        return self.best

    def _completions(self, prior_waste: int) -> Iterator[tuple[list[int], int]]:
        """Yield each candidate bin for the largest item, with the total waste including that bin."""
        if not self.present:
            return
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        self._take(largest, 1)
        # An item that fills the bin exactly dominates every other completion.
        for waste in range(1 if self.present >> free_space & 1 else free_space + 1):
            if prior_waste + waste > self.spare or self.steps <= 0:
                break
            for completion in self._subsets(free_space - waste, free_space):
                if self._is_dominated(completion, waste):
                    continue
                if not waste or prior_waste + waste + self._waste_ahead() <= self.spare:
                    yield [largest, *completion], prior_waste + waste
        self._take(largest, -1)

    def _subsets(self, target_sum: int, max_size: int) -> Iterator[list[int]]:
        """Yield subsets of items no larger than ``max_size`` that add up to ``target_sum``.

        A yielded subset's items stay removed from the search state until the generator resumes.
        """
        self.steps -= 1
        if target_sum == 0:
            yield []
        candidate_mask = self.present & (2 << min(target_sum, max_size)) - 1
        while candidate_mask and self.steps > 0:
            size = candidate_mask.bit_length() - 1
            candidate_mask ^= 1 << size
            for count in range(min(self.counts[size], target_sum // size), 0, -1):
                self._take(size, count)
                for subset in self._subsets(target_sum - count * size, size - 1):
                    yield [size] * count + subset
                self._take(size, -count)

    def _is_dominated(self, completion: list[int], waste: int) -> bool:
        """Return whether an unpacked item could extend the completion or replace a subset of it."""
        size_mask, sum_mask = 0, 0
        for size in completion:
            sum_mask |= (sum_mask | size_mask) << size
            size_mask |= 1 << size
        return bool(
            self.present
            & (
                _dilate_bitset(sum_mask | 1, waste + 1)
                | _dilate_bitset(size_mask << 1, waste)
            )
        )

    def _waste_ahead(self) -> int:
        self.steps -= self.capacity // 32
        return waste_lower_bound(self.counts)

    def _take(self, size: int, count: int) -> None:
        was_present = self.counts[size] > 0
        self.counts[size] -= count
        if was_present != (self.counts[size] > 0):
            self.present ^= 1 << size


def _dilate_bitset(bitset: int, width: int) -> int:
    """Expand each set bit ``s`` to cover the range ``[s, s + width)``."""
    covered = 1
    while covered < width:
        bitset |= bitset << min(covered, width - covered)
        covered *= 2
    return bitset if width else 0
