"""Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018) within a single task.

Each set is embedded as 128 MinHash values. The fraction of values that two sets share approximates
their Jaccard similarity. Each bucket is identified by a path, which determines the positions to
sample. Members are assigned to child buckets by their value at each sampled position, so similar
sets tend to share buckets while dissimilar sets quickly separate. Small buckets are compared by
brute force, using sketches that store one byte per MinHash value.
"""

import math
from dataclasses import dataclass

import numpy as np

from swipelake.llm import arrays

SKETCH_SIZE = 128
MAX_DEPTH = 8

_BRUTE_FORCE_SIZE = 32
_SHINGLES_PER_PASS = 1 << 16


@dataclass(frozen=True)
class ChosenPath:
    """Chosen Path search, configured by root count, branching factor and minimum sketch overlap."""

    roots: int
    branching: float
    min_shared: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> "ChosenPath":
        """Choose enough repetitions to find a pair at ``threshold`` with probability ``recall``.

        The guarantee holds in the worst case, where the pair's buckets stay large at every depth.
        """
        if not (0.2 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.2 to 1, and the recall below 1."
            )
        overlaps = np.arange(SKETCH_SIZE + 1)
        branching = 1 / threshold
        binomial_coeffs = np.array(
            [float(math.comb(SKETCH_SIZE, count)) for count in overlaps]
        )
        overlap_pmf = (
            binomial_coeffs
            * threshold**overlaps
            * (1 - threshold) ** (SKETCH_SIZE - overlaps)
        )
        min_shared = int(np.searchsorted(np.cumsum(overlap_pmf), (1 - recall) / 1000))

        frac_part, int_part = math.modf(branching)
        branch_miss_prob = 1 - overlaps / SKETCH_SIZE
        for _ in range(MAX_DEPTH - 1):
            all_miss_prob = branch_miss_prob**int_part * (
                1 - frac_part + frac_part * branch_miss_prob
            )
            branch_miss_prob = 1 - overlaps / SKETCH_SIZE * (1 - all_miss_prob)
        for repetitions in range(1, int(SKETCH_SIZE / branching) + 1):
            roots = round(repetitions * branching)
            if (overlap_pmf * (1 - branch_miss_prob**roots))[
                min_shared:
            ].sum() >= recall:
                return cls(roots, branching, min_shared)
        raise ValueError(
            f"A recall of {recall} is out of reach at a threshold of {threshold}."
        )

    def embed(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's sketch and root paths for all repetitions. Sets must be non-empty."""
        minhashes = np.full((SKETCH_SIZE, len(offsets) - 1), 0xFFFFFFFF, np.uint32)
        multipliers = arrays.mix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            chunk = shingles[start : start + _SHINGLES_PER_PASS].astype(np.uint32) | 1
            first, last = (
                np.searchsorted(offsets, [start, start + len(chunk) - 1], "right") - 1
            )
            starts = np.maximum(offsets[first : last + 1] - start, 0)
            chunk_mins = [
                np.minimum.reduceat(chunk * factor, starts) for factor in multipliers
            ]
            minhashes[:, first : last + 1] = np.minimum(
                minhashes[:, first : last + 1], chunk_mins
            )
        salted_hashes = arrays.extend(
            np.arange(SKETCH_SIZE, dtype=np.uint64), np.ascontiguousarray(minhashes.T)
        )
        return salted_hashes.astype(np.uint8), salted_hashes[:, : self.roots]

    def split(
        self, paths: np.ndarray, sketches: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets by one level and return the parent row index and path of each child."""
        frac_part, int_part = math.modf(self.branching)
        child_counts = int(int_part) + (
            arrays.scale(arrays.mix64(paths), 1 << 20) < frac_part * (1 << 20)
        )
        rows = np.repeat(np.arange(len(paths)), child_counts)
        branch_hashes = arrays.extend(
            paths[rows], arrays.concat_ranges(0, child_counts)
        )
        return rows, arrays.extend(
            branch_hashes, sketches[rows, arrays.scale(branch_hashes, SKETCH_SIZE)]
        )

    def may_match(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return a mask of sketch pairs similar enough to be candidates for exact verification."""
        match_counts = np.bitwise_count((sketches == other_sketches).view(np.uint64))
        return match_counts.sum(axis=1) >= self.min_shared

    def connect(
        self,
        paths: np.ndarray,
        depths: np.ndarray,
        nodes: np.ndarray,
        sketches: np.ndarray,
    ) -> np.ndarray:
        """Finish the recursion and label each node with the smallest node in its candidate component.

        Buckets must be complete, and ``nodes`` are indices into ``sketches``. Recursion stops for
        a bucket once all its members are connected, so a group of near-duplicates costs one
        comparison per member, against the bucket's first member.
        """
        labels = np.arange(len(sketches))

        def union_matches(one: np.ndarray, other: np.ndarray) -> None:
            is_disconnected = labels[one] != labels[other]
            one = one[is_disconnected]
            other = other[is_disconnected]
            is_match = self.may_match(sketches[one], sketches[other])
            union_components(labels, one[is_match], other[is_match])

        while len(paths):
            order = arrays.argsort_hashes(paths)
            paths = paths[order]
            depths = depths[order]
            nodes = nodes[order]
            bucket_starts = np.flatnonzero(arrays.changes(paths))
            bucket_sizes = np.diff(bucket_starts, append=len(paths))
            pivots = np.repeat(nodes[bucket_starts], bucket_sizes)
            union_matches(nodes, pivots)
            is_unresolved = np.logical_or.reduceat(
                labels[nodes] != labels[pivots], bucket_starts
            )
            is_leaf = (bucket_sizes <= _BRUTE_FORCE_SIZE) | (
                depths[bucket_starts] >= MAX_DEPTH
            )

            bucket_ends = np.repeat(bucket_starts + bucket_sizes, bucket_sizes)
            rows = np.flatnonzero(np.repeat(is_unresolved & is_leaf, bucket_sizes))
            distance = 1
            while len(rows := rows[rows + distance < bucket_ends[rows]]):
                union_matches(nodes[rows], nodes[rows + distance])
                distance += 1

            rows = np.flatnonzero(np.repeat(is_unresolved & ~is_leaf, bucket_sizes))
            parent_indices, paths = self.split(paths[rows], sketches[nodes[rows]])
            depths = depths[rows[parent_indices]] + 1
            nodes = nodes[rows[parent_indices]]
        return labels


def union_components(labels: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Merge the components of each node pair in place, labelling each by its smallest node."""
    while len(one):
        one, other = labels[one], labels[other]
        one, other = one[one != other], other[one != other]
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while len(one) and ((compressed_labels := labels[labels]) != labels).any():
            labels[:] = compressed_labels
