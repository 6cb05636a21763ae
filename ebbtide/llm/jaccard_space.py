"""Pivot-based Voronoi partitioning under the Jaccard distance, run in memory within one task."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from ebbtide.llm.arrays import RaggedArray

PIVOTS_PER_STEP = 4

# Distances are floating-point. Windows are widened and cores narrowed by this tolerance, and links
# are decided with integer arithmetic, so rounding errors cannot affect the result.
_FLOAT_TOLERANCE = 1e-9


class JaccardSpace:
    """Non-empty sets indexed by row. Two sets link if their similarity is >= ``threshold``."""

    def __init__(self, sets: RaggedArray, threshold: Fraction) -> None:
        self.threshold = threshold
        self.radius = float(1 - threshold)
        self.sizes = sets.lengths
        _, element_ids, set_counts = np.unique(
            sets.values, return_inverse=True, return_counts=True
        )
        is_shared = set_counts > 1
        shared_mask = is_shared[element_ids]
        columns = (np.cumsum(is_shared) - 1)[element_ids[shared_mask]]
        self._bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        offsets = sets.rows[shared_mask] * self._bits.shape[1] + columns // 64
        np.add.at(
            self._bits.ravel(),
            offsets,
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

    def compare(
        self, pivots: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance and a link flag for every (pivot, row) pair."""
        bits = self._bits[rows]
        intersection = np.array(
            [
                np.bitwise_count(bits & pivot).sum(1, np.int64)
                for pivot in self._bits[pivots]
            ]
        )
        union = self.sizes[pivots, None] + self.sizes[rows] - intersection
        is_linked = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        return 1 - intersection / union, is_linked

    def windows(self, distances: np.ndarray) -> np.ndarray:
        """Return a (pivot, row) mask of the rows that may link to a set in each Voronoi cell.

        The triangle inequality rules out rows that are more than two radii closer to another pivot.
        """
        return distances - distances.min(0) <= 2 * self.radius + _FLOAT_TOLERANCE

    def in_core(self, distances: np.ndarray) -> np.ndarray:
        """Return a mask of the sets within half a radius of a pivot, which all link pairwise."""
        return distances <= self.radius / 2 - _FLOAT_TOLERANCE

    def spread(self, candidates: np.ndarray) -> np.ndarray:
        """Select pivots greedily, skipping candidates in the core of an already selected pivot."""
        is_close = self.in_core(self.compare(candidates, candidates)[0])
        selected = []
        for index in range(len(candidates)):
            if not is_close[index, selected].any():
                selected.append(index)
        return candidates[selected]

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield every linked (left, right) pair once, in batches of two parallel index arrays.

        A few left rows become pivots and are compared with the right rows directly. The remaining
        left rows are partitioned by nearest pivot, and each cell is joined recursively with its
        window.
        """
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            if not (left.size and right.size):
                continue
            pivots = left[:PIVOTS_PER_STEP]
            remaining = left[PIVOTS_PER_STEP:]
            distances, is_linked = self.compare(pivots, right)
            pivot_idx, row_idx = np.nonzero(is_linked)
            yield pivots[pivot_idx], right[row_idx]
            cells = self.compare(pivots, remaining)[0].argmin(0)
            for cell, window in enumerate(self.windows(distances)):
                stack.append((remaining[cells == cell], right[window]))


def merge_groups(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the groups linked by ``a`` and ``b``; return the smallest row of each row's group."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
