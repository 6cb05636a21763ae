"""Brute-force reference implementation for finding rating thresholds."""

import math
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np


def find_candidate_splits(scores, labels, min_rows):
    """Split recursively by Gini impurity, evaluating every midpoint in exact arithmetic."""

    def gini_impurity(cut):
        sides = (labels[scores <= cut], labels[scores > cut])
        return sum(
            Fraction(int(side.sum() * (1 - side).sum()), len(side)) for side in sides
        )

    midpoints = [(left + right) / 2 for left, right in pairwise(np.unique(scores))]
    valid_cuts = [
        cut
        for cut in midpoints
        if min_rows <= (scores <= cut).sum() <= len(scores) - min_rows
    ]
    if not valid_cuts or len(set(labels)) < 2:
        return []
    cut = min(valid_cuts, key=gini_impurity)
    masks = (scores <= cut, scores > cut)
    left, right = (
        find_candidate_splits(scores[mask], labels[mask], min_rows) for mask in masks
    )
    return [*left, cut, *right]


def find_best_limits(scores, labels, max_ratings=7, is_allowed=lambda counts: True):
    """Return the best thresholds and their information value.

    Search all combinations of candidate splits whose class counts satisfy ``is_allowed``,
    preferring more bins and then higher information value.
    """
    cuts = find_candidate_splits(scores, labels, len(scores) / 20)
    cum_counts = {
        cut: np.bincount(labels[scores <= cut], minlength=2)
        for cut in [-1, *cuts, math.inf]
    }

    def information_value(thresholds):
        counts = np.diff(
            [cum_counts[cut] for cut in (-1, *thresholds, math.inf)], axis=0
        )
        churn_rate_increases = (np.diff(counts[:, 1] / counts.sum(1)) > 0).any()
        if churn_rate_increases or not counts.all() or not is_allowed(counts):
            return -1
        retained, churned = (counts / counts.sum(0)).T
        return round(((retained - churned) * np.log(retained / churned)).sum(), 12)

    for n_cuts in range(min(max_ratings - 1, len(cuts)), -1, -1):
        best = max(combinations(cuts, n_cuts), key=information_value)
        if information_value(best) >= 0:
            return list(best), information_value(best)
    return [], 0
