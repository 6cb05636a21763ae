"""NumPy representations of fitted models, so one task can score a batch with hundreds of them.

``tree_counts`` selects ensemble prefixes: the result for count n uses the model's first n trees.

Attributions are exact Shapley values (path-dependent TreeSHAP, Lundberg et al., 2020). Absent
features are marginalised over the training distribution, summarised by ``background``.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import Self

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a node line in the debug string of a Spark ML regression tree.
_NODE_LINE = re.compile(
    r" *(?:If \(feature (\d+) (?:<= (.+)|in \{(.*)\})\)|Predict: (.+)|Else )"
)

# Approximate number of elements per working array when computing attributions for a leaf batch.
_CELLS = 1 << 18

# Path constraint for an untested feature: exclusive lower bound, inclusive upper bound,
# category bitmask, fraction of training rows.
_ANYTHING = (-np.inf, np.inf, -1, 1.0)

# Sentinel key for the original rows in results keyed by swapped feature index.
_UNSWAPPED = -1

# Up to this many nodes, evaluating every split on all rows is faster than per-row traversal,
# unless the tree has a categorical split.
_SMALL_TREE = 63


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class LinearModelArrays:
    """Logistic regression coefficients; ``owners`` maps each input to its source feature index."""

    intercept: float
    weights: np.ndarray
    owners: np.ndarray

    @property
    def background_shape(self) -> tuple[int]:
        return (1 + len(self.weights),)

    def probabilities(
        self, inputs: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        log_odds = sum(inputs.T * self.weights[:, None], self.intercept)
        return np.tile(sigmoid(log_odds)[:, None], len(tree_counts))

    def swapped_probabilities(
        self, inputs: np.ndarray, permuted: np.ndarray
    ) -> np.ndarray:
        """Return one column per feature swapped in from ``permuted``, then a baseline column."""
        log_odds = np.full((self.owners.max() + 2, len(inputs)), self.intercept)
        terms = zip(self.owners, self.weights, inputs.T, permuted.T, strict=True)
        for feature, weight, original_col, permuted_col in terms:
            swapped = log_odds[feature] + weight * permuted_col
            log_odds += weight * original_col
            log_odds[feature] = swapped
        return sigmoid(log_odds.T)

    def background(self, inputs: np.ndarray) -> np.ndarray:
        """Return the row count followed by the sum of each input."""
        return np.append(len(inputs), inputs.sum(axis=0))

    def attributions(
        self, inputs: np.ndarray, background: np.ndarray, tree_counts: Sequence[int]
    ) -> list[np.ndarray]:
        terms = (inputs - background[1:] / background[0]) * self.weights
        return [terms @ np.eye(self.owners.max() + 1)[self.owners]] * len(tree_counts)


@dataclass(frozen=True)
class TreeEnsembleArrays:
    """Tree ensemble stored in preorder, so a node's left child is at the next index.

    A row goes left if its input ``feature`` is at most ``threshold`` or is in the ``categories``
    bitmask. Leaves have feature index -1. A leaf's ``value`` is a probability if the trees are
    ``averaged``, and a log-odds contribution otherwise.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    categories: np.ndarray
    value: np.ndarray
    right: np.ndarray
    averaged: bool

    @classmethod
    def parse(cls, description: str, weights: Sequence[float], averaged: bool) -> Self:
        """Parse a model's ``toDebugString``, which unlike its saved form needs no Spark job."""
        roots = []
        nodes = []
        open_splits = []
        at_root = True
        for line in filter(None, map(_NODE_LINE.match, description.splitlines())):
            feature, threshold, categories, value = line.groups()
            if not (feature or value):
                open_splits.pop()[-1] = len(nodes)
            elif at_root:
                roots.append(len(nodes))
            if feature:
                mask = sum(
                    1 << int(float(code))
                    for code in re.findall("[^,]+", categories or "")
                )
                nodes.append([int(feature), float(threshold or "nan"), mask, 0.0, -1])
                open_splits.append(nodes[-1])
            elif value:
                nodes.append(
                    [-1, np.nan, 0, weights[len(roots) - 1] * float(value), len(nodes)]
                )
            at_root = bool(value)
        return cls(np.array(roots), *map(np.array, zip(*nodes, strict=True)), averaged)

    @property
    def background_shape(self) -> tuple[int]:
        return self.value.shape

    def leaf_values(self) -> list[list[float]]:
        """Return each tree's leaf values from left to right."""
        trees = np.split(np.arange(len(self.value)), self.roots[1:])
        return [self.value[nodes[self.feature[nodes] < 0]].tolist() for nodes in trees]

    def probabilities(
        self, inputs: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        totals = self.value[self._leaves(inputs)].cumsum(axis=1)[
            :, np.subtract(tree_counts, 1)
        ]
        return (totals / tree_counts).clip(0, 1) if self.averaged else sigmoid(totals)

    def swapped_probabilities(
        self, inputs: np.ndarray, permuted: np.ndarray
    ) -> np.ndarray:
        """Return one column per feature swapped in from ``permuted``, then a baseline column."""
        columns = np.ascontiguousarray(inputs.T)
        permuted_cols = np.ascontiguousarray(permuted.T)
        totals = np.zeros((len(columns) + 1, len(inputs)))
        for tree in self._trees():
            leaves = self._choose(tree, tree.start, columns, permuted_cols)
            outputs = {
                swap: self.value[tree.start :].take(leaf)
                for swap, leaf in leaves.items()
            }
            for feature, total in enumerate(totals):
                total += outputs.get(feature, outputs[_UNSWAPPED])
        return (
            (totals.T / len(self.roots)).clip(0, 1)
            if self.averaged
            else sigmoid(totals.T)
        )

    def background(self, inputs: np.ndarray) -> np.ndarray:
        """Count the rows that end at each node (zero for internal nodes)."""
        return np.bincount(self._leaves(inputs).ravel(), minlength=len(self.value))

    def mean_output(self, background: np.ndarray) -> float:
        per_tree = background @ self.value / background.sum()
        return float(per_tree if self.averaged else per_tree * len(self.roots))

    def attributions(
        self, inputs: np.ndarray, background: np.ndarray, tree_counts: Sequence[int]
    ) -> list[np.ndarray]:
        cover = background.copy()
        for node in np.flatnonzero(self.feature >= 0)[::-1]:
            cover[node] = cover[node + 1] + cover[self.right[node]]
        columns = np.ascontiguousarray(inputs.T)
        total = np.zeros(inputs.shape[::-1])
        staged = {}
        for start, n_trees in pairwise([0, *sorted(set(tree_counts))]):
            paths_by_length = defaultdict(list)
            for root in self.roots[start:n_trees]:
                for value, constraints in self._paths(root, cover, {}):
                    paths_by_length[len(constraints)].append((value, constraints))
            paths_by_length.pop(0, None)
            for length, paths in paths_by_length.items():
                for batch in batched(paths, max(_CELLS // (length * len(inputs)), 1)):
                    _add_shapley_values(
                        total, columns, *map(np.array, zip(*batch, strict=True))
                    )
            staged[n_trees] = total.T / (n_trees if self.averaged else 1)
        return [staged[n_trees] for n_trees in tree_counts]

    def _leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row and tree."""
        columns = np.ascontiguousarray(inputs.T)
        leaves = np.repeat(self.roots[:, None], len(inputs), axis=1)
        for tree, tree_leaves in zip(self._trees(), leaves, strict=True):
            if len(tree) <= _SMALL_TREE and not self.categories[tree].any():
                tree_leaves += self._choose(tree, tree.start, columns)[_UNSWAPPED]
            else:
                tree_leaves[:] = self._walk(tree_leaves, columns)
        return leaves.T

    def _walk(self, nodes: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Traverse from each row's node to a leaf. A leaf's right child is the leaf itself."""
        flat_values = columns.ravel()
        row_indices = np.arange(len(nodes))
        children = np.column_stack([self.right, np.arange(len(self.right)) + 1]).ravel()
        is_categorical = self.categories != 0
        while ((features := self.feature[nodes]) >= 0).any():
            values = flat_values[features * len(nodes) + row_indices]
            go_left = values <= self.threshold[nodes]
            if (rows := np.flatnonzero(is_categorical[nodes])).size:
                go_left[rows] = _among(values[rows], self.categories[nodes[rows]])
            nodes = children[2 * nodes + go_left]
        return nodes

    def _trees(self) -> list[range]:
        return [
            range(*bounds)
            for bounds in pairwise([*self.roots.tolist(), len(self.value)])
        ]

    def _choose(
        self,
        tree: range,
        node: int,
        columns: np.ndarray,
        permuted_cols: np.ndarray | None = None,
    ) -> dict[int, np.ndarray]:
        """Return each row's root-relative leaf index under ``node``, keyed by swapped feature.

        Each split is evaluated once on a whole column and selects between its children's results.
        A feature has an entry only if the subtree splits on it and ``permuted_cols`` is given.
        """
        feature = int(self.feature[node])
        if feature < 0:
            return {_UNSWAPPED: np.min_scalar_type(len(tree)).type(node - tree.start)}
        children = node + 1, int(self.right[node])
        left, right = (
            self._choose(tree, child, columns, permuted_cols) for child in children
        )
        masks = {_UNSWAPPED: self._goes_left(node, columns[feature])}
        leaves = {}
        if permuted_cols is not None:
            masks[feature] = self._goes_left(node, permuted_cols[feature])
        for swap in masks | left | right:
            mask, left_leaf, right_leaf = (
                d.get(swap, d[_UNSWAPPED]) for d in (masks, left, right)
            )
            leaves[swap] = right_leaf - mask * (right_leaf - left_leaf)
        return leaves

    def _goes_left(self, node: int, values: np.ndarray) -> np.ndarray:
        mask = self.categories[node]
        return (_among(values, mask) if mask else values <= self.threshold[node]).view(
            np.uint8
        )

    def _paths(
        self, node: int, cover: np.ndarray, path: dict
    ) -> Iterator[tuple[float, list]]:
        """Yield each leaf value under ``node`` with the per-feature constraints on its path."""
        feature = self.feature[node]
        cutoff = self.threshold[node]
        cat_mask = self.categories[node]
        if feature < 0:
            yield self.value[node], [
                (index, *constraint) for index, constraint in path.items()
            ]
            return
        low, high, mask, share = path.get(feature, _ANYTHING)
        left = (
            (low, high, mask & cat_mask) if cat_mask else (low, min(high, cutoff), mask)
        )
        right = (
            (low, high, mask & ~cat_mask)
            if cat_mask
            else (max(low, cutoff), high, mask)
        )
        for child, constraint in ((node + 1, left), (self.right[node], right)):
            fraction = cover[child] / cover[node] if cover[node] else 0.5
            yield from self._paths(
                child, cover, path | {feature: (*constraint, share * fraction)}
            )


def _among(values: np.ndarray, masks: np.ndarray) -> np.ndarray:
    return (masks >> values.clip(0, 62).astype(np.int64) & 1).astype(bool)


def _add_shapley_values(
    total: np.ndarray, columns: np.ndarray, values: np.ndarray, constraints: np.ndarray
) -> None:
    """Add to ``total`` the Shapley values of leaves whose paths have the same number of features.

    A leaf's contribution depends only on which path constraints a row satisfies. When there are
    at least as many rows as pass/fail patterns, each pattern is precomputed in a lookup table.
    """
    features = constraints[..., 0].astype(int)
    length = constraints.shape[1]
    low, high, mask, share = np.split(constraints[..., 1:], 4, axis=-1)
    inputs = columns[features]
    passed = (low < inputs) & (inputs <= high)
    is_categorical = mask[..., 0] != -1
    passed[is_categorical] &= _among(
        inputs[is_categorical], mask[is_categorical].astype(np.int64)
    )
    if 1 << length > columns.shape[1]:
        contributions = _contributions(values, share, passed)
        for feature in np.unique(features):
            total[feature] += contributions[features == feature].sum(axis=0)
        return
    bits = (1 << np.arange(length)[:, None]).astype(
        np.min_scalar_type((1 << length) - 1)
    )
    tables = _contributions(values, share, (np.arange(1 << length) & bits > 0)[None])
    patterns = (passed * bits).sum(axis=1, dtype=bits.dtype).astype(np.intp)
    for path_features, table, pattern in zip(features, tables, patterns, strict=True):
        for feature, lookup in zip(path_features, table, strict=True):
            total[feature] += lookup[pattern]


def _contributions(
    values: np.ndarray, share: np.ndarray, passed: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for each leaf, path feature and column of ``passed``.

    A leaf's expected contribution is a product with one factor per path feature: the pass indicator
    if the feature is in the coalition, and the fraction of training rows otherwise. The sum over
    coalitions is then a polynomial integral, which Gauss-Legendre quadrature evaluates exactly.
    """
    points, weights = np.polynomial.legendre.leggauss(share.shape[1] // 2 + 1)
    integral = np.zeros(np.broadcast_shapes(share.shape, passed.shape))
    for point, weight in zip((points + 1) / 2, weights / 2, strict=True):
        factors = np.maximum(share * (1 - point) + point * passed, 1e-100)
        integral += weight * factors.prod(axis=1, keepdims=True) / factors
    return values[:, None, None] * (passed - share) * integral
