"""Tests that array-based trees avoid redundant per-row computation."""

import numpy as np
import pytest

from ebbtide.modeling import arrays

TREE_DEBUG_STRING = """
  If (feature 0 <= 0.5)
   If (feature 2 in {0.0,3.0})
    Predict: 0.1
   Else (feature 2 not in {0.0,3.0})
    Predict: 0.4
  Else (feature 0 > 0.5)
   If (feature 1 <= 0.2)
    If (feature 0 <= 0.8)
     Predict: 0.6
    Else (feature 0 > 0.8)
     Predict: 0.7
   Else (feature 1 > 0.2)
    Predict: 0.9
"""


@pytest.fixture
def tree():
    return arrays.TreeEnsembleArrays.parse(TREE_DEBUG_STRING, [1.0], averaged=True)


@pytest.fixture
def inputs():
    rng = np.random.default_rng(1)
    return np.column_stack([rng.random((500, 2)), rng.integers(0, 5, 500)])


def test_shapley_values_are_computed_per_pattern_not_per_row(tree, inputs, monkeypatch):
    background = tree.background(inputs)
    pattern_counts = []
    original_contributions = arrays._contributions
    per_row = np.vstack(
        [tree.attributions(row[None], background, [1])[0] for row in inputs]
    )

    def spy_contributions(values, share, passed):
        pattern_counts.append(passed.shape[-1])
        return original_contributions(values, share, passed)

    monkeypatch.setattr(arrays, "_contributions", spy_contributions)
    (batched,) = tree.attributions(inputs, background, [1])
    assert pattern_counts == [4] and np.abs(batched - per_row).max() < 1e-15


def test_category_membership_is_checked_only_at_categorical_splits(
    tree, inputs, monkeypatch
):
    sizes, original_among = [], arrays._among
    monkeypatch.setattr(
        arrays,
        "_among",
        lambda *args: sizes.append(args[0].size) or original_among(*args),
    )
    x0, x1, category = inputs.T
    conditions = [
        (x0 <= 0.5) & np.isin(category, [0, 3]),
        x0 <= 0.5,
        x1 > 0.2,
        x0 <= 0.8,
    ]
    expected = np.select(conditions, [0.1, 0.4, 0.9, 0.6], 0.7)
    assert tree.probabilities(inputs, [1])[:, 0].tolist() == expected.tolist()
    assert sizes == [(x0 <= 0.5).sum()]


def random_tree(rng, depth):
    if not depth:
        return f"Predict: {rng.random()}\n"
    split = f"If (feature {rng.integers(3)} <= {rng.random()})\n"
    return f"{split}{random_tree(rng, depth - 1)}Else \n{random_tree(rng, depth - 1)}"


def test_only_large_trees_are_traversed_row_by_row(inputs, monkeypatch):
    rng = np.random.default_rng(2)
    calls = []
    original_walk = arrays.TreeEnsembleArrays._walk
    debug_string = "".join(random_tree(rng, depth) for depth in (0, 3, 5, 8))
    ensemble = arrays.TreeEnsembleArrays.parse(debug_string, [1.0] * 4, averaged=False)
    monkeypatch.setattr(
        arrays.TreeEnsembleArrays,
        "_walk",
        lambda *args: calls.append(1) or original_walk(*args),
    )
    result = ensemble.probabilities(inputs, [1, 2, 3, 4])
    assert len(calls) == 1
    monkeypatch.setattr(arrays, "_SMALL_TREE", 0)
    np.testing.assert_array_equal(result, ensemble.probabilities(inputs, [1, 2, 3, 4]))
