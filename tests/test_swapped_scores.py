"""Tests that batch scoring of permuted features matches scoring each permutation separately."""

import numpy as np
import pytest

from ebbtide.modeling.arrays import LinearModelArrays, TreeEnsembleArrays
from tests.test_tree_arrays import TREE_DEBUG_STRING

ENSEMBLE_DEBUG_STRING = f"{TREE_DEBUG_STRING}  Predict: 0.3\n{TREE_DEBUG_STRING.replace('feature 1', 'feature 3')}"


@pytest.mark.parametrize(
    ("model", "owners"),
    [
        (
            TreeEnsembleArrays.parse(
                ENSEMBLE_DEBUG_STRING, [1.0, 1.0, 1.0], averaged=True
            ),
            [0, 1, 2, 3, 4],
        ),
        (
            TreeEnsembleArrays.parse(
                ENSEMBLE_DEBUG_STRING, [2.0, 0.6, -0.6], averaged=False
            ),
            [0, 1, 2, 3, 4],
        ),
        (
            LinearModelArrays(0.2, np.arange(5) - 1.5, np.array([1, 1, 2, 0, 0])),
            [1, 1, 2, 0, 0],
        ),
    ],
)
def test_swapped_probabilities_match_permuting_one_feature_at_a_time(model, owners):
    rng = np.random.default_rng(1)
    inputs = rng.random((300, 5))
    inputs[:, 2] = rng.integers(0, 5, 300)
    permuted = rng.permutation(inputs)
    variants = (
        np.where(np.equal(owners, feature), permuted, inputs)
        for feature in range(max(owners) + 2)
    )
    expected = np.hstack([model.probabilities(variant, [3]) for variant in variants])
    np.testing.assert_array_equal(
        model.swapped_probabilities(inputs, permuted), expected
    )
