"""Tests that time and memory optimizations in tree training do not change the fitted model."""

import time
from dataclasses import astuple

import numpy as np
import pytest

from ebbtide.modeling import search, trees
from ebbtide.modeling.classifier import ModelSpec
from ebbtide.modeling.folds import StratifiedFolds
from ebbtide.modeling.trees import (
    DECISION_TREE,
    RANDOM_FOREST,
    TreeClassifier,
    TreeSettings,
)
from ebbtide.modeling.validation import build_holdouts
from ebbtide.settings import STATE

FEATURES = ("x", "y", STATE)
RECIPES = [
    ModelSpec(FEATURES, TreeSettings(max_depth=depth), DECISION_TREE)
    for depth in (1, 2, 3)
]


@pytest.fixture(scope="module")
def noisy_folds(spark):
    df = spark.range(900).selectExpr(
        "string(id) AS seller_id",
        "int(201801 + id % 2) AS cohort",
        "IF(id % 11 = 0, NULL, double(pmod(hash(id, 1), 100))) AS x",
        "double(pmod(hash(id, 2), 100)) AS y",
        f"string(id % 5) AS {STATE}",
        "double(pmod(hash(id, 3), 300) < pmod(hash(id, 1), 100) + 10 * (id % 5)) AS target_churn",
    )
    return StratifiedFolds(df, FEATURES, 3)


@pytest.fixture
def overlaps(monkeypatch):
    """Record the number of concurrent fits at the start of each fit."""
    original_fit = TreeClassifier.fit
    active_fits = []
    concurrency_counts = []

    def spy_fit(*args):
        active_fits.append(None)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.5)
        model = original_fit(*args)
        active_fits.pop()
        return model

    monkeypatch.setattr(TreeClassifier, "fit", spy_fit)
    return concurrency_counts


@pytest.mark.parametrize("depth", [3, 12])
def test_random_forest_caches_node_ids_without_changing_trees(
    noisy_folds, monkeypatch, depth
):
    sampling = {
        "row_share": 0.7,
        "feature_share": 0.6,
        "min_leaf_rows": 1,
        "balanced": True,
    }
    spec = ModelSpec(
        FEATURES, TreeSettings(n_trees=4, max_depth=depth, **sampling), RANDOM_FOREST
    )
    cached = noisy_folds.fit(spec)
    build_estimator = trees._estimator
    monkeypatch.setattr(
        trees, "_estimator", lambda *args: build_estimator(*args).setCacheNodeIds(False)
    )
    uncached = noisy_folds.fit(spec)
    assert cached.model.getCacheNodeIds() and not uncached.model.getCacheNodeIds()
    assert max(tree.depth for tree in cached.model.trees) == depth
    np.testing.assert_equal(astuple(cached.arrays), astuple(uncached.arrays))


def test_large_holdout_fits_limit_concurrency_with_same_results(
    noisy_folds, overlaps, monkeypatch
):
    holdouts = build_holdouts(noisy_folds, ["cohort"])
    parallel_results = search.evaluate_model_specs(holdouts, RECIPES)
    assert max(overlaps) > 2
    overlaps.clear()
    monkeypatch.setattr(search, "FITTED_ROWS_PER_CORE", 1, raising=False)
    assert search.evaluate_model_specs(holdouts, RECIPES) == parallel_results
    assert len(overlaps) == 9 and max(overlaps) == 2


def test_feature_selection_limits_concurrency_of_large_fits(
    noisy_folds, overlaps, monkeypatch
):
    monkeypatch.setattr(search, "FITTED_ROWS_PER_CORE", 1, raising=False)
    search.select_top_features(noisy_folds, RECIPES)
    assert len(overlaps) == 3 and max(overlaps) == 2
