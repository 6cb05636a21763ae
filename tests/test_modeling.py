"""Tests for classifiers and cross-validation, using reference calculations and holdout accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from ebbtide.modeling import queries
from ebbtide.modeling.classifier import (
    MODEL_FAMILIES,
    ModelSpec,
    Trainer,
    load_classifier,
)
from ebbtide.modeling.encoding import find_retained_levels
from ebbtide.modeling.folds import StratifiedFolds
from ebbtide.modeling.trees import TreeSettings
from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.session import temporary_conf
from ebbtide.settings import MODEL_FEATURES, NUMERIC_FEATURES, STATE
from ebbtide.sources.store import Layer
from tests.support import (
    assert_same_rows,
    baseline_auc,
    load_labelled_rows,
    pairwise_auc,
    to_pandas,
)

ORDER = ["cohort", "seller_id"]
SMALL_TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=2)


@pytest.mark.parametrize(
    ("counts", "kept"),
    [
        ({"a": 99, None: 1}, {"a", "Missing"}),
        ({"a": 81, "b": 5, None: 4, **dict.fromkeys("cdefghijkl", 1)}, {"a", "b"}),
        (dict.fromkeys("abcdefghijklmnopqrst", 1), set("abcdefghijklmnopqrst")),
        ({}, set()),
    ],
)
def test_rare_levels_are_grouped_only_at_high_cardinality(spark, counts, kept):
    rows = [(level,) for level, count in counts.items() for _ in range(count)]
    assert (
        set(
            find_retained_levels(
                create_small_dataframe(spark, rows, "state string"), "state"
            )
        )
        == kept
    )


@pytest.mark.parametrize("family", MODEL_FAMILIES)
def test_save_and_load_preserves_predictions(spark, folds, tmp_path, family):
    fitted = folds.fit(
        ModelSpec(["ord_recency_m9", "sel_seller_state"], SMALL_TREE_SETTINGS, family)
    )
    fitted.save(spark, str(tmp_path))
    loaded = load_classifier(spark, str(tmp_path))
    assert_same_rows(
        *(
            model.predict(folds.rows).select(*ORDER, "proba")
            for model in (loaded, fitted)
        ),
        0,
        0
    )
    with pytest.raises(DataCheckError, match="ord_recency_m9"):
        loaded.predict(folds.rows.drop("ord_recency_m9"))


def test_invalid_settings_and_missing_models_raise(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown model family"):
        ModelSpec(MODEL_FEATURES, family="neural")
    with pytest.raises(ValueError, match="at most 30 levels"):
        TreeSettings(max_depth=34)
    with pytest.raises(DataCheckError, match="no fitted model"):
        load_classifier(spark, str(tmp_path))


@pytest.mark.parametrize("family", MODEL_FAMILIES[:3])
def test_trees_respect_max_leaves(folds, family):
    def get_max_leaf_count(**limits):
        settings = TreeSettings(
            n_trees=2, max_depth=6, min_leaf_rows=1, row_share=0.5, **limits
        )
        fitted = folds.fit(ModelSpec(MODEL_FEATURES, settings, family))
        return max(map(len, fitted.arrays.leaf_values()))

    assert 2 < get_max_leaf_count(max_leaves=6) <= 6 < get_max_leaf_count()


def test_save_and_load_preserves_truncated_forest(spark, folds, tmp_path):
    full_settings = TreeSettings(n_trees=9, feature_share=0.3)
    variants = full_settings, replace(full_settings, n_trees=2, grown_trees=9)
    specs = (
        ModelSpec(MODEL_FEATURES, settings, "random_forest") for settings in variants
    )
    full, truncated = map(folds.fit, specs)
    truncated.save(spark, str(tmp_path))
    loaded = load_classifier(spark, str(tmp_path))
    assert loaded.arrays.leaf_values() == full.arrays.leaf_values()[:2]
    assert_same_rows(
        *(m.predict(folds.rows).select(*ORDER, "proba") for m in (loaded, truncated)),
        0,
        0
    )


def test_balancing_weights_both_classes_equally(spark):
    imbalanced_rows = [(1.0, float(n < 10)) for n in range(100)]
    df = create_small_dataframe(spark, imbalanced_rows, "x double, target_churn double")
    fitted = Trainer(df).fit(
        ModelSpec(["x"], TreeSettings(balanced=True), "decision_tree")
    )
    assert fitted.predict(df).first().proba == pytest.approx(0.5)


def test_out_of_fold_auc_exceeds_baseline(spark, data, training):
    result = to_pandas(queries.out_of_fold_probabilities(spark, data), *ORDER)
    assert result.fold.tolist() == training.fold.tolist()
    assert pairwise_auc(result.target_churn, result.oof_proba) > baseline_auc(training)


def test_out_of_fold_predictions_have_no_label_leakage(folds):
    spec = ModelSpec(MODEL_FEATURES, SMALL_TREE_SETTINGS)
    is_holdout = F.col("fold") == 2
    predicted = folds.out_of_fold(spec).where(is_holdout)
    expected = (
        Trainer(folds.rows.where(~is_holdout))
        .fit(spec)
        .predict(folds.rows.where(is_holdout))
    )
    assert_same_rows(
        predicted.select(*ORDER, "proba"), expected.select(*ORDER, "proba")
    )


def test_subsampled_fit_is_independent_of_parallelism(spark, folds, monkeypatch):
    spec = ModelSpec(MODEL_FEATURES, replace(SMALL_TREE_SETTINGS, row_share=0.6))
    results = []
    for cores in (1, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with temporary_conf(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            cv = StratifiedFolds(
                folds.rows.repartition(cores), MODEL_FEATURES, 5, partitions=4
            )
            assert cv.rows.rdd.getNumPartitions() == 4
            results.append(
                cv.fit(spec).predict(cv.rows).select(*ORDER, "proba").toArrow()
            )
    assert_same_rows(*results)


def test_cross_validation_schemes(spark, data, training):
    result = to_pandas(
        queries.cross_validation_metrics(spark, data), "scheme", "member"
    )
    group_cols = {
        "fold": "fold",
        "cohort": "cohort",
        "train_cohort": "cohort",
        "state": STATE,
    }
    for scheme, metrics in result.groupby("scheme"):
        pooled_sizes = [len(training)] * 2
        sizes = (
            training.groupby(group_cols[scheme]).size()
            if scheme in group_cols
            else pooled_sizes
        )
        auc_std = metrics.auc.std(ddof=0 if scheme in ("fold", "train_vs_oof") else 1)
        assert metrics.n.tolist() == list(sizes)
        np.testing.assert_allclose(metrics.penalised, metrics.auc.mean() - 2 * auc_std)
    pooled = result[result.scheme == "train_vs_oof"].set_index("member").auc
    assert result.scheme.nunique() == 5 and pooled["train"] > pooled[
        "oof"
    ] > baseline_auc(training)


def test_rolling_validation_always_tests_on_later_months(spark, large_data):
    rows = load_labelled_rows(large_data)
    cohorts = sorted(set(rows.cohort))
    result = to_pandas(
        queries.rolling_time_validation(spark, large_data), "split_index"
    )
    assert (
        result.train_start.tolist() == cohorts[:5]
        and result.test_end.tolist() == cohorts[-5:]
    )
    for split in result.itertuples():
        test_rows = rows[rows.cohort.between(split.test_start, split.test_end)]
        assert cohorts.index(split.test_start) == cohorts.index(split.train_end) + 1
        assert (
            split.n_train
            == rows.cohort.between(split.train_start, split.train_end).sum()
        )
        assert (split.n_test, test_rows.cohort.nunique()) == (len(test_rows), 3)
        assert split.auc > baseline_auc(test_rows)
    np.testing.assert_allclose(result.auc_std, result.auc.std(ddof=0))


def test_learning_curve_sizes_and_accuracy(spark, data, training):
    result = to_pandas(queries.learning_curve(spark, data), "pct", "fold")
    assert len(result) == 25
    for point in result.itertuples():
        y_test = training.target_churn[training.fold == point.fold]
        assert point.n_train == (len(training) - len(y_test)) * point.pct // 100
        assert point.n_test == len(y_test)
        assert (
            point.pct < 100
            or point.test_accuracy > max(y_test.mean(), 1 - y_test.mean()) - 0.05
        )


def fit_reference_logistic(rows):
    """Fit an L2-penalised logistic regression by Newton's method and return its probabilities.

    Features are encoded independently of the code under test.
    """
    is_train = (rows.split_name == "train").to_numpy()
    numeric = rows[list(NUMERIC_FEATURES)].astype(float)
    numeric = numeric.where(np.isfinite(numeric))
    train_std = numeric[is_train].std(ddof=0)
    standardised = (
        (numeric - numeric[is_train].mean()) / train_std.where(train_std > 0)
    ).fillna(0)
    states = rows.sel_seller_state.fillna("<null>")
    is_frequent = states.map(states[is_train].value_counts(normalize=True)) >= 0.05
    indicators = pd.get_dummies(states.where(is_frequent, "<other>"))
    inputs = np.column_stack(
        [np.ones(len(rows)), numeric.isna(), standardised, indicators]
    )
    x_train = inputs[is_train]
    y_train = rows.target_churn[is_train].to_numpy()
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag([0.0] + [1.0] * (inputs.shape[1] - 1))
    for _ in range(30):
        proba = 1 / (1 + np.exp(-x_train @ weights))
        hessian = x_train.T * (proba * (1 - proba)) @ x_train + penalty
        weights += np.linalg.solve(
            hessian, x_train.T @ (y_train - proba) - penalty @ weights
        )
    return 1 / (1 + np.exp(-inputs @ weights))


@pytest.mark.parametrize("dataset", ["odd_data", "data"])
def test_logistic_baseline_converges_to_penalised_optimum(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = fit_reference_logistic(
        load_labelled_rows(data_dir, "split_name IS NOT NULL")
    )
    result = to_pandas(queries.logistic_baseline(spark, data_dir), *ORDER)
    np.testing.assert_allclose(result.new_proba, expected, atol=1e-10)
