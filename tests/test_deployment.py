"""Tests for training, saving and applying models from past runs, and for candidate model reports."""

import numpy as np
import pandas as pd
import pytest
from ebbtide.modeling.trees import TreeSettings
from ebbtide.plans import queries
from ebbtide.settings import KEY
from ebbtide.sources.store import Layer
from tests.support import load_labelled_rows, pairwise_auc, to_pandas

SMALL_PARAM_RANGES = {"n_trees": (2, 4), "max_depth": (2, 3)}


def expected_uniform_scores(reference, probas):
    """Compute exact uniform scores for ``probas`` using a quantile map fitted on ``reference``."""
    reference, quantiles = np.sort(reference), np.linspace(0, 1, len(reference))
    matched_ranks = probas.map(pd.Series(quantiles).groupby(reference).mean())
    ranks = np.where(
        matched_ranks.notna(), matched_ranks, np.interp(probas, reference, quantiles)
    )
    return 1000 * (
        1 - np.select([probas <= reference[0], probas >= reference[-1]], [0, 1], ranks)
    )


def assert_scored_and_rated(pdf, thresholds):
    """Check a group's scores against its out-of-fold probabilities.

    Ratings, band edges and rescaled scores are checked against ``thresholds``.
    """
    expected = expected_uniform_scores(pdf.oof_proba.dropna(), pdf.new_proba)
    np.testing.assert_allclose(pdf.new_score, expected, atol=1.5)
    edges = np.array([0, *thresholds, 1000])
    bands = np.searchsorted(thresholds, pdf.new_score)
    assert set(pdf.n_ratings) == {len(thresholds) + 1}
    assert pdf.new_rating.tolist() == [
        chr(ord("A") + len(thresholds) - band) for band in bands
    ]
    assert (pdf.lo == edges[bands]).all() and (pdf.hi == edges[bands + 1]).all()
    band_fraction = (pdf.new_score - pdf.lo) / (pdf.hi - pdf.lo)
    np.testing.assert_allclose(
        pdf.rescaled_score, (bands + band_fraction) * 1000 / pdf.n_ratings
    )


def join_training_labels(scored_df, data_dir):
    labels = load_labelled_rows(data_dir, "split_name = 'train'")[
        [*KEY, "target_churn"]
    ]
    pdf = to_pandas(scored_df, *KEY).merge(labels, how="left")
    assert pdf.oof_proba.notna().tolist() == pdf.target_churn.notna().tolist()
    return pdf


def test_stored_experiment_reports_match_predictions(spark, tiny_data, store):
    features = ["ord_recency_m9", "itm_sum_price_products_m6"]
    settings = TreeSettings(n_trees=2)
    result = queries.report_model_experiment(
        spark, tiny_data, settings, features, "small", store.root
    )
    pdf = to_pandas(result, "split_name", *KEY)
    train_pdf = pdf[pdf.split_name == "train"]
    np.testing.assert_allclose(
        pdf.new_score, expected_uniform_scores(train_pdf.new_proba, pdf.new_proba)
    )
    cuts = np.unique(np.quantile(train_pdf.new_score, np.linspace(0, 1, 10)))[1:-1]
    assert pdf.band.tolist() == list(1 + np.searchsorted(cuts, pdf.new_score))

    read_table = store.within("experiments/small").tables(Layer.REPORTING)
    for split, split_pdf in pdf.groupby("split_name"):

        def read_report(name, split=split):
            return to_pandas(
                read_table(name).where(f"split_name = '{split}'"), "split_name"
            )

        flagged = (
            split_pdf.new_proba.to_numpy() >= split_pdf.new_proba.to_numpy()[:, None]
        )
        tp = flagged @ split_pdf.target_churn
        fp = flagged @ (1 - split_pdf.target_churn)
        np.testing.assert_allclose(split_pdf.tpr, tp / tp.max())
        np.testing.assert_allclose(split_pdf.fpr, fp / fp.max())
        np.testing.assert_allclose(split_pdf.precision_1, tp / (tp + fp))
        (metrics,) = read_report("metrics").itertuples()
        assert metrics.auc == pytest.approx(
            pairwise_auc(split_pdf.target_churn, split_pdf.new_proba)
        )
        assert metrics.ks == pytest.approx(read_report("ks_points").gap.abs().max())
        for name in ("by_month", "by_month_and_state", "by_band"):
            assert read_report(name).n.sum() == len(split_pdf)
        assert len(read_report("roc_pr_points")) == split_pdf.new_proba.nunique()
        assert len(read_report("gain_lift_points")) == 2 * len(split_pdf)
        assert len(read_report("operating_points")) == (split != "train")
        assert len(read_report("attributions")) == len(features) * len(split_pdf) * (
            split != "dev"
        )
    assert set(pdf.split_name) == {"train", "dev", "oot"}
    assert read_table("learning_curve").count() == 25
