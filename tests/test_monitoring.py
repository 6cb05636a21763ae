"""Tests for approximate metrics, samples and auxiliary reports in evaluation and monitoring."""

import numpy as np
import pytest

from ebbtide.evaluation import queries as evaluation
from ebbtide.evaluation.sql import EXACT_AUC_KS
from ebbtide.monitoring import queries as monitoring
from ebbtide.monitoring import sql
from ebbtide.sources.sql import SCORES_CTE
from ebbtide.sources.store import Layer
from tests.support import assert_same_rows, run_sql, to_pandas


def load_first_scores(data_dir):
    return to_pandas(
        run_sql(f"WITH {SCORES_CTE} SELECT * FROM scores", data_dir),
        "seller_id",
        "cohort",
    )


@pytest.mark.parametrize("dataset", ["odd_data", "tiny_data", "large_data"])
def test_approx_auc_and_ks_are_within_tolerance_with_ties(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = run_sql(EXACT_AUC_KS, data_dir)
    assert_same_rows(evaluation.approx_auc_ks(spark, data_dir), exact, absolute=0.002)
