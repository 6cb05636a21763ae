"""Tests for hyperparameter search: sampling, consistency of shared fits and saved outputs."""

import inspect
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from ebbtide.modeling import queries, search
from ebbtide.modeling.classifier import ModelSpec
from ebbtide.modeling.validation import build_holdouts, validate_over_time
from ebbtide.settings import MODEL_FEATURES
from ebbtide.sources.store import Layer
from tests.support import to_pandas


def test_unpenalised_objective_and_invalid_holdout_schemes(folds):
    trial = search.Trial(
        ModelSpec(MODEL_FEATURES), {"state": {"QA": search.Tested(10, 0.7)}}
    )
    assert (trial.objective("state"), trial.objective("state", penalised=False)) == (
        None,
        0.7,
    )
    assert (
        search.best_trial_index([None, 0.5, 0.5]),
        search.best_trial_index([None]),
    ) == (1, None)
    for schemes, expected_error in {
        ("state",): "group column",
        ("weekly",): "choose",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            build_holdouts(folds, schemes)
