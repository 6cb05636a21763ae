"""Seeded search over model families, hyperparameters and the number of selected features.

Trials that differ only in tree count reuse the same fits, and one job evaluates all trials.
"""

import math
import random
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import cycle
from threading import Semaphore
from typing import NamedTuple

import numpy as np

from ebbtide.evaluation.many_scores import Scored, column_aucs
from ebbtide.modeling.classifier import ModelSpec, Trainer
from ebbtide.modeling.folds import StratifiedFolds
from ebbtide.modeling.series import FittedSeries, share_fits
from ebbtide.modeling.spaces import SearchSpace
from ebbtide.modeling.validation import COMPLETE_SCHEMES, Holdout
from ebbtide.operators.sampling import sample_rows
from ebbtide.session import map_concurrently
from ebbtide.settings import DEFAULTS, KEY

CONCURRENT_FITS = 12

# Each running tree fit holds its own copy of the data in memory. This many rows saturate a core, so
# further fits wait. At least two may run, so that one works while the other is between passes.
FITTED_ROWS_PER_CORE = 500_000
FEWEST_CONCURRENT_FITS = 2

FEWEST_FEATURES = 10
EXPLAINED_ROWS = 20_000

# This scheme's objective is the mean of the in-sample and out-of-fold AUC minus their absolute gap.
LITTLE_OVERFITTING = "train_vs_oof"


class Tested(NamedTuple):
    """Row count and AUC for one member (such as a fold or cohort) of a validation scheme."""

    n: int
    auc: float


class Trial(NamedTuple):
    """A model spec and its results, keyed by validation scheme and member."""

    recipe: ModelSpec
    results: Mapping[str, Mapping[str, Tested]]

    def objective(
        self, scheme: str = LITTLE_OVERFITTING, penalised: bool = True
    ) -> float | None:
        """Return the mean AUC, minus two standard deviations if penalised; None if undefined."""
        aucs = [result.auc for result in self.results.get(scheme, {}).values()]
        if not penalised:
            return statistics.fmean(aucs) if aucs else None
        ddof = scheme not in COMPLETE_SCHEMES
        if len(aucs) <= ddof:
            return None
        return statistics.fmean(aucs) - 2 * float(np.std(aucs, ddof=ddof))


def best_trial_index(objectives: Sequence[float | None]) -> int | None:
    """Return the index of the first trial with the highest objective, or None if none has one."""
    valid_indices = (
        index for index, objective in enumerate(objectives) if objective is not None
    )
    return max(valid_indices, key=objectives.__getitem__, default=None)


def rank_by_importance(importances: Mapping[str, float]) -> list[str]:
    """Sort features by descending importance, breaking ties by name."""
    return sorted(importances, key=lambda feature: (-importances[feature], feature))


def sample_model_specs(
    features: Sequence[str],
    spaces: Mapping[str, SearchSpace],
    n_trials: int = DEFAULTS.trials,
    seed: int = DEFAULTS.seed,
) -> list[ModelSpec]:
    """Sample one model spec per trial, round-robin across the families' search spaces."""
    if n_trials < max(len(spaces), 2) or not spaces:
        raise ValueError(
            f"a search needs at least two trials and one per family, got {n_trials}"
        )
    specs = [None] * n_trials
    for offset, (family, space) in enumerate(spaces.items()):
        family_slice, base_spec = slice(offset, None, len(spaces)), ModelSpec(
            features, family=family
        )
        sampled_settings = space.draw(len(specs[family_slice]), seed, family)
        specs[family_slice] = [
            replace(base_spec, settings=settings) for settings in sampled_settings
        ]
    return specs


def select_top_features(
    folds: StratifiedFolds, specs: Sequence[ModelSpec], seed: int = DEFAULTS.seed
) -> tuple[list[ModelSpec], list[dict[str, float]]]:
    """Return the specs restricted to their top features, and each spec's full importances.

    Each spec is fitted on all its features, which are ranked by mean absolute Shapley value over
    a sample of ``EXPLAINED_ROWS`` rows. The number of features to keep is sampled once per series,
    so that specs which select the same features can still share a fit.
    """
    sample_df = sample_rows(folds.rows, EXPLAINED_ROWS, KEY, seed=seed)
    num_partitions = folds.rows.sparkSession.sparkContext.defaultParallelism
    fitted = FittedSeries(
        folds.on_all, specs, CONCURRENT_FITS, _make_fit_semaphore(folds.on_all)
    )
    importances = fitted.importances(sample_df.repartition(num_partitions, *KEY))
    rng = random.Random(seed)
    counts_by_family = {}
    reduced_specs = list(specs)
    for shared_spec, spec_indices in share_fits(specs).items():
        if shared_spec.family not in counts_by_family:
            choices = range(
                min(FEWEST_FEATURES, len(shared_spec.features)),
                len(shared_spec.features) + 1,
            )
            counts_by_family[shared_spec.family] = cycle(
                rng.sample(choices, len(choices))
            )
        n_features = next(counts_by_family[shared_spec.family])
        for index in spec_indices:
            top_features = sorted(rank_by_importance(importances[index])[:n_features])
            reduced_specs[index] = replace(specs[index], features=top_features)
    return reduced_specs, importances


def evaluate_model_specs(
    holdouts: Sequence[Holdout], specs: Sequence[ModelSpec]
) -> list[Trial]:
    """Fit the specs for every holdout and compute all AUCs in one pass over the test data."""
    trials = [Trial(spec, {}) for spec in specs]
    if not holdouts:
        return trials
    workers = math.ceil(CONCURRENT_FITS / len(holdouts))
    semaphore = _make_fit_semaphore(holdouts[0].trainer)

    def fit_and_score(holdout: Holdout) -> Scored:
        fitted = FittedSeries(holdout.trainer, specs, workers, semaphore)
        return fitted.scored(holdout.tested, holdout.members)

    spark = holdouts[0].tested.sparkSession
    auc_rows = column_aucs(
        map_concurrently(spark, fit_and_score, holdouts, len(holdouts))
    ).collect()
    for scheme, member, index, n, auc in sorted(auc_rows):
        trials[index].results.setdefault(scheme, {})[member] = Tested(n, auc)
    return trials


def _make_fit_semaphore(trainer: Trainer) -> Semaphore:
    """Limit concurrent fits to the number that saturates the cores at this training set size."""
    cores = trainer.rows.sparkSession.sparkContext.defaultParallelism
    n_fits = math.ceil(cores * FITTED_ROWS_PER_CORE / max(sum(trainer.class_sizes), 1))
    return Semaphore(max(n_fits, FEWEST_CONCURRENT_FITS))
