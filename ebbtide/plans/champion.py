"""Model selection job: jointly select a model family, its hyperparameters and its features."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from ebbtide.evaluation.ranking import compute_metrics
from ebbtide.modeling import search
from ebbtide.modeling.classifier import Classifier, load_classifier
from ebbtide.modeling.folds import StratifiedFolds
from ebbtide.modeling.spaces import SEARCHED_SETTINGS, SearchSpace
from ebbtide.modeling.validation import build_holdouts
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.settings import STATE, Settings
from ebbtide.sources.files import generate_version_id
from ebbtide.sources.store import Layer, TableStore

CHAMPION = "champion"

_SETTING_TYPES = {
    "ridge": "double",
    "max_depth": "int",
    "min_leaf_rows": "int",
    "max_leaves": "int",
    "min_gain": "double",
    "n_trees": "int",
    "learning_rate": "double",
    "row_share": "double",
    "feature_share": "double",
}
_TRIALS_SCHEMA = f"""trial int, family string, {", ".join(map(" ".join, _SETTING_TYPES.items()))},
    balanced boolean, features array<string>, member string, n bigint, auc double,
    objective double, is_best boolean, auc_oot double"""


def select_champion(
    store: TableStore,
    labelled_df: DataFrame,
    features: Sequence[str],
    search_spaces: Mapping[str, SearchSpace],
    scheme: str,
    settings: Settings,
    group_col: str | None = STATE,
) -> DataFrame:
    """Try each family in ``search_spaces`` and save the most stable model under ``scheme``.

    ``labelled_df`` is a materialized table of labelled feature rows. Selection uses only the
    training cohorts, except that the rolling validation scheme backtests on all cohorts. The best
    model is fitted on all training rows and saved; ``auc_oot`` is its out-of-time AUC after it is
    reloaded with ``load_champion``.

    Returns the stored trials table, with one row per trial and holdout of the scheme, or one per
    trial if there are no holdouts. Hyperparameters that a trial's family ignores are null. If no
    trial has an objective value, no champion is selected.
    """
    train_df = labelled_df.filter(settings.periods.in_training())
    columns = [*features, *filter(None, [group_col])]
    folds = StratifiedFolds(train_df, columns, settings.folds, settings.fit_partitions)
    holdouts = build_holdouts(folds, [scheme], group_col, labelled_df)
    sampled_specs = search.sample_model_specs(
        features, search_spaces, settings.trials, settings.seed
    )
    specs, _ = search.select_top_features(folds, sampled_specs, settings.seed)
    trials = search.evaluate_model_specs(holdouts, specs)
    best_index = search.best_trial_index([trial.objective(scheme) for trial in trials])
    auc_oot = None
    if best_index is not None:
        version = generate_version_id()
        best_model = folds.fit(specs[best_index])
        best_model.save(store.spark, store.path(Layer.MODELS, f"{CHAMPION}/{version}"))
        store.write_json(
            Layer.MODELS, CHAMPION, {"version": version, **asdict(specs[best_index])}
        )
        oot_predictions_df = load_champion(store).predict(
            labelled_df.filter(settings.periods.out_of_time())
        )
        auc_oot = compute_metrics(oot_predictions_df, [], ["auc"]).first().auc
    report_rows = []
    for index, trial in enumerate(trials):
        family, params = trial.recipe.family, asdict(trial.recipe.settings)
        param_values = [
            params[name] if name in SEARCHED_SETTINGS[family] else None
            for name in _SETTING_TYPES
        ]
        trial_fields = (
            index,
            family,
            *param_values,
            params["balanced"],
            trial.recipe.features,
        )
        outcome = (
            trial.objective(scheme),
            index == best_index,
            auc_oot if index == best_index else None,
        )
        holdout_results = trial.results.get(scheme, {None: (0, None)})
        report_rows += [
            (*trial_fields, holdout, *result, *outcome)
            for holdout, result in holdout_results.items()
        ]
    return store.write(
        Layer.REPORTING,
        "trials",
        create_small_dataframe(store.spark, report_rows, _TRIALS_SCHEMA),
    )


def load_champion(store: TableStore) -> Classifier:
    """Load the most recently selected champion model from the store."""
    version = store.read_json(Layer.MODELS, CHAMPION)["version"]
    return load_classifier(
        store.spark, store.path(Layer.MODELS, f"{CHAMPION}/{version}")
    )
