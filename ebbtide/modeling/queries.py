"""Modeling experiments on the features and labels stored with past scoring runs.

Functions that take a ``root`` write their artifacts to that store, or to a new one by default.
``fit_partitions`` fixes the number of tasks per fit, which also fixes the samples that trees draw.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ebbtide.evaluation.ranking import compute_metrics
from ebbtide.modeling import search, validation
from ebbtide.modeling.classifier import ModelSpec, Trainer
from ebbtide.modeling.encoding import impute_and_flag_missing, find_retained_levels
from ebbtide.modeling.folds import FOLD, StratifiedFolds, repartition_deterministically
from ebbtide.modeling.logistic import LOGISTIC_REGRESSION
from ebbtide.modeling.permutation import compute_permutation_importance
from ebbtide.modeling.trees import (
    BOOSTED_TREES,
    DECISION_TREE,
    RANDOM_FOREST,
    TreeSettings,
)
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.session import map_concurrently, run_concurrently
from ebbtide.settings import (
    COHORT,
    DEFAULTS,
    KEY,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    PERIODS,
    STATE,
    TARGET,
)
from ebbtide.sources.history import get_first_scores, get_labelled_scores
from ebbtide.sources.scratch import materialize, with_temp_table_cleanup
from ebbtide.sources.store import Layer, TableStore
from ebbtide.sources.tables import load_tables

logger = logging.getLogger(__name__)

# Hyperparameters reported by boosted-tree searches, with their Spark SQL types.
REPORTED_SETTINGS = {
    "n_trees": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "row_share": "double",
    "feature_share": "double",
    "min_leaf_rows": "int",
    "balanced": "boolean",
}
_SETTINGS_SCHEMA = ", ".join(map(" ".join, REPORTED_SETTINGS.items()))

FAMILY_SETTINGS = {
    BOOSTED_TREES: TreeSettings(),
    RANDOM_FOREST: TreeSettings(n_trees=40, max_depth=6, feature_share=0.3),
    DECISION_TREE: TreeSettings(max_depth=5),
    LOGISTIC_REGRESSION: TreeSettings(),
}


def default_model_spec(family: str) -> ModelSpec:
    """Return a spec for ``family`` with untuned hyperparameters and the production features."""
    return ModelSpec(MODEL_FEATURES, FAMILY_SETTINGS.get(family), family)


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, label and feature columns, excluding the previous model's predictions."""
    return get_labelled_scores(load_tables(spark, data_dir)).select(
        *KEY, TARGET, *MODEL_FEATURES
    )


def _read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_rows(spark, data_dir).filter(PERIODS.in_training())


def _build_folds(
    spark: SparkSession, data_dir: str, partitions: int | None
) -> StratifiedFolds:
    return StratifiedFolds(
        _read_training_rows(spark, data_dir), MODEL_FEATURES, DEFAULTS.folds, partitions
    )


def _get_reported_settings(spec: ModelSpec) -> list:
    return [getattr(spec.settings, name) for name in REPORTED_SETTINGS]


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag missing values in all scored rows, grouping rare states as in training."""
    df = get_first_scores(load_tables(spark, data_dir)).select(*KEY, *MODEL_FEATURES)
    states = find_retained_levels(df.filter(PERIODS.in_training()), STATE)
    return impute_and_flag_missing(df, NUMERIC_FEATURES, {STATE: states})


def out_of_fold_probabilities(
    spark: SparkSession, data_dir: str, fit_partitions: int | None = None
) -> DataFrame:
    """Return each training row's out-of-fold churn probability from boosted trees."""
    oof_df = _build_folds(spark, data_dir, fit_partitions).out_of_fold(
        ModelSpec(MODEL_FEATURES)
    )
    return oof_df.select(*KEY, TARGET, FOLD, F.col("proba").alias("oof_proba"))


def cross_validation_metrics(
    spark: SparkSession, data_dir: str, fit_partitions: int | None = None
) -> DataFrame:
    """Compute cross-validated AUC across folds, months and states, penalised for instability."""
    folds = _build_folds(spark, data_dir, fit_partitions)
    return validation.cross_validate(folds, ModelSpec(MODEL_FEATURES))


def rolling_time_validation(
    spark: SparkSession, data_dir: str, fit_partitions: int | None = None
) -> DataFrame:
    """Compute AUC on five rolling windows, training on earlier months and testing on later ones."""
    df = _read_labelled_rows(spark, data_dir)
    return validation.validate_over_time(
        df, ModelSpec(MODEL_FEATURES), partitions=fit_partitions
    )


@with_temp_table_cleanup
def learning_curve(
    spark: SparkSession, data_dir: str, fit_partitions: int | None = None
) -> DataFrame:
    """Compute performance by training set size and log the mean fit and scoring time per size."""
    train_df = _read_training_rows(spark, data_dir)
    spec = ModelSpec(MODEL_FEATURES)
    curve_df = validation.compute_learning_curve(
        train_df, spec, DEFAULTS.folds, partitions=fit_partitions
    )
    time_cols = ["fit_seconds", "score_seconds"]
    for row in sorted(
        curve_df.dropna(subset=time_cols).groupBy("pct").avg(*time_cols).collect()
    ):
        logger.info("%d%% of the rows: fitting takes %.2f s and scoring %.2f s", *row)
    return curve_df.drop(*time_cols)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn probabilities using regularised logistic regression with missing-value flags.

    Probabilities are null unless the training period contains both classes.
    """
    df = materialize(
        PERIODS.with_split_name(_read_labelled_rows(spark, data_dir)), "splits"
    )
    trainer = Trainer(df.filter("split_name = 'train'"))
    if all(trainer.class_sizes):
        df = trainer.fit(ModelSpec(MODEL_FEATURES, family=LOGISTIC_REGRESSION)).predict(
            df
        )
    else:
        df = df.withColumn("proba", F.lit(None).cast("double"))
    return df.select(*KEY, "split_name", TARGET, F.col("proba").alias("new_proba"))


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    families: Sequence[str] = tuple(FAMILY_SETTINGS),
    repetitions: int = 5,
    seed: int = DEFAULTS.seed,
    fit_partitions: int | None = None,
) -> DataFrame:
    """Compute permutation importance (AUC drop) per model family on the out-of-time holdout.

    The result is empty unless the training and holdout periods each contain both classes.
    """
    df = materialize(_read_labelled_rows(spark, data_dir), "labelled")
    train_df = df.filter(PERIODS.in_training())
    holdout_df = df.filter(F.col(COHORT) > PERIODS.split)
    if not all([*Trainer(train_df).class_sizes, *Trainer(holdout_df).class_sizes]):
        schema = """family string, feature string, repetition int, n bigint, base_auc double,
            permuted_auc double, importance double, importance_rank int"""
        return create_small_dataframe(spark, [], schema)
    trainer = Trainer(repartition_deterministically(train_df, fit_partitions))
    models = map_concurrently(spark, trainer.fit, map(default_model_spec, families))
    importance_df = compute_permutation_importance(
        dict(zip(families, models, strict=True)), holdout_df, repetitions, seed
    )
    return importance_df.withColumnRenamed("model", "family")
