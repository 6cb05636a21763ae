"""Model validation across folds, groups, time, training set sizes and model families."""

import time
from collections.abc import Collection, Mapping, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.evaluation.ranking import compute_metrics
from ebbtide.modeling.classifier import ModelSpec, Trainer
from ebbtide.modeling.folds import (
    FOLD,
    StratifiedFolds,
    assign_folds,
    repartition_deterministically,
)
from ebbtide.operators.ordered import running_totals
from ebbtide.operators.reshape import (
    create_small_dataframe,
    union_with_label,
    union_all,
)
from ebbtide.session import map_concurrently
from ebbtide.settings import COHORT, KEY, SELLER, STATE, TARGET

# Per validation scheme, the SQL that groups (out-of-fold, in-sample) predictions into members.
SCHEMES = {
    "fold": (FOLD, None),
    "cohort": (COHORT, None),
    "state": (STATE, None),
    "train_cohort": (None, COHORT),
    "train_vs_oof": ("'oof'", "'train'"),
    "pooled": ("'all'", None),
}
STABILITY_SCHEMES = ("fold", "cohort", "state", "train_cohort", "train_vs_oof")

# Scheme names for validation by a group column and for the rolling backtest.
BY_GROUP, ROLLING = "state", "rolling"

# These schemes' members are exhaustive, so they use the population standard deviation.
COMPLETE_SCHEMES = ("fold", "train_vs_oof", "pooled", ROLLING)

_ROLLING_BOUNDS_SCHEMA = (
    "split_index int, train_start int, train_end int, test_start int, test_end int"
)
_LEARNING_CURVE_SCHEMA = """pct int, fold int, n_train bigint, n_test bigint, train_accuracy double,
    test_accuracy double, fit_seconds double, score_seconds double"""


class Holdout(NamedTuple):
    """A train/test split, with a SQL expression per scheme that assigns test rows to members."""

    trainer: Trainer
    tested: DataFrame
    members: Mapping[str, str]


def build_holdouts(
    folds: StratifiedFolds,
    schemes: Collection[str],
    group_col: str | None = None,
    history_df: DataFrame | None = None,
) -> list[Holdout]:
    """Build the holdouts needed to evaluate a model spec under all of ``schemes``.

    The group scheme requires ``group_col`` in the folds' data. The rolling scheme requires
    labelled rows in ``history_df``, and yields no holdouts if they span too few cohorts.
    """
    if not schemes or set(schemes) - {*SCHEMES, ROLLING}:
        raise ValueError(
            f"choose validation schemes from {[*SCHEMES, ROLLING]}, got {schemes}"
        )
    if BY_GROUP in schemes and group_col is None:
        raise ValueError(f"the scheme {BY_GROUP!r} needs a group column")
    if ROLLING in schemes and history_df is None:
        raise ValueError(f"the scheme {ROLLING!r} needs the rows of all cohorts")
    exprs = {**SCHEMES, BY_GROUP: (group_col, None), ROLLING: (None, None)}
    oof_exprs, train_exprs = (
        {s: exprs[s][i] for s in schemes if exprs[s][i]} for i in (0, 1)
    )
    holdouts = [Holdout(folds.on_all, folds.rows, train_exprs)]
    for fold, trainer in enumerate(folds.on_others):
        holdouts.append(
            Holdout(trainer, folds.rows.filter(F.col(FOLD) == fold), oof_exprs)
        )
    if ROLLING in schemes:
        cohorts = [
            row[COHORT] for row in history_df.select(COHORT).distinct().collect()
        ]
        holdouts += _build_rolling_holdouts(
            history_df, rolling_windows(cohorts), folds.partitions
        )
    return [holdout for holdout in holdouts if holdout.members]


def explode_scheme_members(member_exprs: Mapping[str, str]) -> Column:
    """Explode each row into one row per ``scheme``, tagged with its ``member`` in that scheme."""
    pairs = ", ".join(
        f"'{scheme}', string({sql})" for scheme, sql in member_exprs.items()
    )
    return F.expr(f"explode(map({pairs})) AS (scheme, member)")


def cross_validate(
    folds: StratifiedFolds,
    spec: ModelSpec,
    schemes: Collection[str] = STABILITY_SCHEMES,
) -> DataFrame:
    """Compute AUC per member of the given ``SCHEMES``, with each scheme's mean and standard deviation.

    ``penalised`` is the mean minus two standard deviations, which favours stable models.
    """
    classifier, oof_df = folds.fit_and_validate(spec)
    member_dfs = []
    for i, predictions_df in enumerate((oof_df, classifier.predict(folds.rows))):
        if member_exprs := {name: sql for name in schemes if (sql := SCHEMES[name][i])}:
            member_dfs.append(
                predictions_df.select(
                    explode_scheme_members(member_exprs), "proba", TARGET
                )
            )
    scheme_window = Window.partitionBy("scheme")
    auc_std = F.when(
        F.col("scheme").isin(*COMPLETE_SCHEMES), F.stddev_pop("auc").over(scheme_window)
    ).otherwise(F.stddev_samp("auc").over(scheme_window))
    return (
        compute_metrics(
            union_all(member_dfs).dropna(subset="member"),
            ["scheme", "member"],
            ["n", "auc"],
        )
        .withColumns({"auc_mean": F.avg("auc").over(scheme_window), "auc_std": auc_std})
        .withColumn("penalised", F.expr("auc_mean - 2 * auc_std"))
    )


def rolling_windows(
    cohorts: Collection[int], n_splits: int = 5, n_test_cohorts: int = 3
) -> list[tuple[list[int], list[int]]]:
    """Return (train, test) windows that slide by one cohort, with the longest training window."""
    cohorts, train_size = sorted(cohorts), len(cohorts) - n_test_cohorts - n_splits + 1
    starts = range(n_splits if train_size > 0 else 0)
    return [
        (cohorts[i : i + train_size], cohorts[i + train_size :][:n_test_cohorts])
        for i in starts
    ]


def _build_rolling_holdouts(
    df: DataFrame,
    windows: Sequence[tuple[list[int], list[int]]],
    partitions: int | None,
) -> list[Holdout]:
    def filter_cohorts(cohorts: list[int]) -> DataFrame:
        return partitioned_df.filter(F.col(COHORT).isin(cohorts))

    partitioned_df = repartition_deterministically(df, partitions) if windows else df
    return [
        Holdout(
            Trainer(filter_cohorts(train)), filter_cohorts(test), {ROLLING: str(split)}
        )
        for split, (train, test) in enumerate(windows)
    ]


def validate_over_time(
    df: DataFrame,
    spec: ModelSpec,
    n_splits: int = 5,
    n_test_cohorts: int = 3,
    partitions: int | None = None,
) -> DataFrame:
    """Backtest on training windows that slide by one cohort, testing each on the next cohorts.

    The training window is as long as the available cohorts allow; with too few the result is empty.
    """
    spark = df.sparkSession
    cohort_sizes = dict(df.groupBy(COHORT).count().collect())
    windows = rolling_windows(cohort_sizes, n_splits, n_test_cohorts)
    schema = f"{_ROLLING_BOUNDS_SCHEMA}, n_train bigint, n_test bigint, auc double"
    results = []

    def fit_and_predict(holdout: Holdout) -> DataFrame:
        return holdout.trainer.fit(spec).predict(holdout.tested)

    if holdouts := _build_rolling_holdouts(
        df.select(*KEY, TARGET, *spec.features), windows, partitions
    ):
        predictions = dict(
            enumerate(map_concurrently(spark, fit_and_predict, holdouts))
        )
        metrics_df = compute_metrics(
            union_with_label(predictions, "split"), ["split"], ["n", "auc"]
        )
        for split, n_test, auc in sorted(metrics_df.collect()):
            train, test = windows[split]
            n_train = sum(cohort_sizes[cohort] for cohort in train)
            results.append(
                (split, train[0], train[-1], test[0], test[-1], n_train, n_test, auc)
            )
    global_window = Window.partitionBy()
    return create_small_dataframe(spark, results, schema).withColumns(
        {
            "auc_mean": F.avg("auc").over(global_window),
            "auc_std": F.stddev_pop("auc").over(global_window),
        }
    )


def compute_learning_curve(
    df: DataFrame,
    spec: ModelSpec,
    n_folds: int,
    percents: Sequence[int] = (10, 33, 55, 78, 100),
    partitions: int | None = None,
) -> DataFrame:
    """Compute train and test accuracy per fold, fitting on the earliest ``percents`` of the other folds.

    Accuracies and timings are null where the training subset is missing a class.
    """
    train_flags = {
        f"beside_{fold}": (F.col(FOLD) != fold).cast("int") for fold in range(n_folds)
    }
    folds_df = assign_folds(df, n_folds).withColumns(train_flags)
    ranks_df = running_totals(folds_df, [], [COHORT, SELLER], list(train_flags))
    ranked_df = repartition_deterministically(
        df.select(*KEY, TARGET, *spec.features).join(ranks_df, KEY), partitions
    )
    filter_template = (
        "beside_{1} = 1 AND 100 * cum_beside_{1} <= {0} * total_beside_{1}"
    )
    train_filters = {
        point: filter_template.format(*point)
        for point in product(percents, range(n_folds))
    }
    sizes = ranked_df.selectExpr(
        *(
            f"array(count_if({predicate}), count_if({predicate} AND {TARGET} = 1), count_if({FOLD} = {fold}))"
            for (_, fold), predicate in train_filters.items()
        )
    ).first()

    def fit_and_evaluate(task: tuple[tuple[int, int], list[int]]) -> tuple:
        (percent, fold), (n_train, n_churn, n_test) = task
        if not 0 < n_churn < n_train:
            return percent, fold, n_train, n_test, None, None, None, None
        fit_start = time.perf_counter()
        classifier = Trainer(ranked_df.filter(train_filters[percent, fold])).fit(spec)
        fit_end = time.perf_counter()
        accuracy_template = (
            f"avg(int((proba > 0.5) = ({TARGET} = 1))) FILTER (WHERE {{}})"
        )
        split_filters = (train_filters[percent, fold], f"{FOLD} = {fold}")
        accuracies = (
            classifier.predict(ranked_df)
            .selectExpr(*map(accuracy_template.format, split_filters))
            .first()
        )
        durations = (fit_end - fit_start, time.perf_counter() - fit_end)
        return percent, fold, n_train, n_test, *accuracies, *durations

    results = map_concurrently(
        df.sparkSession, fit_and_evaluate, zip(train_filters, sizes, strict=True)
    )
    return create_small_dataframe(df.sparkSession, results, _LEARNING_CURVE_SCHEMA)


def predict_all_splits(
    folds: StratifiedFolds, oot_df: DataFrame, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Return in-sample ('train'), out-of-fold ('dev') and out-of-time ('oot') predictions per ``family``."""

    def fit_and_predict(spec: ModelSpec) -> DataFrame:
        classifier, oof_df = folds.fit_and_validate(spec)
        splits = {
            "train": classifier.predict(folds.rows),
            "dev": oof_df,
            "oot": classifier.predict(oot_df),
        }
        return union_with_label(
            {spec.family: union_with_label(splits, "split_name")}, "family"
        )

    return union_all(map_concurrently(folds.rows.sparkSession, fit_and_predict, specs))
