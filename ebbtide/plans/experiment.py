"""Experiment job: fit a candidate model and persist its full evaluation report."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.evaluation import curves
from ebbtide.evaluation.ranking import class_counts, compute_metrics, metrics
from ebbtide.modeling.attribution import Explainer
from ebbtide.modeling.classifier import ModelSpec
from ebbtide.modeling.folds import StratifiedFolds
from ebbtide.modeling.search import EXPLAINED_ROWS
from ebbtide.modeling.validation import compute_learning_curve, predict_all_splits
from ebbtide.operators.reshape import union_with_label
from ebbtide.operators.sampling import sample_rows
from ebbtide.scoring.ratings import percentile_limits, with_bands
from ebbtide.scoring.score_map import ScoreMap
from ebbtide.settings import COHORT, KEY, STATE, TARGET, Settings
from ebbtide.sources.scratch import materialize
from ebbtide.sources.store import Layer, TableStore

SPLIT = "split_name"
SPLITS = ("train", "dev", "oot")
SCORE_BANDS = 9


def report_experiment(
    store: TableStore, labelled_df: DataFrame, spec: ModelSpec, settings: Settings
) -> DataFrame:
    """Evaluate a model spec in-sample ('train'), out of fold ('dev') and out of time ('oot').

    ``labelled_df`` is a materialized table of labelled feature rows. All report tables are replaced
    together. Returns the predictions table, with each prediction's score, band and point on the ROC
    and precision-recall curves. Scores and bands are fitted on the 'train' predictions.
    """
    train_df = labelled_df.filter(settings.periods.in_training())
    oot_df = labelled_df.filter(settings.periods.out_of_time())
    folds = StratifiedFolds(
        train_df, [*spec.features, STATE], settings.folds, settings.fit_partitions
    )
    predictions_df = predict_all_splits(folds, oot_df, [spec])
    scored_df = _with_scores_and_bands(
        predictions_df.select(SPLIT, *KEY, STATE, TARGET, "proba")
    )
    counts_df = materialize(class_counts(scored_df, [SPLIT]), "class-counts")
    points_df = curves.curve_points(counts_df, [SPLIT])
    rates_df = points_df.selectExpr(
        SPLIT, "threshold AS proba", "tpr", "fpr", "ppv AS precision_1"
    )

    def report_per_split(report_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_with_label(
            {
                name: report_fn(scored_df.filter(F.col(SPLIT) == name))
                for name in SPLITS
            },
            SPLIT,
        )

    def compute_attributions() -> DataFrame:
        explainer = Explainer(folds.fit_and_validate(spec)[0], folds.rows)
        splits_df = union_with_label({"train": train_df, "oot": oot_df}, SPLIT)
        sample_df = sample_rows(splits_df, EXPLAINED_ROWS, KEY, [SPLIT], settings.seed)
        return explainer.explain(sample_df.repartition(*KEY), [SPLIT, *KEY])

    overall_metrics = metrics("auc", "ks", "average_precision", "brier", "log_loss")
    monthly_metrics = ["n", "churn_rate", "auc", "ks"]
    holdout_df = scored_df.filter(F.col(SPLIT) != "train")
    band_aggs = F.count("*").alias("n"), F.avg(TARGET).alias("churn_rate")
    report_builders = {
        "learning_curve": lambda: compute_learning_curve(
            train_df, spec, settings.folds, partitions=folds.partitions
        ),
        "attributions": compute_attributions,
        "predictions": lambda: scored_df.join(rates_df, [SPLIT, "proba"]),
        "metrics": lambda: counts_df.groupBy(SPLIT).agg(*overall_metrics),
        "operating_points": lambda: curves.cut_at(
            holdout_df, [SPLIT], curves.APPROVAL_RATE
        ),
        "by_month": lambda: compute_metrics(
            scored_df, [SPLIT, COHORT], monthly_metrics
        ),
        "by_month_and_state": lambda: compute_metrics(
            scored_df, [SPLIT, COHORT, STATE], monthly_metrics
        ),
        "by_band": lambda: scored_df.groupBy(SPLIT, "band").agg(*band_aggs),
        "roc_pr_points": lambda: points_df,
        "ks_points": lambda: report_per_split(curves.ks_points),
        "gain_lift_points": lambda: report_per_split(curves.gain_and_lift),
    }
    return store.build_all(Layer.REPORTING, report_builders)["predictions"]


def _with_scores_and_bands(predictions_df: DataFrame) -> DataFrame:
    predictions_df = materialize(predictions_df, "predictions")
    is_train = F.col(SPLIT) == "train"
    scored_df = materialize(
        ScoreMap.fit(predictions_df.filter(is_train)).apply(predictions_df), "scores"
    )
    return with_bands(
        scored_df, percentile_limits(scored_df.filter(is_train), SCORE_BANDS)
    )
