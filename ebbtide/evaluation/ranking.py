"""Exact AUC, KS and related metrics for groups of any size.

Every metric is a sum or maximum over the same table: the positive and negative counts at each
distinct probability, with their running totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import complex_literal
from ebbtide.operators.ordered import bounded_running_totals, running_totals
from ebbtide.settings import TARGET

CLASS_COUNT_COLUMNS = ["positives", "negatives"]

# Log loss clips probabilities to [EPSILON, 1 - EPSILON].
EPSILON = 2.0**-52

# Counts of samples scored at or above the value of the current class counts row.
TRUE_POSITIVES = "(total_positives - cum_positives + positives)"
FALSE_POSITIVES = "(total_negatives - cum_negatives + negatives)"

_ROW_COUNT = "sum(positives + negatives)"
_AUC = """try_divide(
    sum(positives * (cum_negatives - negatives / 2)), double(sum(positives)) * sum(negatives))"""
_CLIPPED_PROBA = f"least({1 - EPSILON!r}D, greatest({EPSILON!r}D, value))"

METRICS = {
    "n": _ROW_COUNT,
    "n_churn": "sum(positives)",
    "churn_rate": f"sum(positives) / {_ROW_COUNT}",
    "auc": f"coalesce({_AUC}, 0D)",
    "auc_fallback": f"""coalesce(
        {_AUC}, 1 - sum(positives * (1 - value) + negatives * value) / {_ROW_COUNT} / 2)""",
    "ks": """coalesce(max(abs(
        try_divide(cum_positives, total_positives) - try_divide(cum_negatives, total_negatives)
    )), 0D)""",
    "average_precision": f"""try_divide(
        sum(positives * ({TRUE_POSITIVES} / ({TRUE_POSITIVES} + {FALSE_POSITIVES}))),
        sum(positives))""",
    "brier": f"sum(positives * pow(1 - value, 2) + negatives * pow(value, 2)) / {_ROW_COUNT}",
    "log_loss": f"-sum(positives * ln({_CLIPPED_PROBA}) + negatives * ln(1 - {_CLIPPED_PROBA})) / {_ROW_COUNT}",
}

# Rates derived from the confusion matrix columns tp, fp, tn and fn; class 1 is churn.
CONFUSION_RATES = {
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "precision_1": "try_divide(tp, tp + fp)",
    "precision_0": "try_divide(tn, tn + fn)",
    "recall_1": "try_divide(tp, tp + fn)",
    "recall_0": "try_divide(tn, tn + fp)",
    "fpr": "try_divide(fp, tn + fp)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "churn_rate_flagged": "try_divide(tp, tp + fp)",
    "churn_rate_passed": "try_divide(fn, tn + fn)",
}


def count_classes(
    df: DataFrame, group_cols: Sequence[str], value_col: str, label_col: str = TARGET
) -> DataFrame:
    """Count positives and negatives per group and distinct value of ``value_col``."""
    return df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count_if(F.col(label_col) == 1).alias("positives"),
        F.count_if(F.col(label_col) == 0).alias("negatives"),
    )


def class_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "proba",
    label_col: str = TARGET,
) -> DataFrame:
    """Return ``count_classes`` output with the cumulative and total counts the metrics need."""
    return running_totals(
        count_classes(df, group_cols, value_col, label_col),
        group_cols,
        ["value"],
        CLASS_COUNT_COLUMNS,
    )


def metrics(*names: str) -> list[Column]:
    """Return the named ``METRICS`` as aggregate expressions over ``class_counts`` output.

    AUC gives ties half weight and KS is two-sided. Both are 0 when only one class is present, in
    which case ``auc_fallback`` is 1 minus half the mean absolute error.
    """
    return [F.expr(METRICS[name]).alias(name) for name in names]


def confusion_rate_columns(*names: str) -> list[Column]:
    """Return the named ``CONFUSION_RATES`` as columns; a rate is null if its denominator is zero."""
    return [F.expr(CONFUSION_RATES[name]).alias(name) for name in names]


def compute_metrics(
    df: DataFrame, group_cols: Sequence[str], metric_names: Sequence[str]
) -> DataFrame:
    """Compute the named metrics for ``proba`` against the churn label, per group."""
    return (
        class_counts(df, group_cols).groupBy(*group_cols).agg(*metrics(*metric_names))
    )


def estimate_auc_ks(
    df: DataFrame, group_cols: Sequence[str], num_quantiles: int = 1000
) -> DataFrame:
    """Compute n, n_churn and approximate AUC and KS in one pass, without sorting the input.

    Each class is summarised by a mergeable quantile sketch and represented by ``num_quantiles``
    evenly spaced quantiles; a tied value spans several. The error is within about ``1.2 / num_quantiles``.
    """
    quantile_levels = complex_literal(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    quantiles = F.percentile_approx(
        "proba", quantile_levels, accuracy=10 * num_quantiles
    )
    quantile_counts_df = (
        df.groupBy(*group_cols, (F.col(TARGET) == 1).alias("churned"))
        .agg(F.count("*").alias("size"), quantiles.alias("at"))
        .select(*group_cols, "churned", "size", F.explode("at").alias("value"))
        .groupBy(*group_cols, "value")
        .agg(
            F.expr("count_if(churned) AS positives"),
            F.expr("count_if(NOT churned) AS negatives"),
            F.expr("max(IF(churned, size, 0)) AS churners"),
            F.expr("max(IF(churned, 0, size)) AS others"),
        )
    )
    return (
        bounded_running_totals(
            quantile_counts_df, group_cols, ["value"], CLASS_COUNT_COLUMNS
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("max(churners) + max(others) AS n"),
            F.max("churners").alias("n_churn"),
            *metrics("auc", "ks"),
        )
    )
