"""Impact of late-arriving data on reports that use only the first label of each seller-month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.evaluation.ranking import compute_metrics
from ebbtide.operators.reshape import union_with_label
from ebbtide.settings import COHORT, KEY, RUN_DATE, TARGET
from ebbtide.sources.scratch import materialize

_LABEL_VERSIONS = ("first", "latest")


def label_versions(label_runs_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``latest`` label and the run count for each seller and cohort."""
    return label_runs_df.groupBy(*KEY).agg(
        F.min_by(TARGET, RUN_DATE).alias("first"),
        F.max_by(TARGET, RUN_DATE).alias("latest"),
        F.count("*").alias("n_runs"),
    )


def measure_revision_impact(
    scores_df: DataFrame, label_runs_df: DataFrame
) -> DataFrame:
    """Count scored sellers' label changes per cohort, with churn rate and AUC for both versions.

    ``n_relabelled`` counts sellers labelled more than once, ``n_recovered`` those revised from
    churned to not churned, and ``n_lapsed`` the reverse. ``scores_df`` must have one row per key.
    """
    labelled_df = scores_df.select(*KEY, "proba").join(
        label_versions(label_runs_df), KEY
    )
    labelled_df = materialize(labelled_df, "label-versions")
    counts_df = labelled_df.groupBy(COHORT).agg(
        F.count("*").alias("n"),
        F.expr("count_if(n_runs > 1) AS n_relabelled"),
        F.expr("count_if(first > latest) AS n_recovered"),
        F.expr("count_if(first < latest) AS n_lapsed"),
        *(F.avg(version).alias(f"{version}_churn_rate") for version in _LABEL_VERSIONS),
    )
    versions_df = union_with_label(
        {name: labelled_df.withColumn(TARGET, F.col(name)) for name in _LABEL_VERSIONS},
        "version",
    )
    auc_exprs = (
        F.expr(f"max(IF(version = '{name}', auc, NULL)) AS {name}_auc")
        for name in _LABEL_VERSIONS
    )
    auc_df = (
        compute_metrics(versions_df, [COHORT, "version"], ["auc"])
        .groupBy(COHORT)
        .agg(*auc_exprs)
    )
    return counts_df.join(auc_df, COHORT)
