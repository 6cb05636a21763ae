"""Individual monitoring tables, computed from the scoring and label runs in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from ebbtide.monitoring.revisions import measure_revision_impact
from ebbtide.settings import (
    DEFAULTS,
    KEY,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    PERIODS,
    Settings,
)
from ebbtide.sources.history import get_first_scores, get_labelled_scores
from ebbtide.sources.scratch import materialize
from ebbtide.sources.tables import load_tables


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_first_scores(load_tables(spark, data_dir))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(load_tables(spark, data_dir))


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels revised by later runs per month, with the impact on churn rate and AUC."""
    read_table = load_tables(spark, data_dir)
    return measure_revision_impact(
        get_first_scores(read_table), read_table("label_runs")
    )
