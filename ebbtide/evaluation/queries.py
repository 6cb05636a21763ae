"""Queries that evaluate the first issued scores against the first observed labels in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.evaluation import ranking
from ebbtide.session import run_concurrently
from ebbtide.settings import COHORT, PERIODS, STATE, TARGET
from ebbtide.sources.history import get_labelled_scores
from ebbtide.sources.scratch import materialize
from ebbtide.sources.store import Layer, TableStore
from ebbtide.sources.tables import load_tables


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_scores(load_tables(spark, data_dir)).withColumnRenamed(
        STATE, "state"
    )


def _load_scores_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return PERIODS.with_split_name(_load_labelled_scores(spark, data_dir))


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly AUC and KS from quantile sketches, for score histories too large to sort."""
    return ranking.estimate_auc_ks(_load_labelled_scores(spark, data_dir), [COHORT])
