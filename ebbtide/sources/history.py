"""Run history tables and their deduplication to the earliest run per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import quoted
from ebbtide.settings import COHORT, KEY, RUN_DATE
from ebbtide.sources.files import overwrite_partitions
from ebbtide.sources.tables import Tables

RUN_PARTITIONS = f"{COHORT} int, {RUN_DATE} date"


def save_runs(runs: DataFrame, path: str) -> DataFrame:
    """Write runs to the history table at ``path`` and return the full history.

    The table is partitioned by cohort (if present) and run date. Only the partitions present in
    ``runs`` are overwritten, so the write is idempotent.
    """
    partition_columns = [COHORT, RUN_DATE] if COHORT in runs.columns else [RUN_DATE]
    return overwrite_partitions(
        runs.hint("rebalance", *partition_columns), path, partition_columns
    )


def first_runs(runs: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Return the row from the earliest run for each key. Rows must be unique by key and run date.

    Aggregating each column separately lets the optimizer prune unused columns.
    """
    value_columns = [quoted(column) for column in runs.columns if column not in keys]
    agg_exprs = [
        F.expr(f"min_by({column}, {RUN_DATE}) AS {column}") for column in value_columns
    ]
    return runs.groupBy(*keys).agg(*agg_exprs)


def join_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the deduplicated score and label histories on seller and cohort."""
    return scores.drop(RUN_DATE).join(labels.drop(RUN_DATE), KEY)


def get_first_scores(tables: Tables) -> DataFrame:
    """Return the earliest score for each seller and cohort in ``score_runs``."""
    return first_runs(tables("score_runs"))


def get_labelled_scores(tables: Tables) -> DataFrame:
    """Join the earliest scores to their earliest labels in ``label_runs``."""
    return join_labels(get_first_scores(tables), first_runs(tables("label_runs")))
