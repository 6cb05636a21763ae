"""Maps churn probabilities to a 0-1000 score that is uniformly distributed on the training data."""

import logging
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.columns import complex_literal
from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.quantiles import at_rank_step, cumulative_distribution
from ebbtide.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_SCORE = 1000

# Number of quantile steps stored per map. This bounds the map's size and limits its error to
# one score point. The map is exact when fitted on at most this many rows.
RESOLUTION = 1000

_GROUP = "_map_group"
_ARRAY_COLUMNS = ("_probas", "_first_ranks", "_last_ranks")
_MAX_REPORTED_GROUPS = 20


@dataclass(frozen=True)
class ScoreMap:
    """Quantiles of the training probabilities, stored as one row of at most 1001 knots per group.

    A probability's score is 1000 times the fraction of training rows ranked above it, so a high
    score means low churn risk. Tied probabilities get their average rank.
    """

    knots: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, group: str | None = None) -> Self:
        """Fit the map on the column ``proba``, separately for each value of ``group`` if given."""
        group_columns = [group] if group else []
        knot = F.expr(
            "struct(value, double(cum_n - n) AS first, double(cum_n - 1) AS last)"
        )
        knots = (
            cumulative_distribution(df, group_columns, "proba")
            .filter(at_rank_step(RESOLUTION))
            .groupBy(*group_columns)
            .agg(F.sort_array(F.collect_list(knot)).alias("knots"))
            .select(*group_columns, "knots.value", "knots.first", "knots.last")
            .toDF(*([_GROUP] if group else []), *_ARRAY_COLUMNS)
        )
        return cls(materialize(knots, "score-map"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        self.knots.write.parquet(path)

    @property
    def grouped(self) -> bool:
        return _GROUP in self.knots.columns

    def apply(
        self,
        df: DataFrame,
        output_column: str = "score",
        group: str | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Add a score column computed from ``proba``; null where there was no training data.

        A grouped map requires ``group``. Groups not seen during fitting log a warning, or raise
        ``DataCheckError`` if ``strict``.
        """
        if self.grouped != (group is not None):
            raise ValueError(
                "a group column must be given exactly if the map was fitted by group"
            )
        if group is None:
            knots_row = self.knots.first()
            arrays = [
                complex_literal(knots_row[name], "array<double>")
                for name in _ARRAY_COLUMNS
            ]
            return _interpolate(df, output_column, *arrays)
        self._report_unseen(df, group, strict)
        # No broadcast hint: Spark auto-broadcasts the materialized map when it is small enough.
        joined = df.join(self.knots, F.col(group).eqNullSafe(F.col(_GROUP)), "left")
        return _interpolate(joined, output_column, *map(F.col, _ARRAY_COLUMNS)).drop(
            _GROUP, *_ARRAY_COLUMNS
        )

    def _report_unseen(self, df: DataFrame, group: str, strict: bool) -> None:
        unseen = df.select(group).distinct().subtract(self.knots.select(_GROUP))
        if names := [
            row[0] for row in unseen.orderBy(group).take(_MAX_REPORTED_GROUPS)
        ]:
            message = f"the score map was not fitted for some values of {group}, such as {names}"
            if strict:
                raise DataCheckError(message)
            logger.warning(message)


def _interpolate(
    df: DataFrame,
    output_column: str,
    probas: Column,
    first_ranks: Column,
    last_ranks: Column,
) -> DataFrame:
    proba = F.col("proba")
    upper_index = F.col("_above")
    # Binary search for the first knot above the probability. One projection per iteration keeps
    # the search in Spark codegen and avoids copying the knot arrays into each row.
    df = df.withColumn("_above", F.lit(0))
    for power in reversed(range((RESOLUTION + 1).bit_length())):
        should_advance = F.get(probas, upper_index + (2**power - 1)) <= proba
        df = df.withColumn(
            "_above", upper_index + F.when(should_advance, 2**power).otherwise(0)
        )
    lower_index = upper_index - 1
    low = F.get(probas, lower_index)
    high = F.get(probas, upper_index)
    low_rank = F.get(last_ranks, lower_index)
    high_rank = F.get(first_ranks, upper_index)
    rank = F.when(
        proba == low, (F.get(first_ranks, lower_index) + low_rank) / 2
    ).otherwise(
        low_rank + F.try_divide(proba - low, high - low) * (high_rank - low_rank)
    )
    percent_rank = (
        F.when(proba <= F.get(probas, 0), 0.0)
        .when(proba >= F.try_element_at(probas, F.lit(-1)), 1.0)
        .otherwise(F.try_divide(rank, F.try_element_at(last_ranks, F.lit(-1))))
    )
    return df.withColumn(output_column, MAX_SCORE * (1 - percent_rank)).drop("_above")
