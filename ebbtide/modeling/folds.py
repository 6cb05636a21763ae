"""Stratified cross-validation folds and out-of-fold predictions."""

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import quoted
from ebbtide.modeling.classifier import Classifier, ModelSpec, Trainer
from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.ordered import with_positions
from ebbtide.operators.reshape import double_array, union_all
from ebbtide.session import map_concurrently, run_concurrently
from ebbtide.settings import COHORT, KEY, SELLER, TARGET

FOLD = "fold"
MAX_CACHED_SPECS = 8

# Keep partitions large: a fit makes hundreds of passes and pays the per-task overhead on each.
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 2


class DeterministicLayout:
    """Checkpointed training data, partitioned and sorted by key.

    Spark ML samples per partition, so a layout that depends only on the data makes fits
    reproducible across machines. Double columns are packed into one array because the checkpoint
    schema is included in every query plan and task.
    """

    def __init__(self, df: DataFrame, partitions: int):
        double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
        packed_df = df.select("*", double_array(double_cols).alias("_numbers")).drop(
            *double_cols
        )
        self._stored = (
            packed_df.repartition(partitions, *KEY)
            .sortWithinPartitions(*KEY)
            .checkpoint()
        )
        self._sources = {
            name: f"_numbers[{index}]" for index, name in enumerate(double_cols)
        }
        if self._stored.isEmpty():
            raise DataCheckError("there are no labelled rows to fit on")

    def select(self, columns: Iterable[str]) -> DataFrame:
        exprs = {name: self._sources.get(name, quoted(name)) for name in columns}
        return self._stored.selectExpr(
            *(f"{sql} AS {quoted(n)}" for n, sql in exprs.items())
        )


def repartition_deterministically(
    df: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Checkpoint ``df`` in a ``DeterministicLayout``, sized from its row count by default."""
    return DeterministicLayout(df, partitions or choose_partition_count(df)).select(
        df.columns
    )


def choose_partition_count(df: DataFrame) -> int:
    return max(math.ceil(df.count() / ROWS_PER_PARTITION), MIN_PARTITIONS)


def assign_folds(df: DataFrame, count: int) -> DataFrame:
    """Assign each key a stratified ``fold``.

    Each class is ordered by cohort and seller, then split into ``count`` equal contiguous ranges.
    """
    if count < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {count}")
    ranked_df = with_positions(df.select(*KEY, TARGET), [TARGET], [COHORT, SELLER])
    return ranked_df.selectExpr(
        *KEY, f"int({count} * position div group_size) AS {FOLD}"
    )


class StratifiedFolds:
    """Labelled data split into fixed stratified folds for comparing model specs.

    The key, label and ``columns`` are checkpointed once and reused by every fit.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        count: int,
        partitions: int | None = None,
    ):
        self.count = count
        self.partitions = partitions or choose_partition_count(df)
        selected_df = df.select(*dict.fromkeys([*KEY, TARGET, *columns]))
        self.rows = repartition_deterministically(
            selected_df.join(assign_folds(df, count), KEY), self.partitions
        )
        self.on_all = Trainer(self.rows)
        self.on_others = [
            Trainer(self.rows.filter(F.col(FOLD) != fold)) for fold in range(count)
        ]
        self._validated = lru_cache(MAX_CACHED_SPECS)(self._fit_and_validate)

    def fit(self, spec: ModelSpec) -> Classifier:
        """Fit ``spec`` on all rows."""
        return self.on_all.fit(spec)

    def out_of_fold(self, spec: ModelSpec) -> DataFrame:
        """Add ``proba`` to each fold using a model and encoding fitted on the other folds."""

        def predict_fold(fold: int) -> DataFrame:
            return (
                self.on_others[fold]
                .fit(spec)
                .predict(self.rows.filter(F.col(FOLD) == fold))
            )

        return union_all(
            map_concurrently(self.rows.sparkSession, predict_fold, range(self.count))
        )

    def fit_and_validate(self, spec: ModelSpec) -> tuple[Classifier, DataFrame]:
        """Run ``fit`` and ``out_of_fold`` concurrently, caching the results for recent specs."""
        return self._validated(spec)

    def _fit_and_validate(self, spec: ModelSpec) -> tuple[Classifier, DataFrame]:
        jobs = (lambda: self.fit(spec), lambda: self.out_of_fold(spec))
        return tuple(run_concurrently(self.rows.sparkSession, *jobs))
