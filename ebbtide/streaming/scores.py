"""Streaming updates to score histories and rating outcomes from scoring and label runs.

The earliest run takes precedence however late it arrives, so a watermark could never safely evict
state. State is therefore kept in the target tables rather than on the executors.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.operators.reshape import union_all
from ebbtide.settings import COHORT, KEY, RUN_DATE, TARGET
from ebbtide.streaming.upsert import (
    AVAILABLE_NOW,
    MonthlyTable,
    TriggerConfig,
    read_file_stream,
    start,
)

_SCORE_COLUMNS = ["proba", "score", "rating"]


class ScoreHistoryStream:
    """Maintains the earliest score and all run dates for each seller and cohort."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        schema = """seller_id string, cohort int, run_date date, proba double, score double,
            rating string, run_dates array<date>"""
        self.history = MonthlyTable(spark, root, "score_history", schema, COHORT)

    def start(
        self, scores_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        runs = read_file_stream(self.spark, scores_dir, "score_runs", trigger)
        changes = runs.select(
            *KEY, RUN_DATE, *_SCORE_COLUMNS, F.array(RUN_DATE).alias("run_dates")
        )
        return start(changes, self._on_batch, self.root, trigger)

    def table(self) -> DataFrame:
        """Return the current history with the number of distinct runs per seller and cohort."""
        n_runs = F.size("run_dates").cast("bigint").alias("n_runs")
        return self.history.read().select(*KEY, RUN_DATE, *_SCORE_COLUMNS, n_runs)

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        self.history.upsert(changes, batch_id, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEY).agg(
            *(
                F.min_by(column, RUN_DATE).alias(column)
                for column in (RUN_DATE, *_SCORE_COLUMNS)
            ),
            F.array_distinct(F.flatten(F.collect_set("run_dates"))).alias("run_dates"),
        )


class RatingOutcomeStream:
    """Counts scored, labelled and churned sellers per cohort and rating, using their first runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        first_runs_schema = """seller_id string, cohort int, scored_on date, rating string, labelled_on date,
            target_churn double"""
        outcomes_schema = """cohort int, rating string, n_scored bigint, n_labelled bigint,
            n_churned bigint, churn_rate double"""
        self.pairs = MonthlyTable(spark, root, "first_runs", first_runs_schema, COHORT)
        self.outcomes = MonthlyTable(
            spark, root, "rating_outcomes", outcomes_schema, COHORT
        )

    def start(
        self, scores_dir: str, labels_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        scores = read_file_stream(self.spark, scores_dir, "score_runs", trigger)
        labels = read_file_stream(self.spark, labels_dir, "label_runs", trigger)
        changes = [
            scores.select(*KEY, F.col(RUN_DATE).alias("scored_on"), "rating"),
            labels.select(*KEY, F.col(RUN_DATE).alias("labelled_on"), TARGET),
        ]
        return start(union_all(changes), self._on_batch, self.root, trigger)

    def table(self) -> DataFrame:
        return self.outcomes.read()

    def _on_batch(self, changes: DataFrame, batch_id: int) -> None:
        updated_df = self.pairs.upsert(changes, batch_id, self._merge)
        per_rating = updated_df.dropna(subset="scored_on").groupBy(COHORT, "rating")
        self.outcomes.replace_months(
            per_rating.agg(
                F.count("*").alias("n_scored"),
                F.count(TARGET).alias("n_labelled"),
                F.count_if(F.col(TARGET) == 1).alias("n_churned"),
                F.avg(TARGET).alias("churn_rate"),
            )
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*KEY).agg(
            F.min("scored_on").alias("scored_on"),
            F.min_by("rating", "scored_on").alias("rating"),
            F.min("labelled_on").alias("labelled_on"),
            F.min_by(TARGET, "labelled_on").alias(TARGET),
        )
