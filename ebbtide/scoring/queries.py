"""Score maps, ratings and calibrations fitted on the scoring runs stored in a data directory.

Functions that take ``root`` save fitted artifacts to the store at that path (default: a new store).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.scoring import calibration
from ebbtide.scoring.score_map import ScoreMap
from ebbtide.settings import (
    DEFAULTS,
    KEY,
    MISSING_LEVEL,
    PERIODS,
    RATING_LIMITS,
    STATE,
    TARGET,
)
from ebbtide.sources.history import (
    first_runs,
    get_first_scores,
    get_labelled_scores,
    join_labels,
)
from ebbtide.sources.scratch import materialize
from ebbtide.sources.store import Layer, TableStore
from ebbtide.sources.tables import load_tables


def uniform_score(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Map probabilities to 0-1000 scores, uniform over the training months, and save the map."""
    scores = get_first_scores(load_tables(spark, data_dir)).select(*KEY, "proba")
    score_map = ScoreMap.fit(scores.filter(PERIODS.in_training()))
    TableStore.open(spark, root).write(Layer.MODELS, "score_map", score_map.knots)
    return score_map.apply(scores, "new_score")


def uniform_score_by_state(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compute a uniform score that ranks each seller within their own state."""
    state = F.coalesce(STATE, F.lit(MISSING_LEVEL)).alias("state")
    scores = get_first_scores(load_tables(spark, data_dir)).select(*KEY, state, "proba")
    scores = materialize(scores, "scores")
    score_map = ScoreMap.fit(scores.filter(PERIODS.in_training()), group="state")
    return score_map.apply(scores, "new_score", group="state", strict=strict)
