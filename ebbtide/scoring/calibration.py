"""Calibrates predicted churn probabilities against observed churn."""

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import quoted
from ebbtide.operators.ordered import fill_forward, with_first_and_next, with_positions
from ebbtide.settings import TARGET
from ebbtide.sources.scratch import materialize

CALIBRATED = "calibrated"

# Distinct probabilities pooled per task in the first pass, and chunks merged in each later pass.
POOLED_ROWS_PER_TASK = 200_000
MERGE_FAN_IN = 16

# Isotonic curves with up to this many points are broadcast. Larger ones stay in a DataFrame.
MAX_BROADCAST_POINTS = 100_000


def _aggregate_outcomes(labelled: DataFrame) -> DataFrame:
    """Compute row count ``n`` and churn ``rate`` per probability, so ties cannot cause skew."""
    grouped = labelled.groupBy("proba").agg(
        F.count("*").alias("n"), F.avg(TARGET).alias("rate")
    )
    return materialize(grouped, "outcomes")


def with_sigmoid_calibration(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated``, a sigmoid of ``proba`` fitted on ``labelled``; null if that is empty.

    Uses Platt scaling (1999), whose label smoothing keeps the coefficients finite even when
    the probabilities separate the classes perfectly.
    """
    outcomes = _aggregate_outcomes(labelled)
    n_rows, n_churners, min_proba, max_proba = outcomes.selectExpr(
        "sum(n)", "round(sum(n * rate))", "min(proba)", "max(proba)"
    ).first()
    if not n_rows:
        return df.withColumn(CALIBRATED, F.lit(None).cast("double"))
    positive_target = (n_churners + 1) / (n_churners + 2)
    negative_target = 1 / (n_rows - n_churners + 2)
    if min_proba == max_proba:
        mean_target = (
            negative_target + (positive_target - negative_target) * n_churners / n_rows
        )
        return df.withColumn(CALIBRATED, F.lit(mean_target))
    scaled_proba = (F.col("proba") - min_proba) / (max_proba - min_proba)
    training_df = outcomes.select(
        array_to_vector(F.array(scaled_proba)).alias("features"),
        (negative_target + (positive_target - negative_target) * F.col("rate")).alias(
            "label"
        ),
        "n",
    )
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="n", maxIter=100
    ).fit(training_df)
    log_odds = model.intercept + float(model.coefficients[0]) * scaled_proba
    return df.withColumn(CALIBRATED, 1 / (1 + F.exp(-log_odds)))


def with_isotonic_calibration(df: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated`` from an isotonic regression fitted on ``labelled``; null if that is empty.

    The curve is linearly interpolated between its points and constant outside their range. The
    number of points only determines whether ``df`` is shuffled; it does not affect the result.
    """
    outcomes = _aggregate_outcomes(labelled)
    if not (n_probas := outcomes.count()):
        return df.withColumn(CALIBRATED, F.lit(None).cast("double"))
    boundaries = _pool_adjacent_violators(outcomes, n_probas).selectExpr(
        "explode(array(low, high)) AS proba", "churners / n AS rate", "n"
    )
    boundaries = materialize(boundaries, "pools")
    if boundaries.count() <= MAX_BROADCAST_POINTS:
        regression = IsotonicRegression(
            featuresCol="proba",
            labelCol="rate",
            weightCol="n",
            predictionCol=CALIBRATED,
        )
        calibrated = regression.fit(boundaries).transform(df)
    else:
        calibrated = _interpolate_by_sort_merge(df, boundaries)
    return calibrated.withColumn(
        CALIBRATED, F.expr(f"least(1D, greatest(0D, {CALIBRATED}))")
    )


def _interpolate_by_sort_merge(df: DataFrame, points: DataFrame) -> DataFrame:
    """Match each row to its curve segment with a sort-based as-of join, then interpolate.

    Ties on probability are broken by row hash so that they can be spread across partitions.
    """
    starts = points.select(F.struct("proba", "rate").alias("start")).distinct()
    segments = with_first_and_next(starts, [], ["start"]).selectExpr(
        "IF(start = first_value, double('-inf'), start.proba) AS proba",
        "struct(start, coalesce(next_value, start) AS stop) AS _segment",
    )
    hashed = df.withColumn("_tie", F.xxhash64(*map(quoted, df.columns)))
    merged = hashed.unionByName(segments, allowMissingColumns=True)
    matched = fill_forward(merged, [], ["proba", "_tie"], ["_segment"]).where(
        "_tie IS NOT NULL"
    )
    start = F.col("_segment.start")
    stop = F.col("_segment.stop")
    fraction = F.try_divide(
        F.col("proba") - start["proba"], stop["proba"] - start["proba"]
    )
    rate = start["rate"] + F.greatest(fraction, F.lit(0.0)) * (
        stop["rate"] - start["rate"]
    )
    return matched.withColumn(CALIBRATED, rate).drop("_tie", "_segment")


def _pool_adjacent_violators(outcomes: DataFrame, n_probas: int) -> DataFrame:
    """Compute the isotonic fit's steps by running PAVA on progressively larger sorted chunks.

    The result is exact because neighbours pooled within a chunk must also be pooled globally.
    Step rates are distinct fractions, so N rows produce at most about N^(2/3) steps.
    """

    def pool_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        pools = []
        for position, low, high, n, churners in sorted(chunk.itertuples(index=False)):
            while pools and pools[-1][4] * n >= churners * pools[-1][3]:
                position, low, _, prev_n, prev_churners = pools.pop()
                n, churners = n + prev_n, churners + prev_churners
            pools.append((position, low, high, n, churners))
        return pd.DataFrame(pools, columns=chunk.columns)

    pools = with_positions(outcomes, [], ["proba"]).selectExpr(
        "position",
        "proba AS low",
        "proba AS high",
        "n",
        "bigint(round(n * rate)) AS churners",
    )
    chunk_size = POOLED_ROWS_PER_TASK
    while True:
        pools = pools.groupBy(F.expr(f"position div {chunk_size}")).applyInPandas(
            pool_chunk, pools.schema
        )
        if chunk_size >= n_probas:
            return pools
        chunk_size *= MERGE_FAN_IN
