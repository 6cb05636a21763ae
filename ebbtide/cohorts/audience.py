"""Audience selection and churn labels for each cohort.

Both are derived from monthly activity, which has one row per seller and month regardless of
sales volume.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.months import cohort_to_month, month_to_cohort
from ebbtide.operators.ordered import bounded_running_totals
from ebbtide.settings import COHORT, EVENT_MONTH, KEY, SELLER, TARGET, Settings


def delivered_flag_name(history_months: int) -> str:
    """Return the name of the column that flags a delivered order in the lookback window."""
    return f"flag_has_delivered_order_m{history_months}"


def build_initial_audience(
    activity_df: DataFrame, cohorts: Sequence[int], history_months: int
) -> DataFrame:
    """Return sellers with a sale in each cohort's lookback window, flagged 1 if any was delivered."""
    has_delivered = F.max((F.col("n_delivered") > 0).cast("int"))
    return (
        _explode_activity_to_cohorts(activity_df, cohorts, 1, history_months)
        .groupBy(*KEY)
        .agg(has_delivered.alias(delivered_flag_name(history_months)))
    )


def apply_filters(
    audience_df: DataFrame, filters: Mapping[str, Sequence[Any]]
) -> DataFrame:
    """Return the seller and cohort keys of rows where every filter column has an allowed value."""
    for column, allowed_values in filters.items():
        audience_df = audience_df.filter(F.col(column).isin(list(allowed_values)))
    return audience_df.select(*KEY)


def select_eligible_sellers(
    activity_df: DataFrame, cohorts: Sequence[int], settings: Settings
) -> DataFrame:
    """Return the audience for ``cohorts``: recently active sellers who pass the configured filters."""
    filters = settings.audience_filters
    if filters is None:
        filters = {delivered_flag_name(settings.history_months): [1]}
    return apply_filters(
        build_initial_audience(activity_df, cohorts, settings.history_months), filters
    )


def label_churn(
    audience_df: DataFrame,
    activity_df: DataFrame,
    cohorts: Sequence[int],
    horizon_months: int,
) -> DataFrame:
    """Label the audience for ``cohorts``: 1 if the seller has no sales in the horizon, else 0.

    The horizon starts with the cohort month, and sales count regardless of order status.
    """
    active_df = (
        _explode_activity_to_cohorts(activity_df, cohorts, 1 - horizon_months, 0)
        .select(*KEY)
        .distinct()
    )
    return (
        audience_df.select(*KEY)
        .filter(F.col(COHORT).isin(list(cohorts)))
        .join(active_df.withColumn(TARGET, F.lit(0.0)), KEY, "left")
        .withColumn(TARGET, F.coalesce(TARGET, F.lit(1.0)))
    )


def summarize_churn_by_cohort(spine_df: DataFrame) -> DataFrame:
    """Return each cohort's size and churn rate, plus volume shares for choosing a train/test split."""
    cohort_stats_df = spine_df.groupBy(COHORT).agg(
        F.count("*").alias("volume"), F.avg(TARGET).alias("churn_rate")
    )
    return bounded_running_totals(cohort_stats_df, [], [COHORT], ["volume"]).selectExpr(
        COHORT,
        "volume",
        "churn_rate",
        "volume / total_volume AS volume_share",
        "cum_volume",
        "cum_volume / total_volume AS cum_share",
    )


def _explode_activity_to_cohorts(
    activity_df: DataFrame, cohorts: Sequence[int], min_offset: int, max_offset: int
) -> DataFrame:
    """Explode each activity row to the ``cohorts`` ``min_offset`` to ``max_offset`` months later.

    This avoids a range join. Rows are repartitioned by seller before the explode multiplies them.
    """
    month = cohort_to_month(EVENT_MONTH)
    return (
        activity_df.repartition(SELLER)
        .withColumn(
            COHORT, F.explode(F.sequence(month + min_offset, month + max_offset))
        )
        .withColumn(COHORT, month_to_cohort(COHORT))
        .filter(F.col(COHORT).isin(list(cohorts)))
    )
