"""Cohort calendar, audience and churn queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.cohorts.audience import (
    summarize_churn_by_cohort,
    select_eligible_sellers,
    build_initial_audience,
    label_churn,
)
from ebbtide.cohorts.calendar import build_month_calendar, aggregate_monthly_activity
from ebbtide.preparation.marketplace import sales
from ebbtide.settings import DEFAULTS, Settings
from ebbtide.sources.scratch import materialize
from ebbtide.sources.tables import load_tables


def cohort_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each month's sales volume and whether it can be scored or labelled yet."""
    return build_month_calendar(
        sales(load_tables(spark, data_dir)), settings.horizon_months
    )


def audience_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the unfiltered audience: all recently active sellers, with a delivered-order flag."""
    activity_df = aggregate_monthly_activity(sales(load_tables(spark, data_dir)))
    return build_initial_audience(
        activity_df, settings.all_cohorts, settings.history_months
    )


def churn_rate_by_cohort(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return audience size and churn rate per modeling cohort, even if its data is incomplete."""
    activity_df = materialize(
        aggregate_monthly_activity(sales(load_tables(spark, data_dir))), "activity"
    )
    cohorts = settings.periods.cohorts
    audience_df = select_eligible_sellers(activity_df, cohorts, settings)
    return summarize_churn_by_cohort(
        label_churn(audience_df, activity_df, cohorts, settings.horizon_months)
    )
