"""Data completeness checks that determine which cohorts can be scored or labelled."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.months import (
    cohort_to_month,
    days_between_cohorts,
    cohort_start_date,
    month_to_cohort,
    months_between_cohorts,
    shift_cohort,
)
from ebbtide.settings import COHORT, IS_DELIVERED, EVENT_MONTH, SELLER
from ebbtide.sources.scratch import materialize

logger = logging.getLogger(__name__)

# A month is considered complete if its sales volume exceeds this quantile of recent monthly volumes.
RECENT_MONTHS = 12
COMPLETE_MONTH_VOLUME_THRESHOLD = 0.05


def aggregate_monthly_activity(sales_df: DataFrame) -> DataFrame:
    """Aggregate order count, delivered count and latest purchase time per seller and active month."""
    return (
        sales_df.dropna(subset=EVENT_MONTH)
        .groupBy(SELLER, EVENT_MONTH)
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(F.expr(IS_DELIVERED)).alias("n_delivered"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )


def _aggregate_monthly_volumes(activity_df: DataFrame) -> DataFrame:
    return activity_df.groupBy(EVENT_MONTH).agg(F.sum("n_orders").alias("n_orders"))


@dataclass(frozen=True)
class DataAvailability:
    """Cutoff months for scoring and labelling. ``last_complete`` is None if there are no sales."""

    last_complete: int | None
    horizon_months: int

    @classmethod
    def of(cls, activity_df: DataFrame, horizon_months: int) -> Self:
        """Find the last complete month, skipping a trailing partial month with low volume."""
        sorted_volumes_df = _aggregate_monthly_volumes(activity_df).orderBy(
            F.desc(EVENT_MONTH)
        )
        recent_volumes = dict(sorted_volumes_df.take(RECENT_MONTHS))
        if not recent_volumes:
            return cls(None, horizon_months)
        threshold = np.quantile(
            list(recent_volumes.values()), COMPLETE_MONTH_VOLUME_THRESHOLD
        )
        complete_months = [
            month for month, volume in recent_volumes.items() if volume > threshold
        ]
        return cls(max(complete_months or recent_volumes), horizon_months)

    @property
    def newest_scorable(self) -> int | None:
        """The month after the last complete one, scorable because features use only past data."""
        return self.last_complete and shift_cohort(self.last_complete, 1)

    @property
    def newest_labelled(self) -> int | None:
        """The latest cohort whose entire outcome horizon falls within complete months."""
        return self.last_complete and shift_cohort(
            self.last_complete, 1 - self.horizon_months
        )

    def scorable(self, cohorts: Sequence[int]) -> list[int]:
        """Return the ``cohorts`` that can be scored, logging a warning for the rest."""
        return _filter_available_cohorts(
            cohorts, self.newest_scorable, "are not available yet"
        )

    def labelled(self, cohorts: Sequence[int]) -> list[int]:
        """Return the ``cohorts`` whose outcome is known, logging a warning for the rest."""
        return _filter_available_cohorts(
            cohorts, self.newest_labelled, "are too recent to label"
        )


def _filter_available_cohorts(
    cohorts: Sequence[int], cutoff: int | None, reason: str
) -> list[int]:
    available = [
        cohort for cohort in cohorts if cutoff is not None and cohort <= cutoff
    ]
    if skipped := [cohort for cohort in cohorts if cohort not in available]:
        logger.warning("cohorts %s %s", skipped, reason)
    return available


def build_month_calendar(sales_df: DataFrame, horizon_months: int) -> DataFrame:
    """Return volume and availability per month, from the first sale to one month after the last."""
    volumes_df = materialize(
        sales_df.groupBy(EVENT_MONTH).agg(F.count("*").alias("n_orders")), "months"
    )
    availability = DataAvailability.of(volumes_df, horizon_months)
    month = cohort_to_month(EVENT_MONTH)
    cohort = F.col(COHORT)
    last_complete = F.lit(availability.last_complete).cast("int")
    return (
        volumes_df.agg(F.sequence(F.min(month), F.max(month) + 1).alias("months"))
        .select(F.explode("months").alias("month"))
        .select(month_to_cohort("month").alias(COHORT))
        .join(volumes_df.withColumnRenamed(EVENT_MONTH, COHORT), COHORT, "left")
        .select(
            COHORT,
            cohort_start_date(cohort).alias("month_start"),
            F.coalesce("n_orders", F.lit(0)).alias("n_sales"),
            last_complete.alias("last_complete"),
            months_between_cohorts(cohort, last_complete).alias("months_to_last"),
            days_between_cohorts(cohort, last_complete).alias("days_to_last"),
            (cohort <= availability.newest_scorable).alias("can_score"),
            (cohort <= availability.newest_labelled).alias("can_label"),
        )
    )
