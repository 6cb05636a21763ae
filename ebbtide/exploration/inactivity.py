"""Seller inactivity gaps and recovery rates, used to choose the churn horizon.

The ``sales_df`` input has one row per order and seller, with the purchase timestamp and month.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.months import (
    to_cohort,
    cohort_to_month,
    elapsed_days,
    month_to_cohort,
    months_between_cohorts,
)
from ebbtide.operators.ordered import with_first_and_next
from ebbtide.preparation.marketplace import PURCHASE_TIMESTAMP
from ebbtide.settings import COHORT, EVENT_MONTH, SELLER
from ebbtide.sources.scratch import materialize


def compute_sale_gaps(sales_df: DataFrame) -> DataFrame:
    """Return each sale with the seller's tenure in months and the whole days until their next sale.

    The gap after a seller's last sale is measured to the latest purchase across all sellers.
    """
    purchases_df = sales_df.select(
        SELLER, "order_id", F.col(PURCHASE_TIMESTAMP).alias("purchased_at")
    )
    with_next_df = with_first_and_next(
        purchases_df, [SELLER], ["purchased_at", "order_id"]
    )
    latest_purchase = with_next_df.agg(F.max("purchased_at")).scalar()
    month = to_cohort("purchased_at")
    first_month = to_cohort("first_value")
    return with_next_df.select(
        *purchases_df.columns,
        month.alias(EVENT_MONTH),
        first_month.alias("first_cohort"),
        months_between_cohorts(first_month, month).alias("months_since_first"),
        F.coalesce("next_value", latest_purchase).alias("next_purchase"),
    ).withColumn("inactivity_days", elapsed_days("purchased_at", "next_purchase"))


def compute_daily_gaps(sales_df: DataFrame) -> DataFrame:
    """Return ``n_sales`` and the ``gap`` in whole days after the last sale, per seller and active day.

    Earlier sales on the same day are followed by another within 24 hours, so their gap is 0. The
    result covers every gap from ``compute_sale_gaps`` in at most one row per seller and calendar day.
    """
    daily_df = sales_df.groupBy(SELLER, F.to_date(PURCHASE_TIMESTAMP).alias("day")).agg(
        F.count("*").alias("n_sales"),
        F.min(PURCHASE_TIMESTAMP).alias("opens"),
        F.max(PURCHASE_TIMESTAMP).alias("closes"),
    )
    daily_df = materialize(daily_df, "selling-days")
    next_purchase = F.lead("opens").over(Window.partitionBy(SELLER).orderBy("day"))
    return daily_df.withColumn(
        "resumes", F.coalesce(next_purchase, daily_df.agg(F.max("closes")).scalar())
    ).select(
        SELLER,
        to_cohort("day").alias(EVENT_MONTH),
        "n_sales",
        elapsed_days("closes", "resumes").alias("gap"),
    )


def compute_max_monthly_gaps(daily_gaps_df: DataFrame, cutoff_cohort: int) -> DataFrame:
    """Return each seller's longest ``gap`` per month, for months before ``cutoff_cohort``."""
    before_cutoff_df = daily_gaps_df.filter(F.col(EVENT_MONTH) < cutoff_cohort)
    return before_cutoff_df.groupBy(SELLER, EVENT_MONTH).agg(F.max("gap").alias("gap"))


def compute_exceedance(
    gaps_df: DataFrame, thresholds: Sequence[int], stands_for: str = "1"
) -> DataFrame:
    """Count the gaps above each threshold, out of a total weighted by the ``stands_for`` SQL."""
    threshold_structs = ", ".join(
        f"struct({threshold} AS limit_days, count_if(gap > {threshold}) AS n_above)"
        for threshold in thresholds
    )
    return (
        gaps_df.selectExpr(
            f"coalesce(sum({stands_for}), 0) AS n",
            f"array({threshold_structs}) AS limits",
        )
        .selectExpr("n", "inline(limits)")
        .selectExpr("limit_days", "n", "n_above", "try_divide(n_above, n) AS rate")
    )


def compute_recovery_by_band(
    gaps_df: DataFrame, upper_days: Sequence[int]
) -> DataFrame:
    """Compute roll and recovery rates: the shares of gaps reaching a band that pass it or end in it.

    ``upper_days`` lists the inclusive upper bound of every band except the last, which is unbounded.
    """
    reached_exprs = ["count(*)", *(f"count_if(gap > {days})" for days in upper_days)]
    band_structs = ", ".join(
        f"struct({band} AS band, int({days}) AS upper_days, {reached_expr} AS reached, {beyond_expr} AS beyond)"
        for band, (days, reached_expr, beyond_expr) in enumerate(
            zip(
                [*upper_days, "NULL"],
                reached_exprs,
                [*reached_exprs[1:], "bigint(NULL)"],
                strict=True,
            ),
            1,
        )
    )
    return (
        gaps_df.selectExpr(f"array({band_structs}) AS bands")
        .selectExpr("inline(bands)")
        .selectExpr(
            "band",
            "upper_days",
            "reached - coalesce(beyond, 0) AS volume",
            "reached",
            "try_divide(beyond, reached) AS advance",
            "1 - try_divide(beyond, reached) AS recovery",
        )
    )


def compute_maturity_curve(
    sales_df: DataFrame, first_cohort: int, last_cohort: int
) -> DataFrame:
    """Compute sales volume by seller tenure for each first-sale cohort in the given range."""
    cumulative_window = Window.partitionBy("first_cohort").orderBy("months_since_first")
    cohort_window = Window.partitionBy("first_cohort")
    return (
        sales_df.groupBy(SELLER, EVENT_MONTH)
        .count()
        .withColumn("first_cohort", F.min(EVENT_MONTH).over(Window.partitionBy(SELLER)))
        .filter(F.col("first_cohort").between(first_cohort, last_cohort))
        .withColumn(
            "months_since_first", months_between_cohorts("first_cohort", EVENT_MONTH)
        )
        .groupBy("first_cohort", "months_since_first")
        .agg(F.sum("count").alias("volume"))
        .withColumn(
            "cum_share",
            F.sum("volume").over(cumulative_window)
            / F.sum("volume").over(cohort_window),
        )
    )


def _get_active_months(sales_df: DataFrame) -> DataFrame:
    """Return each seller's active ``month``, their ``next`` one and the ``latest`` month overall."""
    months_df = sales_df.select(
        SELLER, cohort_to_month(EVENT_MONTH).alias("month")
    ).distinct()
    months_df = materialize(months_df, "active-months")
    return months_df.withColumns(
        {
            "next": F.lead("month").over(Window.partitionBy(SELLER).orderBy("month")),
            "latest": months_df.agg(F.max("month")).scalar(),
        }
    )


def compute_recovery_by_gap(sales_df: DataFrame) -> DataFrame:
    """Compute the distribution of gaps between active months and the recovery rate per gap length."""
    gap_desc_window = Window.orderBy(F.desc("gap_months"))
    volume = F.col("volume")
    reached = F.col("reached")
    return (
        _get_active_months(sales_df)
        .groupBy(F.expr("coalesce(next, latest) - month").alias("gap_months"))
        .agg(F.count("*").alias("volume"))
        .withColumn("reached", F.sum(volume).over(gap_desc_window))
        .withColumn("recovery", F.when(reached > volume, volume / reached))
        .withColumn("advance", 1 - F.col("recovery"))
    )


def build_idle_calendar(sales_df: DataFrame) -> DataFrame:
    """Return every month since a seller's first sale, with the idle streak and next active month.

    Each active month is exploded into itself and the idle months that follow it, so the streak is
    the offset in that sequence and no as-of join is needed.
    """
    month = F.col("month")
    idle_months = F.col("idle_months")
    month_offsets = F.expr("explode(sequence(0, coalesce(next - 1, latest) - month))")
    return (
        _get_active_months(sales_df)
        .withColumn("idle_months", month_offsets)
        .select(
            SELLER,
            month_to_cohort(month + idle_months).alias(COHORT),
            (idle_months == 0).alias("active"),
            "idle_months",
            month_to_cohort(
                F.when(idle_months == 0, month).otherwise(F.col("next"))
            ).alias("next_active"),
        )
    )


def compute_recovery_by_streak(calendar_df: DataFrame) -> DataFrame:
    """Compute, per idle streak length, the shares that stay idle and that eventually sell again."""
    roll_rate = F.lead("volume").over(Window.orderBy("idle_months")) / F.col("volume")
    return (
        calendar_df.groupBy("idle_months")
        .agg(F.count("*").alias("volume"), F.count("next_active").alias("returning"))
        .select(
            "idle_months",
            "volume",
            roll_rate.alias("advance"),
            (1 - roll_rate).alias("recovery"),
            F.expr("IF(idle_months > 0, returning / volume, NULL)").alias(
                "return_rate"
            ),
        )
    )
