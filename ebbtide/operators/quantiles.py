"""Exact quantiles and summary statistics for groups of any size.

Spark's ``percentile`` collects a group's values in a single task. This module instead counts each
distinct value, computes cumulative counts in value order across many tasks, and finds a quantile
where the cumulative count exceeds its rank.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import as_column
from ebbtide.operators.ordered import running_totals


def cumulative_distribution(
    df: DataFrame, by: Sequence[str], value_col: Column | str = "value"
) -> DataFrame:
    """Return ``n``, ``cum_n`` and ``total_n`` for each group and distinct non-null ``value``."""
    values_df = df.select(*by, as_column(value_col).alias("value")).dropna(
        subset="value"
    )
    counts_df = values_df.groupBy(*by, "value").agg(F.count("*").alias("n"))
    return running_totals(counts_df, by, ["value"], ["n"])


def quantile(level: Fraction, count_col: str = "n") -> Column:
    """Aggregate a distribution into its quantile, interpolated linearly at ``level * (n - 1)``.

    The two adjacent values are located with integer arithmetic, so a quantile that falls on a value
    is exactly that value. The interpolation weight uses floating point, as in NumPy and SQL engines.
    """
    scaled_rank = f"{level.numerator} * (total_{count_col} - 1)"
    scaled_cum_count = f"{level.denominator} * cum_{count_col}"
    lower = (
        f"min(IF({count_col} > 0 AND {scaled_cum_count} > {scaled_rank}, value, NULL))"
    )
    upper = f"min(IF({count_col} > 0 AND {scaled_cum_count} >= {scaled_rank} + {level.denominator}, value, NULL))"
    fraction = f"max({float(level)!r}D * (total_{count_col} - 1)) % 1"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({fraction}))"
    )


def quantile_edges(num_bins: int, count_col: str = "n") -> Column:
    """Aggregate a distribution into the distinct edges of ``num_bins`` equal-frequency bins."""
    edges = [
        quantile(Fraction(step, num_bins), count_col) for step in range(num_bins + 1)
    ]
    return F.array_distinct(F.array_compact(F.array(*edges)))


def at_rank_step(num_steps: int) -> Column:
    """Return a predicate selecting at most ``num_steps + 1`` values at evenly spaced ranks."""
    step_sql = f"floor({num_steps} * ({{rank}}) / greatest(total_n - 1, 1))"
    return F.expr(
        f"{step_sql.format(rank='cum_n - 1')} > {step_sql.format(rank='cum_n - n - 1')}"
    )


def describe(df: DataFrame, by: Sequence[str], percentiles: Sequence[int]) -> DataFrame:
    """Compute exact summary statistics of the ``value`` column per group.

    Returns n_rows, n (non-null values), mean, std (sample), min_value, max_value and one column
    ``p<percent>`` for each of ``percentiles``.
    """
    value, n = F.col("value"), F.col("n")
    counts_df = (
        df.groupBy(*by, "value")
        .agg(F.count("*").alias("n_rows"), F.count("value").alias("n"))
        .withColumn("mass", value * n)
    )
    mean = F.try_divide("total_mass", "total_n")
    variance = F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)
    return (
        running_totals(counts_df, by, ["value"], ["n", "mass"])
        .groupBy(*by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(n).alias("n"),
            F.max(mean).alias("mean"),
            F.sqrt(variance).alias("std"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(
                quantile(Fraction(percent, 100)).alias(f"p{percent}")
                for percent in percentiles
            ),
        )
    )
