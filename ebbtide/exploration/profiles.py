"""Data profiling: missing values, value frequencies, key cardinality and set overlaps."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import quoted
from ebbtide.operators.checks import count_rows_per_key
from ebbtide.operators.reshape import nan_to_null, numeric_columns, slot_name
from ebbtide.sources.scratch import materialize


def compute_null_rates(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values in each column."""
    count_exprs = ", ".join(f"count({quoted(column)})" for column in df.columns)
    return (
        nan_to_null(df)
        .selectExpr("count(*) AS n_rows", f"array({count_exprs}) AS filled")
        .selectExpr("n_rows", "posexplode(filled) AS (slot, n_filled)")
        .select(
            slot_name(df.columns).alias("column_name"),
            "n_rows",
            F.expr("n_rows - n_filled AS n_null"),
            F.expr("try_divide(n_rows - n_filled, n_rows) AS null_rate"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus a type-specific aggregate.

    The aggregate is ``n_chars`` for strings, ``total`` for numbers and ``latest`` for timestamp_ntz.
    """
    numeric_cols = numeric_columns(df, df.columns)
    stat_exprs, value_exprs = [], []
    for index, (name, data_type) in enumerate(df.dtypes):
        column = quoted(name)
        string_expr = column if data_type == "string" else "string(NULL)"
        numeric_expr = column if name in numeric_cols else "NULL"
        timestamp_expr = (
            column if data_type == "timestamp_ntz" else "CAST(NULL AS timestamp_ntz)"
        )
        stat_exprs.append(
            f"""struct({index} AS slot, count(*) AS n_rows, count_if({column} IS NULL) AS n_null,
            sum(length({string_expr})) AS n_chars, sum(double({numeric_expr})) AS total,
            max({timestamp_expr}) AS latest)"""
        )
        # Add zero to normalize -0.0 to 0.0; they are numerically equal but differ as strings.
        value_exprs.append(
            f"string({column} + 0)" if name in numeric_cols else f"string({column})"
        )
    distinct_counts_df = (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (slot, value)")
        .groupBy("slot")
        .agg(F.count_distinct("value").alias("n_distinct"))
    )
    return (
        df.selectExpr(f"array({', '.join(stat_exprs)}) AS columns")
        .selectExpr("inline(columns)")
        .join(distinct_counts_df, "slot", "left")
        .fillna({"n_distinct": 0})
        .withColumn("column_name", slot_name(df.columns))
        .select(
            "column_name",
            "n_rows",
            "n_null",
            "n_distinct",
            "n_chars",
            "total",
            "latest",
        )
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], stands_for: str = "1"
) -> DataFrame:
    """Return the count ``n`` and ``volume_share`` of each combination of values, excluding nulls.

    ``stands_for`` is a SQL expression for each row's frequency weight.
    """
    grouped = df.dropna(subset=columns).groupBy(*columns)
    counts_df = materialize(grouped.agg(F.expr(f"sum({stands_for}) AS n")), "counts")
    return counts_df.withColumn(
        "volume_share", F.col("n") / counts_df.agg(F.sum("n")).scalar()
    )


def count_distinct_per_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the number ``n`` of distinct non-null values in ``column`` for each non-null ``key``."""
    return df.dropna(subset=key).groupBy(key).agg(F.count_distinct(column).alias("n"))


def profile_cardinality(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return a single-row summary of the one-to-many cardinality from ``key`` to ``column``."""
    return count_distinct_per_key(df, key, column).selectExpr(
        "count(*) AS n_keys",
        "max(n) AS max_count",
        "avg(n) AS mean_count",
        "count_if(n > 1) AS n_multiple",
        "try_divide(count_if(n > 1), count(*)) AS share_multiple",
    )


def compute_set_overlap(sets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the Venn diagram regions of single-column DataFrames, including empty regions.

    Each row has an ``in_<name>`` flag per set, the count ``n`` of distinct non-null values that
    belong to exactly the flagged sets, and their percentage ``pct`` of the union.
    """
    member_dfs = {name: df.toDF("member").dropna() for name, df in sets.items()}
    regions = []
    for flags in product((True, False), repeat=len(sets)):
        if any(flags):
            membership = dict(zip(sets, flags, strict=True))
            predicate = " AND ".join(
                f"({quoted(name)} > 0) = {membership[name]}" for name in sets
            )
            flag_cols = [
                F.lit(flag).alias(f"in_{name}") for name, flag in membership.items()
            ]
            regions.append(
                F.struct(*flag_cols, F.count_if(F.expr(predicate)).alias("n"))
            )
    return (
        count_rows_per_key(member_dfs, ["member"])
        .agg(F.array(*regions).alias("regions"), F.count("*").alias("n_union"))
        .selectExpr("inline(regions)", "n_union")
        .withColumn("pct", F.expr("try_divide(100 * n, n_union)"))
        .drop("n_union")
    )
