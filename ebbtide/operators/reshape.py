"""Reshaping between wide and long formats, and bulk column transformations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType
from pyspark.sql.pandas.types import to_arrow_schema

from ebbtide.functions.columns import complex_literal, finite_or_null, quoted


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that no Python task is needed."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[Any, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's key as a leading column named ``label_col``."""
    return union_all(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def text_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the string columns among ``columns``."""
    dtypes = dict(df.dtypes)
    return [column for column in columns if dtypes[column] == "string"]


def numeric_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the numeric columns among ``columns``."""
    numeric_names = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    return [column for column in columns if column in numeric_names]


def transform_columns(
    df: DataFrame, columns: Iterable[str], template: str
) -> DataFrame:
    """Apply the SQL ``template`` to each of ``columns``, with ``{0}`` as the column placeholder."""
    selected = set(columns)
    return df.selectExpr(
        *(
            (
                f"{template.format(quoted(name))} AS {quoted(name)}"
                if name in selected
                else quoted(name)
            )
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, since Spark aggregates treat NaN as a value."""
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return transform_columns(df, double_cols, "nanvl({0}, NULL)")


def cast_numeric_to_double(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the numeric columns among ``columns`` to double."""
    return transform_columns(df, numeric_columns(df, columns), "CAST({0} AS double)")


def with_prefix(df: DataFrame, prefix: str, exclude: Sequence[str]) -> DataFrame:
    """Prefix the names of all columns except those in ``exclude``."""
    return df.toDF(*(name if name in exclude else prefix + name for name in df.columns))


def double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)")


def melt(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_cols``, ``slot`` and ``value``.

    NaN and infinite values become null. The slot is the column's index in ``columns``, which is
    much cheaper to sort and shuffle than a name. ``slot_name`` restores the name after aggregation.
    """
    long_df = df.select(
        *id_cols, F.posexplode(double_array(columns)).alias("slot", "value")
    )
    return long_df.withColumn("value", finite_or_null("value"))


def slot_name(columns: Sequence[str]) -> Column:
    """Map a ``slot`` index from ``melt`` back to its column name."""
    return F.get(complex_literal(list(columns), "array<string>"), "slot")


def melt_text(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot string columns into rows of ``id_cols``, ``feature`` (column name) and ``value``."""
    values = F.array(*columns).cast("array<string>")
    long_df = df.select(*id_cols, F.posexplode(values).alias("slot", "value"))
    return long_df.withColumn("slot", slot_name(columns)).withColumnRenamed(
        "slot", "feature"
    )
