"""Test helpers for running DuckDB queries and comparing tables regardless of row order."""

import re
from collections.abc import Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ebbtide.sources.sql import LABELLED_SCORES_CTE


def run_sql(
    sql: str, data_dir: str, views: Mapping[str, pa.Table] | None = None
) -> pa.Table:
    """Run a DuckDB query against ``views`` and the Parquet tables it references in ``data_dir``."""
    tokens = set(re.findall(r"\w+", sql))
    paths = [path for path in Path(data_dir).glob("*.parquet") if path.stem in tokens]
    tables = {path.stem: pq.read_table(path) for path in paths}
    with duckdb.connect() as connection:
        for name, table in {**tables, **(views or {})}.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_pandas(table: DataFrame | pa.Table, *keys: str) -> pd.DataFrame:
    """Convert a small table to a pandas DataFrame sorted by ``keys``."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return table.to_pandas().sort_values(list(keys), ignore_index=True)


def load_labelled_rows(data_dir: str, where: str = "true") -> pd.DataFrame:
    """Load the earliest score and label for each cohort and seller, without using Spark."""
    table = run_sql(
        f"WITH {LABELLED_SCORES_CTE} SELECT * FROM labelled WHERE {where}", data_dir
    )
    return to_pandas(table, "cohort", "seller_id")


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute AUC over all positive-negative pairs; missing scores rank lowest."""
    labels = np.asarray(labels)
    scores = np.nan_to_num(np.asarray(scores, float), nan=-1e18)
    concordance = np.sign(np.subtract.outer(scores[labels == 1], scores[labels == 0]))
    return float((concordance.mean() + 1) / 2) if concordance.size else 0.0


def baseline_auc(pdf):
    """Return the minimum acceptable AUC: that of the best known single feature, minus a margin."""
    recency = pdf.ord_recency_m9.where(np.isfinite(pdf.ord_recency_m9))
    return pairwise_auc(pdf.target_churn, recency) - 0.05


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    relative: float = 1e-9,
    absolute: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows; tolerances apply only to floating-point values."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.type == right.type, f"{name}: {left.type} != {right.type}"
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(left.to_numpy(), right.to_numpy(), relative, absolute)
        else:
            is_equal = pc.equal(left, right).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~is_equal & ~pc.and_(left.is_null(), right.is_null()).to_numpy()
        )
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first {left[mismatches[0]]} != {right[mismatches[0]]} "
            f"in {actual.slice(mismatches[0], 1).to_pylist()}"
        )


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    """Sort rows into a canonical order, using floating-point columns as the last sort keys."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        pa.field(
            name, pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        )
        for name, data_type in zip(table.schema.names, table.schema.types, strict=True)
    ]
    sort_keys = sorted(fields, key=lambda field: pa.types.is_floating(field.type))
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_keys]
    )
