"""General-purpose helpers for building column expressions."""

import json
import math
from functools import reduce
from operator import add
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str | None) -> str:
    """Return SQL for a string or null, hex-encoding the text so that it needs no escaping."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"


def complex_literal(value: Any, data_type: str) -> Column:
    """Build a nested array, map or struct literal in one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def finite_or_null(column: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = as_column(column)
    return F.when(F.abs(column) < math.inf, column)


def bucket_index(
    value: Column | str, cut_points: Column, max_cut_points: int
) -> Column:
    """Return the index of the value's right-closed bucket, or null for a null value.

    The index is the number of cut points strictly below the value, checking at most
    ``max_cut_points``. The comparisons are unrolled because a higher-order function over the
    array would disable whole-stage codegen.
    """
    value = as_column(value)
    below_flags = [
        F.when(F.get(cut_points, index) < value, 1).otherwise(0)
        for index in range(max_cut_points)
    ]
    return F.when(value.isNotNull(), reduce(add, below_flags, F.lit(0)))


def divergence_term(p: Column, q: Column) -> Column:
    """Return one bin's contribution to a population stability index or information value.

    ``p`` and ``q`` are the bin's shares of the two distributions.
    """
    return (p - q) * F.log(F.try_divide(p, q))


def floor_zero_share(share: Column, epsilon: float) -> Column:
    """Replace a share of exactly zero with ``epsilon`` so that its logarithm is defined."""
    return F.when(share == 0, epsilon).otherwise(share)
