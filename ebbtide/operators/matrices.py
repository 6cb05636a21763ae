"""Distributed matrix operations for work that would otherwise need thousands of SQL expressions."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

type Shape = tuple[int, ...]


def sum_over_batches(
    df: DataFrame, aggregate_batch: Callable[[np.ndarray], np.ndarray], shape: Shape
) -> np.ndarray:
    """Sum ``aggregate_batch(batch)`` over all Arrow batches of a numeric DataFrame.

    Nulls are passed as NaN. Each task emits one array of ``shape`` and Spark sums the arrays
    element-wise, so the size of the collected result is independent of the row and task counts.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            columns = [
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            ]
            total += aggregate_batch(np.array(columns, dtype=float).T)
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": total.ravel()[nonzero_indices]}
        )

    cell_sums = (
        df.toDF(*(f"x{index}" for index in range(len(df.columns))))
        .mapInArrow(compute_partial_sums, "cell bigint, amount double")
        .groupBy("cell")
        .agg(F.sum("amount").alias("amount"))
        .toArrow()
    )
    totals = np.zeros(math.prod(shape))
    totals[cell_sums["cell"].to_numpy()] = cell_sums["amount"].to_numpy()
    return totals.reshape(shape)


def sum_arrays_over_batches(
    df: DataFrame,
    aggregate_batch: Callable[[np.ndarray], Iterable[np.ndarray]],
    shapes: Sequence[Shape],
) -> list[np.ndarray]:
    """Run ``sum_over_batches`` for several arrays of different shapes in a single pass."""
    end_offsets = np.cumsum([math.prod(shape) for shape in shapes])

    def aggregate_flat(batch: np.ndarray) -> np.ndarray:
        return np.concatenate([np.ravel(summary) for summary in aggregate_batch(batch)])

    totals = np.split(
        sum_over_batches(df, aggregate_flat, (int(end_offsets[-1]),)), end_offsets[:-1]
    )
    return [total.reshape(shape) for total, shape in zip(totals, shapes, strict=True)]


def map_batches(
    func: Callable[[np.ndarray], np.ndarray], input_exprs: Sequence[str]
) -> Column:
    """Apply ``func`` to each batch matrix of SQL ``input_exprs``, giving a double array per row."""

    def apply(list_array: pa.Array) -> pa.Array:
        result = func(
            list_array.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(list_array), -1)
        )
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return F.arrow_udf(apply, "array<double>")(
        F.expr(f"array({', '.join(input_exprs)})")
    )
