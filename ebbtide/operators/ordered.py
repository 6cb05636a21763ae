"""Order-dependent calculations over groups of any size.

A window function processes each group in a single task, and here a group may be a month, a state
or the whole table. These operators instead range-partition the rows into *blocks* and aggregate
each (group, block). From those few aggregates they derive one *carry* row per (group, block),
holding the state it needs from the other blocks. The window then runs within each block, with the
carry row sorted first.

``order`` lists the columns to sort by, ascending. Tied rows land in the same block, so the sort
key should be (nearly) unique within a group: pre-aggregate equal values, or add a tiebreaker.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbtide.sources.scratch import materialize

_BLOCK = "_block"
_IS_ROW = "_is_row"


def running_totals(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``cum_<amount>`` and the group total ``total_<amount>``."""
    across_blocks, within_block = _block_windows(by, order)
    carry_exprs, result_exprs = {}, {}
    for amount in amounts:
        carry_exprs[amount] = F.coalesce(
            F.sum(amount).over(_preceding_frame(across_blocks)), F.lit(0)
        )
        carry_exprs[f"total_{amount}"] = F.sum(amount).over(
            _unbounded_frame(across_blocks)
        )
        result_exprs[f"cum_{amount}"] = F.sum(amount).over(
            _cumulative_frame(within_block)
        )
        result_exprs[f"total_{amount}"] = F.first(f"total_{amount}").over(
            _cumulative_frame(within_block)
        )
    agg_exprs = {amount: F.sum(amount) for amount in amounts}
    return _blockwise_scan(frame, by, order, agg_exprs, carry_exprs, result_exprs)


def bounded_running_totals(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str | Column],
    amounts: Sequence[str],
) -> DataFrame:
    """Compute ``running_totals`` with a single window, for groups that are known to be small."""
    window = Window.partitionBy(*by).orderBy(*order)
    totals = {}
    for amount in amounts:
        totals[f"cum_{amount}"] = F.sum(amount).over(_cumulative_frame(window))
        totals[f"total_{amount}"] = F.sum(amount).over(_unbounded_frame(window))
    return frame.withColumns(totals)


def with_positions(
    frame: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    counted_df = running_totals(frame.withColumn("_one", F.lit(1)), by, order, ["_one"])
    return (
        counted_df.withColumn("position", F.col("cum__one") - 1)
        .withColumnRenamed("total__one", "group_size")
        .drop("_one", "cum__one")
    )


def with_first_and_next(
    frame: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the group's ``first_value`` and the following row's ``next_value`` of ``order[0]``."""
    across_blocks, within_block = _block_windows(by, order)
    carry_exprs = {
        "first_value": F.min("_lowest").over(_unbounded_frame(across_blocks)),
        "next_value": F.lead("_lowest").over(across_blocks),
    }
    result_exprs = {
        "first_value": F.first("first_value").over(_cumulative_frame(within_block)),
        "next_value": F.coalesce(
            F.lead(order[0]).over(within_block),
            F.first("next_value").over(_cumulative_frame(within_block)),
        ),
    }
    return _blockwise_scan(
        frame, by, order, {"_lowest": F.min(order[0])}, carry_exprs, result_exprs
    )


def fill_forward(
    frame: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value within the group."""
    across_blocks, within_block = _block_windows(by, order)
    agg_exprs, carry_exprs, result_exprs = {}, {}, {}
    for column in columns:
        agg_exprs[column] = F.max_by(
            column, F.when(F.col(column).isNotNull(), F.struct(*order))
        )
        carry_exprs[column] = F.last(column, ignorenulls=True).over(
            _preceding_frame(across_blocks)
        )
        result_exprs[column] = F.last(column, ignorenulls=True).over(
            _cumulative_frame(within_block)
        )
    return _blockwise_scan(frame, by, order, agg_exprs, carry_exprs, result_exprs)


def _blockwise_scan(
    frame: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    agg_exprs: Mapping[str, Column],
    carry_exprs: Mapping[str, Column],
    result_exprs: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each block, derive the carry rows, then evaluate ``result_exprs`` per block."""
    # Range boundaries are sampled, so materialize the blocks to keep them stable across both passes.
    partitioned_df = frame.repartitionByRange(*by, *order).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    blocks_df = materialize(partitioned_df, "blocks")
    carry_df = (
        blocks_df.groupBy(*by, _BLOCK)
        .agg(*(column.alias(name) for name, column in agg_exprs.items()))
        .select(
            *by, _BLOCK, *(column.alias(name) for name, column in carry_exprs.items())
        )
    )
    return (
        blocks_df.withColumn(_IS_ROW, F.lit(True))
        .unionByName(
            carry_df.withColumn(_IS_ROW, F.lit(False)), allowMissingColumns=True
        )
        .repartitionById(max(len(blocks_df.inputFiles()), 1), _BLOCK)
        .withColumns(dict(result_exprs))
        .filter(_IS_ROW)
        .drop(_BLOCK, _IS_ROW)
    )


def _block_windows(
    by: Sequence[str], order: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Return window specs over a group's block aggregates and over the rows of one block."""
    return (
        Window.partitionBy(*by).orderBy(_BLOCK),
        Window.partitionBy(*by, _BLOCK).orderBy(_IS_ROW, *order),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
