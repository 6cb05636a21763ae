"""An exact similarity self-join in the metric space of sets under the Jaccard distance.

A *region* is a partition of sets to compare: either all pairs, or only the pairs across its two
*sides*. A region that is too large for one task is split into the Voronoi cells of a few pivots.
Each cell becomes a region, and so does each pair of cells, restricted by the triangle inequality
to the sets in the other cell's window (Jacox and Samet, 2008). This repeats until every region
fits in a task, where the recursion continues in memory. Each pair is compared in at most one
region.

Two techniques limit skew from large clusters of near-duplicates. An oversized cell is salted into
*blocks*, which are then paired like cells. The sets within half a radius of a pivot, its *core*,
all link with one another, so their links are counted without pairwise comparison.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.arrays import RaggedArray
from ebbtide.llm.jaccard_space import JaccardSpace, merge_groups
from ebbtide.llm.rows import store

# Maximum load per task. A set adds one unit of load per ``ELEMENTS_PER_SET`` elements.
TASK_CAPACITY = 1024
ELEMENTS_PER_SET = 1024
MAX_PIVOTS = 8

# A set is compared with the sets whose side is the negation of its own.
_BOTH, _LEFT, _RIGHT = 0, 1, -1
_MEMBER_COLUMNS = ("set_id", "copies", "load", "elements")


def metric_join(
    members: DataFrame, threshold: Fraction, capacity: int = TASK_CAPACITY
) -> DataFrame:
    """Link the sets of each region whose Jaccard similarity is at least ``threshold``.

    ``members`` has one row per set: its initial ``region``, a unique ``set_id``, its distinct
    ``elements`` and the number of ``copies`` it represents. Matching pairs are never materialised.
    Instead, the (``set_id``, ``root``) rows are edges that span the connected components, and
    summing ``n_links`` over a set's rows gives the total copies of the other sets it links with.
    """
    if capacity < 2 * MAX_PIVOTS:
        raise ValueError(f"capacity must be at least {2 * MAX_PIVOTS}, got {capacity}")
    # Cap each set's load so that a few huge sets still fit in one task and splitting terminates.
    max_load = F.lit(capacity // (2 * MAX_PIVOTS))
    load = F.least(F.ceil(F.size("elements") / ELEMENTS_PER_SET), max_load)
    initial_columns = {
        "region": F.col("region").cast("string"),
        "side": F.lit(_BOTH),
        "load": load,
    }
    members = store(members.withColumns(initial_columns), "sets")
    loads = store(
        members.groupBy("region").agg(F.sum("load").alias("region_load")), "loads"
    )
    regions = members.join(loads, "region")
    small_regions = []
    link_dfs = []
    while True:
        regions = store(regions, "regions")
        fits_task = F.col("region_load") <= capacity
        small_regions.append(regions.filter(fits_task))
        if regions.filter(~fits_task).isEmpty():
            break
        assigned = store(
            _assign_cells(regions.filter(~fits_task), threshold, capacity), "cells"
        )
        cell_stats = store(_compute_cell_stats(assigned, capacity), "cell-sizes")
        link_dfs.append(_build_core_links(assigned, cell_stats))
        regions = _replicate_to_subregions(assigned, cell_stats)

    def join_region(region: pa.Table) -> pa.Table:
        return _join_in_memory(region, threshold)

    by_region = reduce(DataFrame.unionByName, small_regions).groupBy("region")
    link_dfs.append(
        by_region.applyInArrow(join_region, "set_id long, root long, n_links long")
    )
    return store(reduce(DataFrame.unionByName, link_dfs), "links")


def _join_in_memory(region: pa.Table, threshold: Fraction) -> pa.Table:
    space = JaccardSpace(RaggedArray.from_arrow(region["elements"]), threshold)
    ids, sides, copies = (
        region[name].to_numpy() for name in ("set_id", "side", "copies")
    )
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for a, b in space.links(
        np.flatnonzero(sides != _RIGHT), np.flatnonzero(sides != _LEFT)
    ):
        dedup_mask = (sides[a] != _BOTH) | (a < b)
        a, b = a[dedup_mask], b[dedup_mask]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        roots = merge_groups(roots, a, b)
    linked = n_links > 0
    return pa.table(
        {"set_id": ids[linked], "root": ids[roots[linked]], "n_links": n_links[linked]}
    )


def _assign_cells(regions: DataFrame, threshold: Fraction, capacity: int) -> DataFrame:
    """Add each set's ``cell``, whether it is in the ``core``, and its ``windows`` as a bit mask.

    Each region is processed in task-sized slices, with the pivot candidates replicated to each.
    """
    n_slices = F.ceil(F.col("region_load") / capacity)
    set_hash = F.xxhash64("region", "set_id")
    rank = F.row_number().over(Window.partitionBy("region").orderBy(set_hash, "set_id"))
    candidates = (
        regions.withColumn("rank", rank)
        .filter(F.col("rank") <= MAX_PIVOTS)
        .filter(F.col("rank") <= n_slices)
        .withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    )
    sliced = regions.withColumn("slice", F.pmod(set_hash, n_slices))
    schema = regions.select("region", "side", *_MEMBER_COLUMNS).schema

    def assign_slice(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("rank")
        n_candidates = len(rows) - rows["rank"].null_count
        space = JaccardSpace(RaggedArray.from_arrow(rows["elements"]), threshold)
        pivots = space.spread(np.arange(n_candidates))
        distances, _ = space.compare(pivots, np.arange(n_candidates, len(rows)))
        return (
            rows[n_candidates:]
            .select(schema.names)
            .append_column("cell", [distances.argmin(0).astype(np.int32)])
            .append_column("core", [space.in_core(distances.min(0))])
            .append_column(
                "windows", [(1 << np.arange(len(pivots))) @ space.windows(distances)]
            )
        )

    return (
        sliced.unionByName(candidates, allowMissingColumns=True)
        .groupBy("region", "slice")
        .applyInArrow(
            assign_slice, f"{schema.toDDL()}, cell int, core boolean, windows long"
        )
    )


def _compute_cell_stats(assigned: DataFrame, capacity: int) -> DataFrame:
    """Return totals and the number of salted blocks for each cell's core and non-core sets."""
    region_load = F.sum("load").over(Window.partitionBy("region"))
    block_load = F.greatest(F.lit(capacity / 2), region_load / (2 * MAX_PIVOTS))
    return (
        assigned.groupBy("region", "side", "cell", "core")
        .agg(
            F.sum("load").alias("load"),
            F.sum("copies").alias("cell_copies"),
            F.min("set_id").alias("root"),
            F.bit_or("windows").alias("windows"),
        )
        .withColumn("n_blocks", F.ceil(F.col("load") / block_load))
    )


def _build_core_links(assigned: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Return the links within each core, which the triangle inequality alone guarantees."""
    opposite_cores = cell_stats.filter("core").withColumn("side", -F.col("side"))
    own_copies = F.when(F.col("side") == _BOTH, F.col("copies")).otherwise(0)
    return (
        assigned.filter("core")
        .join(opposite_cores, ["region", "side", "cell"])
        .select("set_id", "root", (F.col("cell_copies") - own_copies).alias("n_links"))
    )


def _replicate_to_subregions(assigned: DataFrame, cell_stats: DataFrame) -> DataFrame:
    """Replicate each set to one subregion per pairing of its block with a block it may link to."""
    blocks = cell_stats.withColumns(
        {
            "salt": F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)),
            "load": F.floor(F.col("load") / F.col("n_blocks")),
        }
    ).withColumn("name", F.concat_ws(".", "cell", F.col("core").cast("int"), "salt"))
    block = F.struct(
        "name", "side", "cell", "core", "salt", "n_blocks", "load", "windows"
    )
    layouts = store(
        blocks.groupBy("region").agg(F.collect_list(block).alias("blocks")), "blocks"
    )
    own_block = """filter(blocks, b -> b.side = side AND b.cell = cell AND b.core = core
        AND b.salt = pmod(xxhash64(set_id, region), b.n_blocks))[0]"""
    candidate_blocks = """filter(blocks, b -> b.side = -side
        AND getbit(windows, b.cell) = 1 AND getbit(b.windows, cell) = 1
        AND NOT (core AND b.core AND b.cell = cell))"""
    side = f"""CASE WHEN side != {_BOTH} OR own.name = other.name THEN side
        WHEN own.name < other.name THEN {_LEFT} ELSE {_RIGHT} END"""
    block_pair = (
        f"if(side = {_RIGHT}, array(other.name, own.name), array(own.name, other.name))"
    )
    return (
        assigned.join(layouts, "region")
        .withColumn("own", F.expr(own_block))
        .withColumn("other", F.explode(F.expr(candidate_blocks)))
        .withColumn("side", F.expr(side))
        .select(
            F.concat_ws("/", "region", F.expr(block_pair)).alias("region"),
            "side",
            *_MEMBER_COLUMNS,
            F.expr("own.load + abs(side) * other.load").alias("region_load"),
        )
    )
