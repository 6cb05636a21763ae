"""Distributed connected components using DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.rows import materialize_lookup_table, store

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with the smallest node in its ``component``.

    ``edges`` has two integer columns; direction, duplicates and self-loops are ignored. In each
    iteration, a node takes the minimum of itself and its neighbours as its parent, and edges are
    rewired to their endpoints' parents, until only star graphs remain (Liu and Tarjan, 2019). The
    iteration count is roughly logarithmic in the length of the longest path. To handle skew,
    parents are aggregated before the shuffle and joined from a materialized table, which spreads a
    high-degree node across tasks. The graph is usually much smaller than its source data, so the
    partition count is based on the number of edges.
    """
    edges = store(_orient_edges(edges.toDF("a", "b"), F.col("a"), F.col("b")), "edges")
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(edges.count() // EDGES_PER_TASK, parallelism)
    while True:
        nodes = materialize_lookup_table(
            _find_parents(edges).coalesce(n_partitions), "parents"
        )
        if nodes.filter("unsettled").isEmpty():
            return nodes.select("node", F.col("parent").alias("component"))
        for endpoint in ("high", "low"):
            edges = edges.join(
                nodes.select("node", "parent").toDF(endpoint, f"{endpoint}_parent"),
                endpoint,
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        edges = store(
            _orient_edges(edges, new_high, F.col("low_parent")).coalesce(n_partitions),
            "edges",
        )


def _orient_edges(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    oriented = edges.filter(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    )
    return oriented.distinct()


def _find_parents(edges: DataFrame) -> DataFrame:
    """Find each node's parent. In a star, a node is its own parent or has no other neighbour."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("parent"),
        ((F.min("low") < F.col("node")) & (F.count("*") > 1)).alias("unsettled"),
    )
