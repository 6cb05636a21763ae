"""Pair each document with the next one, without a global sort or window over the texts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.rows import store
from ebbtide.operators.ordered import with_first_and_next

# Ids that differ only in this many low bits form a run, which is one window partition.
RUN_BITS = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with the ``next_text`` in descending id order.

    The order wraps around from the last row to the first, so a single row is paired with itself.
    A null text is treated as empty. Rows that share an id, including duplicates, are ordered by
    text. A row with a null id is excluded from the order: it is never the next row, and its next
    text is empty. Other columns are ignored, and an empty input returns no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with_sort_key = texts.dropna(subset="doc_id").withColumn(
        "place", F.bitwise_not("doc_id")
    )
    runs = with_sort_key.withColumn("run", F.shiftright("place", RUN_BITS))
    # Copy the first text of the next run into each run, so that lead() works across the boundary.
    run_starts = store(runs.groupBy("run").agg(F.min("place").alias("place")), "runs")
    next_run_starts = with_first_and_next(run_starts, [], ["place"]).select(
        "run", F.coalesce("next_value", "first_value").alias("place")
    )
    boundary_rows = with_sort_key.join(
        store(next_run_starts, "borrowed"), "place"
    ).withColumn("guest", F.lit(True))
    run_window = Window.partitionBy("run").orderBy("guest", "place", "text")
    return (
        runs.withColumn("guest", F.lit(False))
        .unionByName(boundary_rows)
        .withColumn("next_text", F.lead("text").over(run_window))
        .filter(~F.col("guest"))
        .select("doc_id", "text", "next_text")
        .unionByName(texts.filter("doc_id IS NULL").withColumn("next_text", F.lit("")))
    )
