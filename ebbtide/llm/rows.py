"""Helpers for document keys, pass-through columns and materializing intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.session import temporary_conf
from ebbtide.sources.files import resolve_hadoop_path
from ebbtide.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 16 << 20

_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def row_key() -> Column:
    """Return a document's join key: a struct of ``doc_id`` and ``text_hash``.

    Results are joined back on this key, so a row with a null or non-unique id still gets the
    result for its own text. Rows that match on both fields are duplicates of one document.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Compute ``columns`` and nest the input in a ``row`` struct to avoid name collisions."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, overwriting columns of the same name."""
    row = F.col("row")
    for name, column in results.items():
        row = row.withField(name, column)
    return packed.select(row.alias("row")).select("row.*")


def store(frame: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate table in the shared scratch directory.

    Skew join optimization is forced during the write, and shuffle files are cleaned up afterwards.
    """
    with temporary_conf(frame.sparkSession, _MATERIALIZE_CONF):
        return materialize(frame, label)


def materialize_lookup_table(frame: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table, with a broadcast hint if within ``BROADCAST_THRESHOLD_BYTES``.

    Larger tables use a shuffle join. The table must have a unique key: such a key takes up space
    under any compression, so the file size also bounds the row count.
    """
    materialized = store(frame, label)
    file_system, file_path = resolve_hadoop_path(
        frame.sparkSession, materialized.inputFiles()[0]
    )
    n_bytes = file_system.getContentSummary(file_path.getParent()).getLength()
    return (
        F.broadcast(materialized)
        if n_bytes <= BROADCAST_THRESHOLD_BYTES
        else materialized
    )
