"""Data quality checks for tables and their join keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.reshape import union_with_label


class DataCheckError(ValueError):
    """Raised when data violates a constraint that downstream steps rely on."""


def require_columns(frame: DataFrame, columns: Iterable[str], name: str) -> None:
    """Raise ``DataCheckError`` if any of ``columns`` is missing from the table."""
    present = set(frame.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise DataCheckError(f"{name} lacks the columns {missing}")


def require_rows(frame: DataFrame, name: str) -> None:
    """Raise ``DataCheckError`` if the table is empty."""
    if frame.isEmpty():
        raise DataCheckError(f"{name} has no rows")


def require_unique(keys_by_table: Mapping[str, DataFrame]) -> None:
    """Raise ``DataCheckError`` naming each table whose DataFrame of key columns has duplicates.

    All tables are checked in one job that shuffles only hashes. The actual keys are compared
    only in tables with duplicate hashes. An empty table passes.
    """
    hashes = {
        name: keys_df.select(F.xxhash64("*").alias("hash"))
        for name, keys_df in keys_by_table.items()
    }
    candidates = {name: keys_by_table[name] for name in _count_duplicates(hashes)}
    failures = [
        f"{name} repeats its key {candidates[name].columns} in {n_duplicates} rows"
        for name, n_duplicates in _count_duplicates(candidates).items()
    ]
    if failures:
        raise DataCheckError("; ".join(failures))


def _count_duplicates(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the duplicate row count, excluding first occurrences, for each table that has any."""
    if not tables:
        return {}
    counts = {name: grain_violations(df, df.columns) for name, df in tables.items()}
    violations_df = union_with_label(counts, "table").filter("n_violations > 0")
    return {row.table: row.n_violations for row in violations_df.collect()}


def grain_violations(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_violations`` (rows beyond the first per key)."""
    key_counts_df = frame.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return key_counts_df.agg(
        _total(F.col("_rows")).alias("n_rows"),
        _total(F.col("_rows") - 1).alias("n_violations"),
    )


def count_violations(frame: DataFrame, is_violation: Column) -> DataFrame:
    """Return one row with ``n_rows`` and ``n_violations`` (rows where ``is_violation`` is true)."""
    return frame.agg(
        F.count("*").alias("n_rows"), F.count_if(is_violation).alias("n_violations")
    )


def count_rows_per_key(
    frames: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key in any input, with a row count column named after each input.

    This gives the same information as a full outer join, but aggregates hot keys before the shuffle.
    """
    tagged_df = union_with_label(
        dict(enumerate(frame.select(*keys) for frame in frames.values())), "_side"
    )
    count_exprs = (
        F.count_if(F.col("_side") == side).alias(name)
        for side, name in enumerate(frames)
    )
    return tagged_df.groupBy(*keys).agg(*count_exprs)


def profile_lookup_join(frame: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the row counts a left join to ``lookup_df`` would produce.

    ``n_rows`` and ``n_joined`` count input and output rows; ``n_unmatched`` have a null or unknown key.
    """
    counts_df = count_rows_per_key(
        {"_rows": frame, "_matches": lookup_df.dropna(subset=key)}, [key]
    )
    row_count = F.col("_rows")
    match_count = F.col("_matches")
    return counts_df.agg(
        _total(row_count).alias("n_rows"),
        _total(row_count * F.greatest(match_count, F.lit(1))).alias("n_joined"),
        _total(F.when(match_count == 0, row_count)).alias("n_unmatched"),
    )


def count_key_overlap(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: str
) -> DataFrame:
    """Count distinct keys in both tables or only one, for each ``by`` value present in both."""
    in_left = F.col("_left") > 0
    in_right = F.col("_right") > 0
    return (
        count_rows_per_key({"_left": left, "_right": right}, keys)
        .groupBy(by)
        .agg(
            F.count_if(in_left & in_right).alias("n_both"),
            F.count_if(~in_right).alias("n_left_only"),
            F.count_if(~in_left).alias("n_right_only"),
        )
        .filter("n_both + n_left_only > 0 AND n_both + n_right_only > 0")
    )


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))


def content_digest(df: DataFrame) -> tuple[Column, Column]:
    """Return aggregate expressions for the row count and an order-independent checksum."""
    columns = sorted(df.columns)
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    return F.count("*").alias("size"), F.sum(row_hash.cast("decimal(38)")).alias(
        "digest"
    )
