"""Deterministic sampling with an exact sample size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.operators.ordered import bounded_running_totals
from ebbtide.sources.scratch import materialize


def sample_rows(
    df: DataFrame,
    size: int,
    keys: Sequence[str],
    by: Sequence[str] = (),
    seed: int = 42,
) -> DataFrame:
    """Sample ``size`` rows per group uniformly without replacement, or all rows if it has fewer.

    Selects the rows with the lowest seeded hash of their unique ``keys``, so the sample does not
    depend on row order or file layout. Without ``by`` the whole table is one group.

    A first pass buckets the hashes by power of two and finds, per group, the bucket at which the
    cumulative count reaches ``size``. Only rows up to that cutoff are sorted, which is at most
    about twice ``size``.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1)
    if not by:
        return df.orderBy(key_hash, *keys).limit(size)
    hashed_df = df.withColumns(
        {
            "_group": F.struct(*by),
            "_draw": key_hash,
            "_power": F.floor(F.log2(key_hash + 1.0)),
        }
    )
    histogram_df = hashed_df.groupBy("_group", "_power").agg(F.count("*").alias("n"))
    cutoffs_df = (
        bounded_running_totals(histogram_df, ["_group"], ["_power"], ["n"])
        .filter(F.col("cum_n") - F.col("n") < size)
        .groupBy("_group")
        .agg(F.max("_power").alias("_enough"))
    )
    return (
        hashed_df.join(materialize(cutoffs_df, "sample-limits"), "_group")
        .filter("_power <= _enough")
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy(*by).orderBy("_draw", *keys)),
        )
        .filter(F.col("_rank") <= size)
        .select(*df.columns)
    )
