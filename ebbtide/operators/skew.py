"""Salted joins for skewed data, where a few keys account for a large share of the rows.

Adaptive query execution splits a skewed partition only by the map tasks that wrote it, and only
above session-dependent thresholds. This module detects hot keys up front and distributes their
rows across several *salts*. Only the matching rows on the other side are replicated, once per salt.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import complex_literal, quoted

SALT = "_salt"

# A key is hot if its row count reaches both this minimum and half the average rows per task.
MIN_HOT_KEY_ROWS = 1000

_SLOTS_PER_TASK = 16
_SALTS_PER_TASK = 8

# Maps each hot key's hash to its number of salts.
type HotKeys = Mapping[int, int]


def hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Find a column's hot keys, including null. Returns at most twice the shuffle partition count.

    A first pass counts rows in a fixed number of hash buckets, which keeps the shuffle minimal.
    A hot key always makes its bucket hot, so per-key counts are computed only for hot buckets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes_df = df.select(F.xxhash64(key).alias("hash"))
    bucket = F.pmod("hash", F.lit(_SLOTS_PER_TASK * num_partitions))
    bucket_sizes = dict(hashes_df.groupBy(bucket).count().collect())
    rows_per_task = sum(bucket_sizes.values()) / num_partitions
    threshold = max(rows_per_task / 2, MIN_HOT_KEY_ROWS)
    if not (
        hot_buckets := [
            index for index, size in bucket_sizes.items() if size >= threshold
        ]
    ):
        return {}
    counts_df = hashes_df.filter(bucket.isin(hot_buckets)).groupBy("hash").count()
    hot_counts = counts_df.filter(F.col("count") >= threshold).collect()
    return {
        key_hash: math.ceil(_SALTS_PER_TASK * size / rows_per_task)
        for key_hash, size in hot_counts
    }


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot_left: HotKeys,
    hot_right: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Compute ``left.join(right, key, how)``, salting each side's hot keys to balance the tasks.

    A key that is hot on both sides is split on the side with more salts. The salt is a hash of the
    whole row, so it is deterministic across task retries. Duplicate rows therefore get the same
    salt: deduplicate first if there may be many.
    """
    hot_right = hot_right or {}
    if how not in ("inner", "left") or (how == "left" and hot_right):
        raise ValueError(
            "only the sides of an inner join and the left of a left join can be dealt"
        )
    hot_left = {
        key_hash: n
        for key_hash, n in hot_left.items()
        if n >= hot_right.get(key_hash, 0)
    }
    hot_right = {
        key_hash: n for key_hash, n in hot_right.items() if key_hash not in hot_left
    }
    if not (hot_left or hot_right):
        return left.join(right, key, how)
    left = _add_salt(left, key, hot_left, hot_right)
    right = _add_salt(right, key, hot_right, hot_left)
    return left.join(right, [key, SALT], how).drop(SALT)


def _add_salt(
    df: DataFrame, key: str, split_keys: HotKeys, replicated_keys: HotKeys
) -> DataFrame:
    key_hash = F.xxhash64(key)

    def get_salt_count(salt_counts: HotKeys) -> Column:
        return complex_literal(dict(salt_counts), "map<string, int>")[
            key_hash.cast("string")
        ]

    row_salt = F.pmod(
        F.xxhash64(*map(quoted, df.columns)), get_salt_count(split_keys)
    ).cast("int")
    salts = (
        F.when(key_hash.isin(list(split_keys)), F.array(row_salt))
        .when(
            key_hash.isin(list(replicated_keys)),
            F.sequence(F.lit(0), get_salt_count(replicated_keys) - 1),
        )
        .otherwise(F.array(F.lit(0)))
    )
    return df.withColumn(SALT, F.explode_outer(salts))
