"""Sparse SimHash fingerprints of lines, built from native column expressions (no Python UDFs).

Each SimHash bit is the majority vote of that bit across a text's feature hashes, so similar texts
differ in few bits (Charikar, 2002). However, if every feature contributes to every bit, changing
one word in twenty flips a tenth of the bits, and no block wide enough to be a join key stays
intact. This module therefore uses a sparse projection (Li, Hastie and Church, 2006): each 64-bit
block is computed from the three features whose hashes follow the block's point on the hash ring.
An edit changes only the blocks that its features contribute to.

The features are the character n-grams around each space and at both ends of the line. A typo
changes about as many of these as it would word features, but unrelated lines share far fewer.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 64

# Number of characters a feature takes from the word on each side of a boundary.
REACH = 3

# Spark interprets lambdas, so a line's first features are unrolled to benefit from codegen. They
# are grouped into batches so that shorter lines can skip the ones they do not need.
_MAX_UNROLLED = 96
_RUN = 8


def block_points(n_blocks: int) -> list[int]:
    """Return one point per block, evenly spaced over the signed 64-bit hash range."""
    return [
        ((2 * block + 1) << 63) // n_blocks - (1 << 63) for block in range(n_blocks)
    ]


def simhash(
    df: DataFrame, keep_cols: Sequence[str], words_col: str, n_blocks: int
) -> DataFrame:
    """Return ``keep_cols`` and the ``fingerprint`` (an array of blocks) of ``words_col``.

    The word arrays must be non-empty. A single-word line has only two features, so 0 is used as
    the third hash in the majority vote.
    """
    points = [f"{point}L" for point in block_points(n_blocks)]
    start_exprs = [
        f"int(array_position(marked, {point})) - {block + 1} AS start{block}"
        for block, point in enumerate(points)
    ]
    majority_template = (
        "(ring[{0}] & ring[{0} + 1]) | (ring[{0} + 2] & (ring[{0}] | ring[{0} + 1]))"
    )
    blocks_sql = ", ".join(
        majority_template.format(f"start{block}") for block in range(n_blocks)
    )
    return (
        df.selectExpr(
            *keep_cols,
            f"sort_array(array_distinct({_feature_hashes_sql(words_col)})) AS hashes",
        )
        .selectExpr(
            *keep_cols,
            f"sort_array(hashes || array({', '.join(points)})) AS marked",
            "hashes || array_repeat(0L, 3 - size(hashes)) || slice(hashes, 1, 3) AS ring",
        )
        .selectExpr(*keep_cols, "ring", *start_exprs)
        .selectExpr(*keep_cols, f"array({blocks_sql}) AS fingerprint")
    )


def _feature_hashes_sql(words_col: str) -> str:
    """Build SQL that hashes the boundary n-grams before each word and after the last word."""
    hash_boundary = (
        f"xxhash64(substring({{}}, -{REACH}), substring({{}}, 1, {REACH}))".format
    )
    padded_words = ["''", *(f"get({words_col}, {i})" for i in range(_MAX_UNROLLED))]
    batches = [
        ", ".join(batch)
        for batch in batched(map(hash_boundary, padded_words, padded_words[1:]), _RUN)
    ]
    tail_slices = (
        f"slice({words_col}, {_MAX_UNROLLED + shift}, size({words_col}))"
        for shift in (0, 1)
    )
    parts = [f"array({batch})" for batch in batches]
    parts.append(
        f"zip_with({', '.join(tail_slices)}, (a, b) -> {hash_boundary('a', 'b')})"
    )
    guarded_parts = (
        f"IF(size({words_col}) < {n * _RUN}, array(), {part})"
        for n, part in enumerate(parts)
    )
    return f"slice(concat({', '.join(guarded_parts)}), 1, size({words_col}) + 1)"


def hamming_distance(a: str, b: str, n_blocks: int) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.expr(
        " + ".join(f"bit_count({a}[{n}] ^ {b}[{n}])" for n in range(n_blocks))
    )
