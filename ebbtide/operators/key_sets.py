"""Semi and anti joins of a large table with a key set, shuffling little more than the matching rows.

The keys are summarised in a fixed-size Bloom filter that is broadcast to every task. Rows that the
filter rejects cannot match and are not shuffled. The remaining rows are joined with the actual
keys, so the result is exact regardless of the false positive rate.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.columns import quoted
from ebbtide.sources.scratch import materialize

# Maximum Bloom filter size in 64-bit words. Each key sets three bits in a single word.
FILTER_WORDS = 1 << 18


@dataclass(frozen=True)
class KeySet:
    """The distinct values of one column. As in a join, null matches nothing."""

    column: str
    keys: DataFrame
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        (column,) = df.columns
        keys_df = materialize(df.distinct(), "keys")
        word_index, mask = _bloom_word_and_mask(column)
        words_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(column, keys_df, materialize(words_df, "key-filter"))

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._filtered(df, passed=True).join(self.keys, self.column, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        false_positives_df = self._filtered(df, passed=True).join(
            self.keys, self.column, "anti"
        )
        return false_positives_df.unionByName(self._filtered(df, passed=False))

    def _filtered(self, df: DataFrame, passed: bool) -> DataFrame:
        word_index, mask = _bloom_word_and_mask(self.column)
        might_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(
            F.broadcast(self.words), might_contain, "semi" if passed else "anti"
        )


def _bloom_word_and_mask(column: str) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bitmask within that word."""
    hash_expr = f"xxhash64({quoted(column)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    return F.expr(f"pmod({hash_expr}, {FILTER_WORDS})"), F.expr(" | ".join(bit_exprs))
