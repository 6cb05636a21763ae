"""Homomorphic multiset hashing of documents using native column expressions (no Python UDFs).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo a
power of two (Bellare and Micciancio, 1997). A fingerprint therefore depends on paragraph counts but
not on their order, and can be updated incrementally without rereading the rest of the text.

Vector entries are small and zero-centred, so the sum is also a random projection of the paragraph
counts, and two fingerprints can be used to estimate the similarity of their texts. The hash
protects against accidental collisions but is not cryptographically secure.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.rows import pack_rows, unpack_rows


@dataclass(frozen=True)
class MultisetHash:
    """A multiset hash of ``lanes`` sums modulo ``2 ** lane_bits``, stored as signed residues.

    Paragraphs are the non-empty strings left after splitting on the ``separator`` regex. A null or
    empty text has no paragraphs, and its fingerprint is all zeros.
    """

    lanes: int = 128
    lane_bits: int = 32
    separator: str = "\n"

    def __post_init__(self) -> None:
        if self.lanes < 1 or self.lane_bits not in range(12, 61, 4):
            raise ValueError(
                "lanes must be positive, and lane_bits a multiple of 4 from 12 to 60"
            )

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of a text."""

        def add_digest(sums: Column, digest: Column) -> Column:
            def hash_lane(lane: Column) -> Column:
                return 2 * F.shiftright(F.xxhash64(lane, digest), 56) + 1

            return F.transform(sums, lambda total, lane: total + hash_lane(lane))

        paragraphs = F.array_remove(
            F.split(F.coalesce(text, F.lit("")), self.separator), ""
        )
        digests = F.transform(
            paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))
        )
        zeros = F.array_repeat(F.lit(0).cast("long"), self.lanes)
        return F.transform(
            F.aggregate(digests, zeros, add_digest), lambda total: self._residue(total)
        )

    def insert(self, fingerprint: Column | str, paragraphs: Column | str) -> Column:
        """Return the fingerprint after inserting the text ``paragraphs`` at any position."""
        return F.zip_with(
            fingerprint, self.of(paragraphs), lambda a, b: self._residue(a + b)
        )

    def delete(self, fingerprint: Column | str, paragraphs: Column | str) -> Column:
        """Return the fingerprint after removing the text ``paragraphs``."""
        return F.zip_with(
            fingerprint, self.of(paragraphs), lambda a, b: self._residue(a - b)
        )

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the fraction of paragraphs that two texts have in common, from 0 to 1.

        This is the Tanimoto coefficient of the fingerprints, with an error of about
        ``0.5 / sqrt(lanes)``. Equal fingerprints score 1, including those of empty texts.
        Paragraphs must match exactly, so any edit to a single-paragraph text scores about 0.
        """

        def array_sum(terms: Column) -> Column:
            return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

        dot_product = array_sum(F.zip_with(a, b, lambda x, y: x.cast("double") * y))
        squared_distance = array_sum(
            F.zip_with(a, b, lambda x, y: (x - y).cast("double") * (x - y))
        )
        similarity = 1 / (
            1 + F.try_divide(squared_distance, F.greatest(dot_product, F.lit(0.0)))
        )
        return F.when(F.equal_null(a, b), 1.0).otherwise(F.zeroifnull(similarity))

    def to_hex(self, fingerprint: Column | str) -> Column:
        """Encode a fingerprint as lowercase hex, with ``lane_bits / 4`` digits per lane."""
        mask = (1 << self.lane_bits) - 1
        width = self.lane_bits // 4
        digits = F.transform(
            fingerprint, lambda x: F.lpad(F.hex(x.bitwiseAND(mask)), width, "0")
        )
        return F.lower(F.concat_ws("", digits))

    def _residue(self, value: Column) -> Column:
        return F.shiftright(
            F.shiftleft(value, 64 - self.lane_bits), 64 - self.lane_bits
        )


def fingerprint_documents(
    docs: DataFrame, hasher: MultisetHash = MultisetHash(), **other_texts: Column | str
) -> DataFrame:
    """Add the hex ``fingerprint`` of each row's ``text``, and compare it with other text columns.

    Each keyword argument ``name`` specifies another text in the row, such as an earlier version,
    and adds ``<name>_fingerprint`` and the similarity score ``near_<name>``. Rows are processed
    independently without a shuffle, so duplicates and null ids need no special handling. New
    columns overwrite existing ones of the same name. Long texts are not truncated, and empty input
    produces no rows.
    """
    other_sums = {f"{name}_sums": hasher.of(text) for name, text in other_texts.items()}
    output_columns = {"fingerprint": hasher.to_hex("sums")}
    for name in other_texts:
        output_columns[f"{name}_fingerprint"] = hasher.to_hex(f"{name}_sums")
        output_columns[f"near_{name}"] = hasher.likeness("sums", f"{name}_sums")
    return unpack_rows(
        pack_rows(docs, sums=hasher.of("text"), **other_sums), **output_columns
    )
