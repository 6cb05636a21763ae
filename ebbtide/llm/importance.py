"""Select documents similar to a target dataset by importance resampling on hashed n-grams.

The corpus and the target are each modelled as a distribution over hash buckets of word n-grams. A
document's weight is its log-likelihood ratio under the two. Taking the top weights after adding
Gumbel noise samples without replacement in proportion to the likelihood ratio (Xie, Santurkar, Ma
and Liang, 2023).

Processing is vectorized per batch. Texts are concatenated into one sentinel-delimited string,
tokenized with a single regular expression, and their n-grams are hashed as arrays. N-grams that
cross a sentinel are masked out before counting.
"""

import math
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.arrays import map_texts, iter_text_slices, to_struct_array
from ebbtide.llm.rows import (
    materialize_lookup_table,
    pack_rows,
    row_key,
    store,
    unpack_rows,
)
from ebbtide.operators.ordered import with_positions
from ebbtide.session import map_concurrently

# Logarithms are stored as fixed-point thousandths so that sums do not depend on summation order.
LOG_SCALE = 1000

# A-Z are lowercased before tokenizing, so an uppercase sentinel cannot collide with a word.
_SENTINEL = b"A"
_WORD_OR_SENTINEL = re.compile(rb"[A0-9a-z\x80-\xff]+")

_WEIGHTS_SCHEMA = "n_words long, n_features long, weight long"


@dataclass(frozen=True)
class ImportanceModel:
    """Scaled log-likelihood ratios (``gains``) per bucket of n-grams of 1 to ``longest`` words."""

    gains: np.ndarray
    longest: int

    def weights(self) -> Column:
        """Return a struct of ``n_words``, ``n_features`` and total ``weight`` for ``text``."""
        log_ratios, max_n = self.gains, self.longest

        def compute_weights(texts: pa.Array) -> pa.Array:
            ngram_counts, weight = [], np.zeros(len(texts))
            for row_indexes, buckets in hash_ngrams(texts, max_n, len(log_ratios)):
                ngram_counts.append(np.bincount(row_indexes, minlength=len(texts)))
                weight += np.bincount(row_indexes, log_ratios[buckets], len(texts))
            return to_struct_array(
                n_words=ngram_counts[0],
                n_features=sum(ngram_counts),
                weight=weight.astype(int),
            )

        return map_texts(compute_weights, _WEIGHTS_SCHEMA)

    def draw(
        self, docs: DataFrame, percent: int, min_words: int = 20, seed: int = 42
    ) -> DataFrame:
        """Score every row, and rank the top ``percent`` of those with at least ``min_words``.

        Returns ``doc_id``, ``text_hash``, the fields of ``weights``, the ``score`` (weight plus
        deterministic noise from the seed and id), and a 1-based ``rank`` that is null for unsampled
        rows. The sample size is rounded down, and ties are broken by the smaller id.

        Null or empty text has no features and weight 0, and long texts are not truncated. A null id
        gets the same noise as an empty id and sorts first. Duplicate rows are ranked separately.
        Other columns are ignored. Empty input produces no rows.
        """
        weighted = docs.select(row_key().alias("key"), self.weights().alias("weights"))
        weighted = weighted.select("key.*", "weights.*")
        scored = store(
            weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed)),
            "scores",
        )
        is_eligible = F.col("n_words") >= min_words
        candidates = scored.filter(is_eligible).withColumn("deficit", -F.col("score"))
        rank = F.expr(
            f"IF(position < {percent} * group_size div 100, position + 1, NULL) AS rank"
        )
        ranked = with_positions(candidates, [], ["deficit", "doc_id", "text_hash"])
        return ranked.select(*scored.columns, rank).unionByName(
            scored.filter(~is_eligible), allowMissingColumns=True
        )

    def resample(
        self, docs: DataFrame, percent: int, min_words: int = 20, seed: int = 42
    ) -> DataFrame:
        """Return the full rows sampled by ``draw``. Duplicates are kept or dropped together."""
        sampled = self.draw(docs, percent, min_words, seed).dropna(subset="rank")
        keys = sampled.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
        return unpack_rows(
            pack_rows(docs, key=row_key()).join(
                materialize_lookup_table(keys, "drawn"), "key", "semi"
            )
        )


def fit_importance(
    docs: DataFrame, target: DataFrame, n_buckets: int = 10_000, max_n: int = 3
) -> ImportanceModel:
    """Fit an importance model on the ``text`` n-gram frequencies of the corpus and the target.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. Bucket
    counts use add-one smoothing on both sides, so either DataFrame may be empty.
    """
    corpus_counts, target_counts = map_concurrently(
        docs.sparkSession,
        lambda df: _smoothed_bucket_counts(df, n_buckets, max_n),
        (docs, target),
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    log_ratios = [math.floor(LOG_SCALE * math.log(ratio)) for ratio in ratios]
    return ImportanceModel(np.array(log_ratios, float), max_n)


def compute_kl_divergences(
    selections: Mapping[str, DataFrame],
    target: DataFrame,
    n_buckets: int = 10_000,
    max_n: int = 3,
) -> dict[str, float]:
    """Compute the n-gram Kullback-Leibler divergence KL(target || selection), in nats.

    The lower a sample's divergence relative to the full corpus, the better it matches the target,
    so sampling rates and seeds can be compared before training. N-grams are counted as in
    ``fit_importance``, without sampling or truncation. A DataFrame that is empty or has no words
    is treated as a uniform distribution over the buckets.
    """

    def compute_distribution(df: DataFrame) -> np.ndarray:
        counts = _smoothed_bucket_counts(df, n_buckets, max_n)
        return counts / counts.sum()

    target_probs, *selection_probs = map_concurrently(
        target.sparkSession, compute_distribution, [target, *selections.values()]
    )
    divergences = (
        float(target_probs @ np.log(target_probs / probs)) for probs in selection_probs
    )
    return dict(zip(selections, divergences, strict=True))


def hash_ngrams(
    texts: pa.Array, max_n: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indexes and buckets of all word n-grams, for each n from 1 to ``max_n``.

    The bucket is the CRC-32 of the space-joined words, modulo ``n_buckets``.
    """
    lowercased = map(bytes.lower, texts.cast(pa.binary()).to_pylist())
    words = _WORD_OR_SENTINEL.findall((b" %s " % _SENTINEL).join(lowercased))
    checksums = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    is_word = (lengths > 1) | (checksums != zlib.crc32(_SENTINEL))
    # Starting word offset of each text after the first.
    offsets = np.flatnonzero(~is_word) - np.arange(len(texts) - 1)
    checksums = checksums[is_word]
    lengths = lengths[is_word]
    row_indexes = np.searchsorted(offsets, np.arange(len(lengths)), side="right")

    unique_lengths, length_indexes = np.unique(lengths, return_inverse=True)
    shift_tables = np.array(
        [_crc32_shift_table(length + 1) for length in unique_lengths.tolist()],
        np.uint32,
    ).ravel()
    space_crcs = [
        _crc32_shift(zlib.crc32(b" "), length) for length in unique_lengths.tolist()
    ]
    space_prefixed_crcs = checksums ^ np.array(space_crcs, np.uint32)[length_indexes]
    ngram_crcs = checksums
    yield row_indexes, ngram_crcs % n_buckets
    for prefix_len in range(1, max_n):
        table_offsets = 1024 * length_indexes[prefix_len:]
        prefix_crcs = ngram_crcs[:-1]
        ngram_crcs = space_prefixed_crcs[prefix_len:].copy()
        for byte in range(4):
            ngram_crcs ^= shift_tables[
                table_offsets + 256 * byte + (prefix_crcs >> 8 * byte & 255)
            ]
        is_same_row = row_indexes[prefix_len:] == row_indexes[:-prefix_len]
        yield row_indexes[prefix_len:][is_same_row], ngram_crcs[is_same_row] % n_buckets


def _crc32_shift(checksum: int, length: int) -> int:
    """Shift a prefix's CRC-32 so it can be combined by XOR with a ``length``-byte suffix's CRC."""
    return zlib.crc32(bytes(length), checksum) ^ zlib.crc32(bytes(length))


def _crc32_shift_table(length: int) -> np.ndarray:
    """Build a 4 x 256 per-byte lookup table for ``_crc32_shift``, which is linear in the bits."""
    shifted_bits = np.array(
        [_crc32_shift(1 << bit, length) for bit in range(32)], np.uint32
    ).reshape(4, 1, 8)
    has_bit = (
        np.arange(256, dtype=np.uint32)[:, None] >> np.arange(8, dtype=np.uint32) & 1
    )
    return np.bitwise_xor.reduce(shifted_bits * has_bit, axis=2)


def _smoothed_bucket_counts(docs: DataFrame, n_buckets: int, max_n: int) -> np.ndarray:
    """Count n-grams per bucket with add-one smoothing. Tasks emit at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch["text"])
        ):
            for _, buckets in hash_ngrams(texts, max_n, n_buckets):
                counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), n_buckets) + 1.0


def _gumbel_noise(seed: int) -> Column:
    """Generate Gumbel noise in thousandths from the first 32 bits of a hash of the seed and id."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(digest.substr(1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-LOG_SCALE * F.log(-F.log(uniform)))
