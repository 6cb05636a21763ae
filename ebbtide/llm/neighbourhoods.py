"""Blocking for set similarity joins: group sets so that similar sets share a neighbourhood.

Unrelated texts are all at Jaccard distance 1 from each other and from every pivot, so the
triangle inequality prunes nothing. A metric join therefore has to start from blocks within which
distances vary, and this module finds them.

The element universe is hash-partitioned into *parts*, and a set's elements in one part form one
*signature*. There are more parts than elements in which two similar sets can differ, so such
sets share several signatures (Deng et al., 2015). They still share one after each drops its most
frequent signatures, which filters out boilerplate. A neighbourhood is a connected component of
the sets linked by the remaining signatures.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    run_start_mask,
)
from ebbtide.llm.components import connected_components
from ebbtide.llm.rows import store
from ebbtide.llm.words import mix64

SIZE_CLASS_RATIO = Fraction(3, 2)
PARTS_PER_DIFFERENCE = 1.25
SIGNATURES_PER_BUCKET = 1_000_000
_CHUNK_BYTES = 4 << 20

# ``spare`` is the number of signatures the set may drop in this size class.
_ENTRY_DTYPE = np.dtype(
    [("signature", "i8"), ("digest", "i8"), ("spare", "i4"), ("size_class", "i1")]
)
_ENTRY_SCHEMA = "signature long, digest long, spare int, size_class tinyint"


def hash_sets(sets: RaggedArray) -> np.ndarray:
    """Return a signed 64-bit hash of each set."""
    return sets.sum(sets.values).view(np.int64)


def find_neighbourhoods(
    texts: DataFrame,
    to_sets: Callable[[pa.Array], RaggedArray],
    n_elements: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``digest`` and ``neighbourhood`` of every set that may be similar to another.

    ``to_sets`` converts the only column of ``texts`` to sets of hashes, ``n_elements`` in total.
    """
    expected_signatures = 2 * n_elements * (1 - threshold) / threshold
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        math.ceil(expected_signatures / SIGNATURES_PER_BUCKET), n_partitions
    )

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch.column(0), _CHUNK_BYTES):
                entries = [
                    _compute_signatures(to_sets(text_slice), threshold)
                    for text_slice in iter_text_slices(chunk)
                ]
                yield _bucket_entries(np.concatenate(entries), n_buckets)

    buckets = texts.mapInArrow(
        bucket_signatures, "bucket long, entries binary"
    ).groupBy("bucket")
    shared_entries = store(
        buckets.applyInArrow(_filter_shared_entries, _ENTRY_SCHEMA), "signatures"
    )
    return connected_components(_build_candidate_edges(shared_entries)).toDF(
        "digest", "neighbourhood"
    )


def _compute_signatures(sets: RaggedArray, threshold: Fraction) -> np.ndarray:
    """Compute the signature entries of all non-empty sets.

    The number of parts depends on the size class. Two sets are matched in the class of the smaller
    one, so a set near the lower bound of its class also gets signatures for the class below.
    """
    bounds = _size_class_bounds(threshold)
    numerator, denominator = threshold.as_integer_ratio()
    non_empty = np.flatnonzero(sets.lengths)
    own_classes = np.searchsorted(bounds, sets.lengths[non_empty], "right") - 1
    needs_lower_class = (
        sets.lengths[non_empty] * numerator <= (bounds[own_classes] - 1) * denominator
    )
    sets = sets.take(np.concatenate([non_empty, non_empty[needs_lower_class]]))
    classes = np.concatenate([own_classes, own_classes[needs_lower_class] - 1])

    def max_differences(smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (denominator - numerator) // numerator

    max_sizes = bounds[classes + 1] - 1
    n_parts = (
        np.ceil(max_differences(max_sizes) * PARTS_PER_DIFFERENCE).astype(np.int64) + 3
    )
    signatures = mix64(concat_ranges((classes + 1) << 40, n_parts).view(np.uint64))
    part_indices = (sets.values >> 33).view(np.int64) * np.repeat(
        n_parts, sets.lengths
    ) >> 31
    np.add.at(
        signatures,
        np.repeat(lengths_to_offsets(n_parts)[:-1], sets.lengths) + part_indices,
        sets.values,
    )

    entries = np.empty(len(signatures), _ENTRY_DTYPE)
    entries["signature"] = signatures.view(np.int64)
    entries["digest"] = np.repeat(hash_sets(sets), n_parts)
    entries["spare"] = np.repeat(
        n_parts - max_differences(np.minimum(sets.lengths, max_sizes)) - 1, n_parts
    )
    entries["size_class"] = np.repeat(classes, n_parts)
    return entries


def _size_class_bounds(threshold: Fraction) -> np.ndarray:
    """Return the lower bound of each size class. Similar sets are at most one class apart."""
    ratio = max(SIZE_CLASS_RATIO, 1 / threshold)
    bounds = [1]
    while bounds[-1] < 1 << 31:
        bounds.append(math.ceil(bounds[-1] * ratio))
    return np.array(bounds)


def _bucket_entries(entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Deduplicate a chunk's entries and serialize them into one row per signature bucket.

    Two distinct sets are enough to show that a signature is shared. Any further sets go to
    negative buckets keyed by digest, so that a hot signature does not skew a single bucket.
    """
    order = np.argsort(entries["signature"])
    is_first = run_start_mask(entries["signature"][order])
    repeated = order[~(is_first & np.roll(is_first, -1))]
    repeated = repeated[
        np.lexsort((entries["digest"][repeated], entries["signature"][repeated]))
    ]
    is_first = run_start_mask(entries["signature"][repeated])
    is_distinct = is_first | run_start_mask(entries["digest"][repeated])
    distinct = repeated[is_distinct]
    is_first = is_first[is_distinct]
    overflow = distinct[~(is_first | np.roll(is_first, 1))]

    buckets = entries["signature"] % n_buckets
    buckets[overflow] = -1 - entries["digest"][overflow] % n_buckets
    deduplicated = np.delete(np.arange(len(entries)), repeated[~is_distinct])
    deduplicated = deduplicated[np.argsort(buckets[deduplicated], kind="stable")]
    starts = np.flatnonzero(run_start_mask(buckets[deduplicated]))
    serialized = [
        group.tobytes() for group in np.split(entries[deduplicated], starts)[1:]
    ]
    return pa.record_batch(
        {
            "bucket": buckets[deduplicated[starts]],
            "entries": pa.array(serialized, pa.binary()),
        }
    )


def _filter_shared_entries(bucket: pa.Table) -> pa.Table:
    """Return the entries of one bucket whose signature occurs in more than one set."""
    entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), _ENTRY_DTYPE)
    if bucket["bucket"][0].as_py() >= 0:
        order = np.argsort(entries["signature"])
        is_first = run_start_mask(entries["signature"][order])
        digest_changed = run_start_mask(entries["digest"][order]) & ~is_first
        is_shared = np.logical_or.reduceat(digest_changed, np.flatnonzero(is_first))
        entries = entries[order[is_shared[np.cumsum(is_first) - 1]]]
    return pa.table(
        {name: np.ascontiguousarray(entries[name]) for name in _ENTRY_DTYPE.names}
    )


def _build_candidate_edges(shared_entries: DataFrame) -> DataFrame:
    """Link each set to the minimum digest of each of its less frequent signatures."""
    signature_stats = shared_entries.groupBy("signature").agg(
        F.count("*").alias("frequency"), F.min("digest").alias("holder")
    )
    sorted_by_frequency = F.sort_array(
        F.collect_set(F.struct("frequency", "signature", "holder"))
    )
    prefix_length = F.greatest(F.size("holders") - F.col("spare"), F.lit(0))
    return (
        shared_entries.join(store(signature_stats, "holders"), "signature")
        .groupBy("digest", "size_class", "spare")
        .agg(sorted_by_frequency["holder"].alias("holders"))
        .select(
            "digest", F.explode(F.array_distinct(F.slice("holders", 1, prefix_length)))
        )
    )
