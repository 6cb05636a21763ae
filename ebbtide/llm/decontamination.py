"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are both fingerprinted by the minimum k-gram hash in each window of
words (Schleimer, Wilkerson and Aiken, 2003). The selection depends only on the window's content, so
a window shared by a document and an item yields the same fingerprint at the same offset in both.
The two sides are joined on fingerprint, and each hit is extended over the surrounding words to
verify that a full window matches.

A fixed-size Bloom filter removes most training fingerprints before the join. It has no false
negatives, so results are correct for a benchmark of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.llm.arrays import (
    RaggedArray,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from ebbtide.llm.rows import (
    materialize_lookup_table,
    pack_rows,
    row_key,
    store,
    unpack_rows,
)
from ebbtide.llm.words import NON_ALPHANUMERIC, hash_words, ngrams

BLOOM_FILTER_CELLS = 1 << 20

# ``before`` and ``after`` hold the context words on each side of the k-gram, nearest first.
_WINNOWED_SCHEMA = """n_words long, marks array<struct<
    fingerprint: long, start: long, stop: long, before: array<long>, after: array<long>>>"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds that define when overlap with a benchmark counts as contamination.

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased, and words
    are compared by 64-bit hash. A window is ``window`` consecutive words of a benchmark item, or
    the entire item if it is shorter. A document word is a hit if it falls within a matching window,
    and a document is contaminated if at least one in ``words_per_hit`` of its words is a hit.
    """

    window: int = 13
    words_per_hit: int = 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Compute each input row's overlap with the benchmark items (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, the sorted ``item_ids`` with a
    matching window, and the matched ``spans`` as disjoint word ranges [``start``, ``stop``).

    Null text on either side has no words. Duplicate documents each get an output row, while
    duplicate items count once. An item with a null id still matches but is omitted from
    ``item_ids``. Other columns are ignored, and long texts are not truncated. An empty benchmark
    matches nothing, and an empty ``docs`` produces no rows.
    """
    return _compute_overlaps(docs, benchmark, rule).select(
        "key.doc_id", "n_words", "n_hit", "contaminated", "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    contaminated_keys = (
        _compute_overlaps(docs, benchmark, rule)
        .filter("contaminated")
        .select("key")
        .distinct()
    )
    rows = pack_rows(docs, key=row_key())
    return unpack_rows(
        rows.join(
            materialize_lookup_table(contaminated_keys, "contaminated"),
            "key",
            "left_anti",
        )
    )


def winnow(grams: RaggedArray, width: int) -> np.ndarray:
    """Return the indexes of the leftmost minima of each row's sliding windows of size ``width``."""
    n_windows = max(len(grams.values) - width + 1, 0)
    min_values = grams.values[:n_windows].copy()
    min_offsets = np.zeros(n_windows, np.int32)
    for shift in range(1, width):
        values = grams.values[shift : shift + n_windows]
        np.maximum(
            min_offsets, (values < min_values) * np.int32(shift), out=min_offsets
        )
        np.minimum(min_values, values, out=min_values)
    starts = concat_ranges(grams.offsets[:-1], np.maximum(grams.lengths - width + 1, 0))
    selected = starts + min_offsets[starts]
    return selected[run_start_mask(selected)]


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    items = benchmark.select(
        "item_id", _winnow_items(rule.window).alias("winnowed")
    ).select(
        "item_id",
        F.least("winnowed.n_words", F.lit(rule.window)).alias("window"),
        F.explode("winnowed.marks").alias("test"),
    )
    items = store(items.distinct(), "benchmark-fingerprints")
    winnowed = docs.select(
        row_key().alias("key"), _winnow_docs(items, rule.window).alias("w")
    )
    winnowed = store(winnowed.select("key", "w.*"), "document-fingerprints")

    doc_fingerprints = winnowed.select(
        "key", F.explode("marks").alias("train")
    ).distinct()
    hits = doc_fingerprints.join(
        items, F.col("train.fingerprint") == F.col("test.fingerprint")
    ).select(
        "key",
        "item_id",
        "window",
        (
            F.col("train.start") - _common_prefix_length("train.before", "test.before")
        ).alias("start"),
        (
            F.col("train.stop") + _common_prefix_length("train.after", "test.after")
        ).alias("stop"),
    )
    merged_hits = store(
        _merge_hits(hits.filter("stop - start >= window")), "benchmark-hits"
    )
    n_hit = F.zeroifnull("n_hit")
    return (
        winnowed.drop("marks")
        .join(merged_hits, "key", "left")
        .withColumns(
            {
                "n_hit": n_hit,
                "contaminated": (n_hit > 0)
                & (n_hit * rule.words_per_hit >= F.col("n_words")),
                "item_ids": F.coalesce("item_ids", F.array()),
                "spans": F.coalesce("spans", F.array()),
            }
        )
    )


def _guarantee_thresholds(lengths: np.ndarray, window: int) -> np.ndarray:
    """Return the match length that winnowing must be guaranteed to detect for each item length.

    Short items round down to a power of two to limit the number of winnowing passes per document.
    """
    return np.where(
        lengths >= window, window, 1 << np.log2(np.maximum(lengths, 1)).astype(int)
    )


def _winnow_items(window: int) -> Column:
    def winnow_batch(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, NON_ALPHANUMERIC)
        item_thresholds = _guarantee_thresholds(words.lengths, window)
        matrices = []
        for threshold in {window, *item_thresholds.tolist()}:
            matrix = _compute_fingerprints(words, threshold)
            matrices.append(matrix[:, item_thresholds[matrix[0]] == threshold])
        return _attach_context(words, matrices, window)

    return map_texts(winnow_batch, _WINNOWED_SCHEMA)


def _winnow_docs(items: DataFrame, window: int) -> Column:
    lengths = [row.window for row in items.select("window").distinct().collect()]
    thresholds = set(
        _guarantee_thresholds(np.array(lengths or [window]), window).tolist()
    )
    bloom_filter = items.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def winnow_batch(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, NON_ALPHANUMERIC)
        matrices = (_compute_fingerprints(words, threshold) for threshold in thresholds)
        candidates = [
            matrix[:, _might_contain(bloom_filter.value, matrix[1])]
            for matrix in matrices
        ]
        return _attach_context(words, candidates, window)

    return map_texts(winnow_batch, _WINNOWED_SCHEMA)


def _compute_fingerprints(words: RaggedArray, threshold: int) -> np.ndarray:
    """Return a 4 x N matrix of the row index, hash, start and stop of each winnowed k-gram."""
    k = (2 * threshold + 2) // 3
    grams = ngrams(words, k)
    selected = winnow(grams, threshold - k + 1)
    rows = np.repeat(
        np.arange(len(grams)), np.diff(np.searchsorted(selected, grams.offsets))
    )
    starts = selected - grams.offsets[rows]
    return np.stack([rows, grams.values[selected].view(np.int64), starts, starts + k])


def _attach_context(
    words: RaggedArray, matrices: Sequence[np.ndarray], window: int
) -> pa.Array:
    """Attach enough context words to each fingerprint to cover any window that contains it."""
    records = np.hstack(matrices)
    rows, fingerprints, starts, stops = records[:, np.argsort(records[0])].copy()
    max_context = window - (stops - starts)
    row_offsets = words.offsets[rows]
    n_before = np.minimum(max_context, starts)
    n_after = np.minimum(max_context, words.lengths[rows] - stops)
    before = RaggedArray(
        words.values[-concat_ranges(1 - row_offsets - starts, n_before)],
        lengths_to_offsets(n_before),
    )
    after = RaggedArray(
        words.values[concat_ranges(row_offsets + stops, n_after)],
        lengths_to_offsets(n_after),
    )
    records = to_struct_array(
        fingerprint=fingerprints,
        start=starts,
        stop=stops,
        before=before.to_arrow(),
        after=after.to_arrow(),
    )
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(words))).astype(
        np.int32
    )
    return to_struct_array(
        n_words=words.lengths, marks=pa.ListArray.from_arrays(offsets, records)
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build ``BLOOM_FILTER_CELLS`` 64-bit cells. A hash's low bits select a cell and two bits."""
    bitmask_sql = """shiftleft(1L, int(shiftright(test.fingerprint, 20) & 63))
        | shiftleft(1L, int(shiftright(test.fingerprint, 26) & 63))"""
    cell = F.pmod("test.fingerprint", BLOOM_FILTER_CELLS).alias("cell")
    nonzero_cells = (
        items.groupBy(cell).agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
    )
    cells = np.zeros(BLOOM_FILTER_CELLS, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bitmask = 1 << (fingerprints >> 20 & 63) | 1 << (fingerprints >> 26 & 63)
    return cells[fingerprints % BLOOM_FILTER_CELLS] & bitmask == bitmask


def _common_prefix_length(a: str, b: str) -> Column:
    """Return the length of the common prefix of two array columns."""
    is_equal = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hit ranges and collect the item ids per document ``key``."""
    doc_window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_item_ids = F.array_distinct(F.flatten(F.collect_set("item_ids")))
    span_bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return (
        hits.groupBy("key", "start", "stop")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy("key", "span")
        .agg(*span_bounds, distinct_item_ids.alias("item_ids"))
        .groupBy("key")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(distinct_item_ids).alias("item_ids"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
        )
    )
