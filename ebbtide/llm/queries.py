"""Queries that run the corpus operators with production parameters on Parquet tables.

The data directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.chat import rotate_perspectives
from ebbtide.llm.decontamination import find_contamination
from ebbtide.llm.importance import fit_importance
from ebbtide.llm.jaccard_join import find_jaccard_groups
from ebbtide.llm.line_dedup import dedup_lines
from ebbtide.llm.mixing import Mixture, plan_mixture
from ebbtide.llm.packing import SequenceLimits, pack_examples
from ebbtide.llm.pii import fit_pii_detector
from ebbtide.llm.quality import fit_quality_model, ratings_from_labels
from ebbtide.llm.rows import store
from ebbtide.llm.token_files import read_token_files, write_token_files
from ebbtide.sources.scratch import new_scratch_path
from ebbtide.sources.tables import load_tables

TRAINING_MIXTURE = Mixture(weights=(3, 1, 2), budget=1.5, max_epochs=2)
N_SHARDS = 40
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# Every token of a plain document contributes to the loss. Packed sequences use a different
# separator id than token files.
SEQUENCE_LIMITS = SequenceLimits(tokens=1024, segments=64, loss_tokens=1024)
SEPARATOR_ID = 0


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document and return it as ``kind:start:end`` spans.

    The per-kind counts and ``base_sha256`` cover only spans confirmed by pattern and checksum;
    ``spans`` and ``n_spans`` also include those added by the classifier.
    """

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", span_strings)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(confirmed_spans, lambda s: s["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir)
    confirmed_spans = F.filter("spans", lambda span: span["certain"])
    detections = fit_pii_detector(docs).find(docs)
    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(confirmed_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    docs = _read_documents(spark, data_dir)
    labels = load_tables(spark, data_dir)("labels")
    graded = fit_quality_model(docs, ratings_from_labels(labels)).grade(docs)
    return graded.select(
        "doc_id", "expected_grade", "tail_probability", F.col("selected").alias("keep")
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    deduped = dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))
    return deduped.withColumn("n_removed", F.size("removed_lines").cast("long"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 85% Jaccard similarity of 4-word shingles."""
    return find_jaccard_groups(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    plan = plan_mixture(_read_documents(spark, data_dir), TRAINING_MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram overlap with the benchmark: matched words and items."""
    benchmark = load_tables(spark, data_dir)("benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", sorted_item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one masked training example per conversation and participant."""
    return rotate_perspectives(load_tables(spark, data_dir)("conversations")).drop(
        "messages"
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write new token files and return each document's offset and checksum."""
    return export_token_ids(_read_documents(spark, data_dir))


def export_token_ids(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum.

    ``path`` defaults to a new directory under the shared scratch directory, and ``tokenizer_dir``
    to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or new_scratch_path(spark, "token-ids")
    write_token_files(docs, path, _resolve_tokenizer_path(tokenizer_dir), END_ID)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token training sequences and return each segment's position."""
    docs = _read_documents(spark, data_dir)
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir)
    return pack_examples(docs, tokenizer_file, SEPARATOR_ID, SEQUENCE_LIMITS).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset", "n_loss"),
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the benchmark, and rank if in the 5% sample."""
    docs = _read_documents(spark, data_dir)
    target = load_tables(spark, data_dir)("benchmark")
    resampled = fit_importance(docs, target).draw(
        docs, percent=5, min_words=20, seed=42
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")


def _resolve_tokenizer_path(tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_tables(spark, data_dir)("documents")
