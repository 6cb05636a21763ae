"""End-to-end tests for each corpus pipeline stage, including edge-case rows and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from ebbtide.llm.rows import store
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus

JUNK_IDS = set(range(100, 130))
COPY_IDS = {200, 201}
LEAK_ID = 300


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a synthetic corpus of clean, low-quality, duplicate and benchmark-contaminated documents."""
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = corpus.random_text(rng, 20)
    rows = [(n, corpus.random_text(rng, 150), f"source{n % 3}") for n in range(60)]
    rows += [
        (n, corpus.random_text(rng, 50).upper().replace(" ", "!! "), "source0")
        for n in JUNK_IDS
    ]
    rows += [
        (200, rows[0][1], "source1"),
        (201, corpus.apply_random_edits(rng, rows[1][1], 2), None),
    ]
    rows += [
        (LEAK_ID, f"{corpus.random_text(rng, 100)} {benchmark_text}", "source2"),
        *corpus.make_edge_case_rows(),
    ]
    labels = [(n, int(n < 100), 0) for n in [*range(40), *range(100, 120)]]
    tables = {
        "documents": corpus.documents(spark, rows),
        "labels": create_small_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
        "benchmark": create_small_dataframe(
            spark, [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_removes_exactly_the_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    schema, id_counts = docs.schema, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == [
            (field.name, field.dataType.simpleString()) for field in schema
        ]
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
        docs = store(stage(spark, docs, folder), name)
    raw, filtered, deduplicated, decontaminated, mixed = id_counts
    assert set(raw - filtered) == JUNK_IDS | {
        None,
        10_000,
        10_001,
        10_002,
        10_004,
        10_006,
    }
    assert set(filtered - deduplicated) == COPY_IDS | {10_008}
    assert set(deduplicated - decontaminated) == {LEAK_ID}
    assert set(mixed) <= set(decontaminated) and mixed != decontaminated
    assert Counter(row.doc_id for row in docs.collect()) == mixed


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
