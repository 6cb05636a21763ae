"""Test importance resampling against a reference that hashes each n-gram individually."""

import hashlib
import math
import random
import zlib
from collections import Counter
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ebbtide.llm import queries
from ebbtide.llm.importance import compute_kl_divergences, fit_importance, hash_ngrams
from tests.llm import corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXT_FRAGMENTS = [*"aAZ9 _-\n\0éÉ😀", " A ", "b" * 300]


def buckets(text, lengths=(1, 2, 3)):
    words = corpus.split_words(text, WORD_PATTERN)
    ngrams = (
        words[pos : pos + n] for n in lengths for pos in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def brute_force_importance(rows, target_texts, percent):
    features = [buckets(text) for _, text, _ in rows]
    corpus_counts = Counter(chain(*features))
    target_counts = Counter(chain(*map(buckets, target_texts)))
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = (
        (target_counts[n] + 1) * corpus_total / ((corpus_counts[n] + 1) * target_total)
        for n in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    scored = []
    candidates = []
    for (doc_id, text, _), doc_buckets in zip(rows, features, strict=True):
        hash_key = f"42:{'' if doc_id is None else doc_id}".encode()
        uniform = (int(hashlib.sha256(hash_key).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(log_ratios[bucket] for bucket in doc_buckets)
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        scored.append([doc_id, len(doc_buckets), weight, score, None])
        candidates += scored[-1:] * (len(corpus.split_words(text, WORD_PATTERN)) >= 20)
    candidates.sort(key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row[-1] = rank
    return corpus.sort_rows(scored)


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_batched_ngrams_do_not_cross_document_boundaries(texts):
    for n, actual in enumerate(hash_ngrams(pa.array(texts), 4, 10_000), 1):
        expected = [
            (i, bucket) for i, text in enumerate(texts) for bucket in buckets(text, [n])
        ]
        assert list(zip(*actual, strict=True)) == expected


def test_weights_scores_and_ranks_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    topic_words = corpus.words(rng, 30)
    on_topic = [" ".join(rng.choices(topic_words, k=40)) for _ in range(20)]
    texts = on_topic[:10] + [
        corpus.random_text(rng, rng.randint(18, 60)) for _ in range(90)
    ]
    rows = corpus.make_document_rows(texts) + corpus.make_edge_case_rows()
    target_texts = [*on_topic[10:], None, ""]
    docs_df = corpus.documents(spark, rows).withColumns(
        {"rank": F.lit(0), "weight": F.lit(0)}
    )
    model = fit_importance(
        docs_df, corpus.documents(spark, corpus.make_document_rows(target_texts))
    )
    for percent in (7, 100):
        ranked_df = model.draw(docs_df, percent).drop("text_hash", "n_words")
        assert corpus.collect_sorted_rows(ranked_df) == brute_force_importance(
            rows, target_texts, percent
        )
    sample_df = model.resample(docs_df, percent=10)
    assert sample_df.columns == docs_df.columns and sample_df.count() >= 9
    assert {row.doc_id for row in sample_df.collect()} <= set(range(10))
    corpus.assert_columns_preserved(sample_df)


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = corpus.make_document_rows(["word " * 20] * 400)
    docs_df = corpus.documents(spark, rows)
    ranked_df = fit_importance(docs_df, corpus.documents(spark, [])).draw(
        docs_df, percent=100
    )
    actual = corpus.collect_sorted_rows(ranked_df.drop("text_hash", "n_words"))
    assert actual == brute_force_importance(rows, [], 100) and len(
        {row[3] for row in actual}
    ) < len(rows)


def test_empty_input_returns_no_rows(spark):
    docs_df = corpus.documents(spark, [])
    model = fit_importance(docs_df, docs_df)
    assert not model.gains.any()
    assert model.draw(docs_df, 5).isEmpty() and model.resample(docs_df, 5).isEmpty()


def test_query_samples_five_percent_of_corpus(spark, tiny_data):
    documents = pq.read_table(f"{tiny_data}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], None) for row in documents]
    target_texts = pq.read_table(f"{tiny_data}/benchmark.parquet")["text"].to_pylist()
    result = queries.importance_resampling(spark, tiny_data)
    assert corpus.collect_sorted_rows(result) == brute_force_importance(
        rows, target_texts, 5
    )
    assert {dtype for _, dtype in result.dtypes} == {"bigint"}


def test_resampling_reduces_kl_divergence_from_target(spark):
    def compute_distribution(texts):
        features = [*range(10_000), *chain(*map(buckets, texts))]
        return [count / len(features) for count in Counter(features).values()]

    rng = random.Random(2)
    topic_words = corpus.words(rng, 12)
    on_topic = [" ".join(rng.choices(topic_words, k=300)) for _ in range(30)]
    texts = [
        *on_topic[:10],
        *(corpus.random_text(rng, 300) for _ in range(90)),
        None,
        "",
    ]
    docs_df, target_df = (
        corpus.documents(spark, corpus.make_document_rows(dataset))
        for dataset in (texts, on_topic[10:])
    )
    sample_df = fit_importance(docs_df, target_df).resample(docs_df, percent=10)
    divergences = compute_kl_divergences(
        {"corpus": docs_df, "drawn": sample_df, "nothing": docs_df.limit(0)}, target_df
    )
    for name, dataset in {
        "corpus": texts,
        "drawn": on_topic[:10],
        "nothing": [],
    }.items():
        pairs = zip(
            compute_distribution(on_topic[10:]),
            compute_distribution(dataset),
            strict=True,
        )
        assert math.isclose(
            divergences[name], sum(p * math.log(p / q) for p, q in pairs)
        )
    assert divergences["drawn"] < divergences["corpus"] / 2
