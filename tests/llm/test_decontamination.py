"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm import queries, sql
from ebbtide.llm.arrays import RaggedArray
from ebbtide.llm.decontamination import drop_contaminated, find_contamination, winnow
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, run_sql

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def brute_force_decontaminate(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = corpus.split_words(text, WORD_PATTERN)
        for pos in range(max(len(words) - 12, 1) if words else 0):
            ngram_index.setdefault(tuple(words[pos : pos + 13]), set()).add(item_id)
    for doc_id, text, _ in rows:
        words = corpus.split_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for pos in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[pos : pos + size])):
                    matched_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
            words
        )
        yield doc_id, len(words), len(matched_positions), contaminated, sorted(
            matched_ids
        ), sorted(matched_positions)


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 5), max_size=12), max_size=4), st.integers(1, 5)
)
def test_winnowing_selects_leftmost_minimum_of_each_window(rows, width):
    ngram_hashes = RaggedArray.from_lists(rows, np.uint64)
    expected = {
        offset + pos + np.argmin(row[pos : pos + width])
        for offset, row in zip(ngram_hashes.offsets, rows, strict=False)
        for pos in range(len(row) - width + 1)
    }
    assert winnow(ngram_hashes, width).tolist() == sorted(expected)


def test_decontamination_matches_brute_force(spark):
    rng = random.Random(1)
    passages = [
        corpus.words(rng, count) for count in (1, 2, 3, 5, 7, 8, 12, 13, 14, 26, 60)
    ]
    passages += [["la"] * 20, rng.choices(["x", "y"], k=40), passages[-1][20:45]]
    items = [(n, ", ".join(words).title()) for n, words in enumerate(passages)]
    items += [items[-1], (None, corpus.random_text(rng, 15)), (50, None), (51, " .. ")]
    texts = [
        " ".join(rng.choices(["x", "y"], k=3000)),
        "la " * 12,
        "la " * 500,
        items[-3][1],
    ]
    for words in passages * 12:
        start = rng.choice([0, rng.randrange(len(words))])
        excerpt = words[start : start + rng.choice([12, 13, 14, 100])]
        padding = [corpus.words(rng, rng.choice([0, 3, 150])) for _ in range(2)]
        texts.append(
            "-".join(
                [*padding[0], *excerpt, *padding[1], *excerpt[: rng.randrange(20)]]
            )
        )
    texts += [
        " ".join(passages[7] + corpus.words(rng, n_extra)) for n_extra in (247, 248)
    ]
    rows = corpus.make_document_rows(texts) + corpus.make_edge_case_rows()
    rows += [rows[2], (None, texts[2], None)]
    docs_df = corpus.documents(spark, rows)
    benchmark_df = create_small_dataframe(spark, items, ITEMS_SCHEMA)

    expected = list(brute_force_decontaminate(rows, items))
    actual = [
        (*row[:5], [pos for span in row.spans for pos in range(*span)])
        for row in find_contamination(docs_df, benchmark_df).collect()
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)
    clean_rows = [
        row
        for row, expected_row in zip(rows, expected, strict=True)
        if not expected_row[3]
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert corpus.collect_sorted_rows(
        clean_df, "doc_id", "text", "source"
    ) == corpus.sort_rows(clean_rows)
    corpus.assert_columns_preserved(clean_df)


def test_empty_benchmark_flags_no_contamination(spark):
    docs_df = corpus.documents(spark, [(1, "a b", None)])
    result = find_contamination(
        docs_df, create_small_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert corpus.collect_sorted_rows(result) == [(1, 2, 0, False, [], [])]


def test_query_matches_reference_sql(spark, data):
    expected = run_sql(sql.BENCHMARK_CONTAMINATION, data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, data), expected)


def test_empty_input_returns_no_rows(spark):
    benchmark_df = create_small_dataframe(
        spark, [(1, "any item")], "item_id long, text string"
    )
    assert find_contamination(corpus.documents(spark, []), benchmark_df).collect() == []
