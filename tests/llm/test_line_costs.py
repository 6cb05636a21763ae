"""Test that line deduplication optimisations reduce work without changing results."""

import random
import re

from pyspark.sql import functions as F

from ebbtide.llm import line_dedup
from ebbtide.llm.edit_bounds import flag_similar_pairs
from ebbtide.llm.simhash import _feature_hashes_sql
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus
from tests.llm.test_line_dedup import is_near_duplicate


def test_fingerprints_are_not_materialised_per_bucket(spark, monkeypatch):
    row_counts, original_store = [], line_dedup.store

    def spy_on_store(df, label):
        stored_df = original_store(df, label)
        if "fingerprint" in stored_df.columns:
            row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(line_dedup, "store", spy_on_store)
    boilerplate = corpus.random_text(random.Random(1), 200)
    docs_df = corpus.documents(
        spark, corpus.make_document_rows([f"{boilerplate} {n}" for n in range(40)])
    )
    assert line_dedup.dedup_lines(docs_df).filter("text != ''").count() == 1
    assert max(row_counts) == 40


def test_phrase_normalisation_matches_word_level_normalisation(spark):
    # Synthetic lines of random characters.
    rng = random.Random(2)
    lines = [
        "".join(rng.choices("aZ9_éÉ×÷я語𝔞😀   \t\r\xa0,.-", k=n % 30))
        for n in range(900)
    ]
    lines.append("aя " * 50_000)
    lines_df = create_small_dataframe(spark, [(line,) for line in lines], "line string")
    actual = dict(line_dedup._with_normalised_text(lines_df, F.col("line")).collect())
    assert actual == {
        line: " ".join(re.findall(r"\w+", line.lower())) for line in lines
    }


def test_feature_hashes_match_reference_across_line_lengths(spark):
    rng = random.Random(3)
    lines = [(corpus.words(rng, count),) for count in range(1, 130)]
    reference_sql = """zip_with(array('') || words, words,
        (a, b) -> xxhash64(substring(a, -3), substring(b, 1, 3)))"""
    hashes_df = create_small_dataframe(spark, lines, "words array<string>").selectExpr(
        _feature_hashes_sql("words"), reference_sql
    )
    assert all(actual == expected for actual, expected in hashes_df.collect())


def test_non_bmp_character_counts_as_one_edit(spark):
    # The typos are synthetic.
    line = "abcdefghij" * 4
    edited_lines = [
        typo * n_edits + line[n_edits:] for typo in "xé語😀" for n_edits in (5, 6, 7)
    ]
    rows = [(n, n, line, text) for n, text in enumerate(edited_lines)]
    pairs_df = create_small_dataframe(
        spark, rows, "a long, b long, a_text string, b_text string"
    )
    expected = [(a, b, is_near_duplicate(x, y)) for a, b, x, y in rows]
    assert sorted(flag_similar_pairs(pairs_df, 0.85).collect()) == expected
