"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ebbtide.llm import queries
from ebbtide.llm.edit_bounds import flag_similar_pairs
from ebbtide.llm.line_dedup import RADIUS, dedup_lines
from ebbtide.llm.segment_join import find_candidate_pairs
from ebbtide.llm.simhash import REACH, block_points, simhash
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus

N_BLOCKS = 12


def compute_fingerprints(spark, lines):
    lines_df = create_small_dataframe(spark, [(line,) for line in lines], "line string")
    words_df = lines_df.selectExpr("line", "split(line, ' ') AS words")
    return dict(simhash(words_df, ["line"], "words", N_BLOCKS).collect())


def normalise_line(line):
    return " ".join(re.findall(r"\w+", line.lower()))


def edit_distance(a, b):
    offsets = np.arange(len(b) + 1)
    b_chars = np.array(list(b))
    row = offsets
    for char in a:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def is_near_duplicate(a, b, percent=85):
    max_edits = (100 - percent) * max(len(a), len(b)) // 100
    return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits


def brute_force_dedup_lines(rows):
    first_seen = {}
    for doc_id, text, _ in sorted(
        rows, key=lambda row: -1 if row[0] is None else row[0]
    ):
        for line_no, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(
                normalise_line(line), (len(first_seen), doc_id, text, line_no)
            )
    del first_seen[""]
    clusters = corpus.components(
        first_seen,
        [pair for pair in combinations(first_seen, 2) if is_near_duplicate(*pair)],
    )
    canonical = {
        line: min(first_seen[member] for member in cluster)[1:]
        for line, cluster in clusters.items()
    }
    for doc_id, text, _ in rows:
        lines = list(enumerate((text or "").split("\n")))
        removed = [
            n
            for n, x in lines
            if canonical.get(normalise_line(x)) not in (None, (doc_id, text, n))
        ]
        yield doc_id, text and "\n".join(
            x for n, x in lines if n not in removed
        ), removed


def test_fingerprint_bits_are_majority_votes_per_block(spark):
    rng = random.Random(1)
    lines = [
        corpus.random_text(rng, n_words) for n_words in (1, 2, 30, 31, 32, 63, 70_000)
    ] + ["a b a a"]
    fingerprints = compute_fingerprints(spark, lines)
    for line in lines:
        suffixes, prefixes = zip(
            *((word[-REACH:], word[:REACH]) for word in line.split()), strict=True
        )
        pairs = zip(["", *suffixes], [*prefixes, None], strict=True)
        features_df = create_small_dataframe(spark, pairs, "a string, b string")
        hashes = sorted(
            set(features_df.selectExpr("xxhash64(a, b)").toArrow()[0].to_pylist())
        )
        hash_ring = hashes + [0] * (len(hashes) < 3) + hashes
        for block, point in zip(
            fingerprints[line], block_points(N_BLOCKS), strict=True
        ):
            block_hashes = np.array(hash_ring[np.searchsorted(hashes, point) :][:3])
            votes = (block_hashes[:, None] >> np.arange(64) & 1).sum(0)
            assert (np.int64(block) >> np.arange(64) & 1).tolist() == (
                votes >= 2
            ).tolist()


def test_exact_mode_keeps_only_first_occurrence_per_cluster(spark, capsys):
    rng, lines = random.Random(2), []
    for length in (8, 40, 90):
        variants = [corpus.random_text(rng, length)]
        for _ in range(20):
            variants.append(corpus.apply_random_edits(rng, rng.choice(variants), 1))
        lines += [*variants, f"  {variants[0].upper()}!", variants[1]]
    # Reorderings of the same words share most blocks, so one bucket holds several clusters.
    shuffled = corpus.words(rng, 30)
    for _ in range(4):
        rng.shuffle(shuffled)
        lines += [
            " ".join(shuffled[shift:] + shuffled[:shift]) for shift in (0, 1, 2, 4, 6)
        ]
    lines += ["", "***", "***", *(corpus.random_text(rng, 12) for _ in range(30))]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    rows = corpus.make_document_rows(texts) + corpus.make_edge_case_rows()

    result = dedup_lines(corpus.documents(spark, rows), 0.85, exact=True)
    actual = corpus.collect_sorted_rows(result, "doc_id", "text", "removed_lines")
    assert actual == corpus.sort_rows(brute_force_dedup_lines(rows))
    assert sum(len(removed) for *_, removed in actual) > 45
    corpus.assert_columns_preserved(result)
    corpus.assert_native_plan(result, capsys)


def test_edit_distance_threshold_is_inclusive_across_line_lengths(spark):
    # The typos are synthetic. No original line contains an x, so each costs exactly one edit.
    rng, texts, expected = random.Random(4), [], []
    for n_words in (2, 3, 5, 10, 20, 40, 160):
        for evenly_spaced in (True, False):
            for extra_edits in (0, 1):
                line = corpus.random_text(rng, n_words)
                n_edits = 15 * len(line) // 100 + extra_edits
                positions = {
                    n * len(line) // n_edits if evenly_spaced else n
                    for n in range(n_edits)
                }
                corrupted = "".join(
                    "x" if pos in positions else char for pos, char in enumerate(line)
                )
                expected.append((len(texts), [] if extra_edits else [1]))
                texts.append(f"{line}\n{corrupted}")
    result = dedup_lines(
        corpus.documents(spark, corpus.make_document_rows(texts)), 0.85, exact=True
    )
    assert corpus.collect_sorted_rows(
        result, "doc_id", "removed_lines"
    ) == corpus.sort_rows(expected)


def test_simhash_blocking_has_90_percent_recall_and_no_false_positives(spark):
    # The typos and edits are synthetic.
    rng, pairs = random.Random(5), []
    for doc_id in range(600):
        line = corpus.random_text(rng, rng.choice([5, 10, 20, 40, 80]))
        n_edits = rng.randint(1, max(9 * len(line) // 100, 1))
        positions = rng.sample(range(len(line)), n_edits)
        corrupted = "".join(
            "x" if pos in positions else char for pos, char in enumerate(line)
        )
        pairs.append(
            (
                line,
                (
                    corrupted
                    if doc_id % 2
                    else corpus.apply_random_edits(rng, line, n_edits // 8 + 1)
                ),
            )
        )
    result = dedup_lines(
        corpus.documents(spark, corpus.make_document_rows(list(map("\n".join, pairs))))
    )
    actual = {row.doc_id for row in result.filter("size(removed_lines) > 0").collect()}
    expected = {
        doc_id
        for doc_id, pair in enumerate(pairs)
        if is_near_duplicate(*pair, percent=93)
    }
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 300


def test_finds_all_matches_within_radius_in_multi_cluster_buckets(spark):
    # Features ignore the middle of long words, so lines that differ only there share all blocks.
    rng, texts = random.Random(8), []
    affixes = [
        (corpus.random_text(rng, 1), corpus.random_text(rng, 1)) for _ in range(30)
    ]
    for _ in range(40):
        line = " ".join(
            f"{prefix}{corpus.random_text(rng, 1)}{suffix}"
            for prefix, suffix in affixes
        )
        texts.append(f"{line}\n{corpus.apply_random_edits(rng, line, 1)}")
    fingerprints = compute_fingerprints(spark, "\n".join(texts).split("\n"))
    distances = [
        np.not_equal(*map(fingerprints.get, text.split("\n"))).sum() for text in texts
    ]
    result = dedup_lines(corpus.documents(spark, corpus.make_document_rows(texts)))
    removed = dict(corpus.collect_sorted_rows(result, "doc_id", "removed_lines"))
    ids_within_radius = [
        doc_id for doc_id, distance in enumerate(distances) if distance <= RADIUS
    ]
    assert len(ids_within_radius) > 20 and all(
        removed[doc_id] == [1] for doc_id in ids_within_radius
    )
    assert not any(0 in lines for lines in removed.values())


def test_edit_bounds_agree_with_exact_edit_distance(spark):
    rng, rows = random.Random(6), []
    for pair_id in range(120):
        line = corpus.random_text(rng, rng.choice([1, 2, 6, 30, 220]))
        words = corpus.apply_random_edits(
            rng, f"{line} end", rng.randint(1, len(line) // 60 + 1)
        ).split()
        shift = rng.choice([0, 0, 0, 8])
        rows.append((pair_id, pair_id, line, " ".join(words[shift:] + words[:shift])))
    rows = [row for row in rows if row[3] and row[2] != row[3]]
    pairs_df = create_small_dataframe(
        spark, rows, "a long, b long, a_text string, b_text string"
    )
    expected = [
        (a, b, is_near_duplicate(a_text, b_text)) for a, b, a_text, b_text in rows
    ]
    assert sorted(flag_similar_pairs(pairs_df, 0.85).collect()) == expected
    assert 30 < sum(is_similar for *_, is_similar in expected) < 90


def test_megabyte_lines_of_short_words_are_compared_in_near_linear_time(spark):
    rng = random.Random(7)
    words = rng.choices(corpus.SYLLABLES[:40], k=310_000)
    line = " ".join(words)
    for _ in range(500):
        words.insert(rng.randrange(len(words)), "xx")
    result = dedup_lines(
        corpus.documents(spark, corpus.make_document_rows([line, " ".join(words)]))
    )
    assert len(line) > 1_000_000
    assert corpus.collect_sorted_rows(result, "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
    ]


def test_query_removes_all_exact_duplicates_and_90_percent_of_near_duplicates(
    spark, data
):
    def collect_removed_lines(df):
        return {
            (row.doc_id, line_no)
            for row in df.collect()
            for line_no in row.removed_lines
        }

    docs = spark.read.parquet(f"{data}/documents.parquet")
    first_seen = {}
    exact_duplicates = set()
    for doc_id, text in sorted(docs.select("doc_id", "text").collect()):
        for line_no, line in enumerate(map(normalise_line, text.split("\n"))):
            if line and first_seen.setdefault(line, (doc_id, line_no)) != (
                doc_id,
                line_no,
            ):
                exact_duplicates.add((doc_id, line_no))
    actual = collect_removed_lines(queries.fuzzy_line_dedup(spark, data))
    expected = collect_removed_lines(dedup_lines(docs, exact=True))
    assert exact_duplicates < actual <= expected
    assert len(actual - exact_duplicates) >= 0.9 * len(expected - exact_duplicates)


@pytest.mark.parametrize("percent", [50, 85, 95])
def test_every_similar_pair_is_a_candidate(spark, percent):
    # The corrupted lines are synthetic.
    rng, lines = random.Random(percent), set()
    for length in (*range(1, 45), 59, 60, 100, 119, 120, 140, 200):
        line = rng.choices("abcdefghé𝔞", k=length)
        lines.add("".join(line))
        for edit_ops in ([(0, 1)], [(1, 0)], [(0, 1), (1, 0), (1, 1)]):
            corrupted = list(line)
            prefix_fraction = rng.choice([0.1, 1, 1])
            for _ in range((100 - percent) * length // 100):
                pos = int(rng.random() * prefix_fraction * len(corrupted))
                n_deleted, n_inserted = rng.choice(edit_ops)
                corrupted[pos : pos + n_deleted] = "x" * n_inserted
            lines.add("".join(corrupted))
    rows = [(n, n, line) for n, line in enumerate(sorted(lines))]
    lines_df = create_small_dataframe(spark, rows, "line long, group long, text string")
    candidates = {
        tuple(sorted(pair))
        for pair in find_candidate_pairs(lines_df, percent / 100).collect()
    }
    similar_pairs = {
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if is_near_duplicate(a[2], b[2], percent)
    }
    assert len(similar_pairs) > 80 and similar_pairs <= candidates


def test_deduplicates_large_clusters_and_very_long_lines(spark):
    rng = random.Random(3)
    boilerplate = corpus.random_text(rng, 600)
    long_line = corpus.random_text(rng, 100_000)
    texts = [f"{boilerplate} {n}" for n in range(300)] + [
        f"first {long_line} one",
        f"second {long_line} two",
    ]
    result = dedup_lines(corpus.documents(spark, corpus.make_document_rows(texts)))
    assert corpus.collect_sorted_rows(result.filter("text != ''"), "doc_id") == [
        (0,),
        (300,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(corpus.documents(spark, [])).collect() == []
