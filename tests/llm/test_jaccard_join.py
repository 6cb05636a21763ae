"""Test the metric-space similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ebbtide.llm import queries, sql
from ebbtide.llm.arrays import RaggedArray
from ebbtide.llm.jaccard_join import drop_near_duplicates, find_jaccard_groups
from ebbtide.llm.jaccard_space import JaccardSpace
from ebbtide.llm.metric_join import metric_join
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, run_sql

MEMBERS_SCHEMA = "region long, set_id long, copies long, elements array<long>"


def find_similar_pairs(sets, threshold):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]


def brute_force_jaccard_join(rows, n, threshold):
    word_lists = [corpus.split_words(text) for _, text, _ in rows]
    shingle_sets = [
        {tuple(w[pos : pos + n]) for pos in range(max(len(w) - n + 1, 1)) if w}
        for w in word_lists
    ]
    edges = find_similar_pairs(shingle_sets, threshold)
    groups = corpus.components(range(len(rows)), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    group_ids = [
        min({rows[j][0] for j in groups[i]} - {None}, default=None) for i in groups
    ]
    doc_ids = [row[0] for row in rows]
    return corpus.sort_rows(
        zip(doc_ids, map(len, shingle_sets), group_ids, degrees, strict=True)
    )


def make_near_duplicate_texts(rng):
    """Generate incrementally edited texts of varying length, plus short ones sharing a footer."""
    texts = []
    for length in (3, 6, 9, 14, 22, 35, 60, 110, 300):
        variants = [corpus.random_text(rng, length)]
        for _ in range(12):
            base_text = rng.choice(variants)
            extended = f"{base_text} {corpus.random_text(rng, 1 + length // 12)}"
            variants.append(
                rng.choice(
                    [
                        base_text.upper(),
                        extended,
                        corpus.apply_random_edits(rng, extended, 1),
                    ]
                )
            )
        texts += variants
    footer = corpus.random_text(rng, 40)
    texts += [
        f"{corpus.random_text(rng, rng.randint(1, 12))}\n{footer}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("n", "threshold", "capacity"), [(4, "0.85", 1024), (2, "0.6", 32)]
)
def test_groups_and_edge_counts_match_brute_force(spark, n, threshold, capacity):
    rows = (
        corpus.make_document_rows(make_near_duplicate_texts(random.Random(n)))
        + corpus.make_edge_case_rows()
    )
    rows.append((None, rows[0][1], None))
    result = find_jaccard_groups(
        corpus.documents(spark, rows), n, float(threshold), capacity
    )
    assert corpus.collect_sorted_rows(result) == brute_force_jaccard_join(
        rows, n, Fraction(threshold)
    )


def make_clustered_sets(rng):
    """Generate a dense cluster of sets, two looser clusters, and a chain of overlapping sets."""
    sets = [{*range(100), 1000 + n} for n in range(150)]
    sets += [{*rng.sample(range(100), rng.randint(84, 97))} for _ in range(80)]
    sets += [{*rng.sample(range(200, 240), 37)} for _ in range(50)]
    return sets + [{*range(5000 + 3 * n, 5030 + 3 * n)} for n in range(40)]


def test_recursively_split_regions_count_each_edge_once(spark):
    sets = make_clustered_sets(random.Random(2))
    threshold = Fraction(4, 5)
    members = [(0, n, 1 + n % 3, sorted(elements)) for n, elements in enumerate(sets)]
    members_df = create_small_dataframe(spark, members, MEMBERS_SCHEMA)
    result = metric_join(members_df, threshold, capacity=16).collect()

    edges = find_similar_pairs(sets, threshold)
    expected = [0] * len(sets)
    actual = [0] * len(sets)
    for a, b in edges:
        expected[a] += members[b][2]
        expected[b] += members[a][2]
    for set_id, _, n_links in result:
        actual[set_id] += n_links
    assert actual == expected
    nodes = range(len(sets))
    spanning_edges = [(row.set_id, row.root) for row in result]
    assert corpus.components(nodes, spanning_edges) == corpus.components(nodes, edges)


def test_counts_dense_cluster_edges_without_enumerating_pairs(spark):
    members = [(0, n, 1, [*range(100), 1000 + n]) for n in range(3000)]
    members_df = create_small_dataframe(spark, members, MEMBERS_SCHEMA)
    result = metric_join(members_df, Fraction(4, 5), capacity=64)
    assert corpus.collect_sorted_rows(result) == corpus.sort_rows(
        (n, 0, 2999) for n in range(3000)
    )


def test_windows_prune_distant_sets_without_losing_edges():
    sets = make_clustered_sets(random.Random(3))
    random.Random(4).shuffle(sets)
    space = JaccardSpace(RaggedArray.from_lists(sets), Fraction(4, 5))
    indices = np.arange(len(sets))
    actual = [
        pair
        for a, b in space.links(indices, indices)
        for pair in zip(a, b, strict=True)
    ]
    assert sorted((a, b) for a, b in actual if a < b) == find_similar_pairs(
        sets, Fraction(4, 5)
    )
    assert space.windows(space.compare(indices[:8], indices[8:])[0]).mean() < 0.8


def test_deduplication_keeps_one_complete_row_per_group(spark):
    words = corpus.words(random.Random(5), 14)
    # Sharing 8 of 10 shingles is exactly at the threshold; sharing 7 of 10 is below it.
    full_text, at_threshold, below_threshold = (
        " ".join(subset) for subset in (words, words[:12], words[3:])
    )
    expected = [
        (1, at_threshold, "a"),
        (3, below_threshold, None),
        (4, None, "a"),
        (5, "", "a"),
        (None, "x", "a"),
    ]
    duplicates = [(2, full_text, "a"), (None, full_text, "a"), expected[0], expected[2]]
    result = drop_near_duplicates(corpus.documents(spark, duplicates + expected))
    assert corpus.collect_sorted_rows(
        result, "doc_id", "text", "source"
    ) == corpus.sort_rows(expected)
    corpus.assert_columns_preserved(result)


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_jaccard_groups(corpus.documents(spark, []), threshold=0)


def test_query_matches_reference_sql(spark, data):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS, data)
    assert_same_rows(queries.near_duplicate_groups(spark, data), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_jaccard_groups(corpus.documents(spark, [])).collect() == []
