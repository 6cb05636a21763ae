"""Tests for source mixing: targets against an iterative reference, and sampling properties."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import queries
from ebbtide.llm.mixing import Mixture, mix_sources, plan_mixture
from ebbtide.operators.reshape import create_small_dataframe
from tests.llm import corpus
from tests.support import to_pandas


def allocate_capped_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    sizes, weights, capped = (
        np.array(sizes),
        np.array(weights),
        np.zeros(len(sizes), bool),
    )
    while True:
        remaining = budget * sizes.sum() - max_epochs * sizes[capped].sum()
        targets = np.where(
            capped, max_epochs * sizes, remaining * weights / weights[~capped].sum()
        )
        if not (exceeds_cap := targets > max_epochs * sizes).any():
            return targets
        capped |= exceeds_cap


def assert_meets_targets(plan, weights, budget, max_epochs):
    plan = plan.assign(taken=plan["size"] * plan.copies)
    source_groups = [rows for _, rows in plan.groupby("source", dropna=False)]
    sizes = [rows["size"].sum() for rows in source_groups]
    targets = allocate_capped_budget(
        sizes, np.resize(weights, len(sizes)), budget, max_epochs
    )
    for rows, size, target in zip(source_groups, sizes, targets, strict=True):
        assert (rows.source_size == size).all()
        np.testing.assert_allclose(rows.target, target)
        assert abs(rows.taken.sum() - target) <= rows["size"].max() / 2
        assert (
            rows.copies.max() - rows.copies.min() <= 1
            and rows.copies.max() <= max_epochs
        )


def test_query_meets_capped_targets(spark, data):
    plan = to_pandas(queries.source_mixture(spark, data), "doc_id")
    assert_meets_targets(plan, [3, 1, 2], 1.5, 2)
    assert (plan.taken == plan["size"] * plan.copies).all() and set(plan.copies) == {
        0,
        1,
        2,
    }


def test_mixing_edge_case_rows_matches_plan_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = ["b", "B", "é", "", "hot", "hot", "hot", None]
    rows = [
        (n, corpus.random_text(rng, rng.randint(1, 60)), sources[n % 8])
        for n in range(400)
    ]
    rows += [(500, None, "wordless"), *corpus.make_edge_case_rows()]
    mixture = Mixture(weights=(3, 1, 2), budget=0.2, max_epochs=3)
    plan = plan_mixture(corpus.documents(spark, rows), mixture)
    expected_sizes = [
        (doc_id, len(corpus.split_words(text))) for doc_id, text, _ in rows
    ]
    assert corpus.collect_sorted_rows(plan, "doc_id", "size") == corpus.sort_rows(
        expected_sizes
    )
    assert_meets_targets(to_pandas(plan, "doc_id"), [3, 1, 2], 0.2, 3)
    mixed_df = mix_sources(corpus.documents(spark, rows[::-1]).repartition(5), mixture)
    expected_rows = [
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    ]
    assert corpus.collect_sorted_rows(mixed_df, "doc_id", "source") == corpus.sort_rows(
        expected_rows
    )
    corpus.assert_columns_preserved(mixed_df)


def test_sampling_is_weighted_by_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "IF(id < 30000, 'a', 'b') AS source"
    )
    measure = F.expr("struct(1 AS size, array(1D, 3D, NULL)[doc_id % 3] AS quality)")
    weights = create_small_dataframe(
        spark, [("a", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    plan = to_pandas(
        plan_mixture(docs, Mixture(weights, budget=0.1), measure), "doc_id"
    )
    assert plan.groupby("source").copies.sum().to_dict() == {"a": 4000, "b": 0}
    low_rate, high_rate, null_rate = (
        plan[:30_000].groupby(plan.doc_id % 3).copies.mean()
    )
    assert (
        np.log(1 - high_rate) / np.log(1 - low_rate) == pytest.approx(3, rel=0.1)
        and null_rate == 0
    )


def test_fractional_epoch_samples_smallest_exponential_keys(spark):
    docs = spark.range(300).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "'' AS text"
    )
    measure = F.expr(
        "struct(1 + doc_id * 7 % 40 AS size, (1 + doc_id % 11) / 11D AS quality)"
    )
    plan = plan_mixture(docs, Mixture(weights=(3, 1, 2), budget=1.1, seed=5), measure)
    plan = to_pandas(
        plan.withColumn("hash", F.xxhash64(F.lit(5), "doc_id", "size")), "doc_id"
    )
    uniform = ((plan.hash.to_numpy().view(np.uint64) >> 12) + 0.5) / 2**52
    sorted_plan = plan.assign(key=-np.log(uniform) / plan.quality).sort_values("key")
    for _, group in sorted_plan.groupby("source"):
        epochs, remainder = divmod(group.target.iloc[0], group["size"].sum())
        sampled = group["size"].cumsum() - group["size"] / 2 < remainder
        assert (
            group.copies.tolist() == (epochs + sampled).tolist()
            and 0 < sampled.mean() < 1
        )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mixture(corpus.documents(spark, []), Mixture()).collect() == []
