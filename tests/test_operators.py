"""Tests for the generic operators, compared with pandas and NumPy on skewed data."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbtide.operators import checks, ordered
from ebbtide.operators.quantiles import describe
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.operators.sampling import sample_rows
from ebbtide.session import map_concurrently
from tests.support import to_pandas


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    size = 3000
    return pd.DataFrame(
        {
            "id": np.arange(size),
            "team": rng.choice(
                ["hot", "a", "b", None], size, p=[0.85, 0.1, 0.002, 0.048]
            ),
            "rank": rng.permutation(size),
            "amount": rng.integers(-5, 20, size),
            "value": rng.choice([np.nan, 0.0, 0.0, *rng.normal(size=40)], size),
            "rare": np.where(rng.random(size) < 0.002, rng.random(size), np.nan),
        }
    )


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows))


@pytest.fixture(scope="module")
def teams(rows):
    return rows.sort_values("rank").groupby("team", dropna=False)


def test_running_totals_continue_across_blocks(frame, teams):
    result = to_pandas(
        ordered.running_totals(frame, ["team"], ["rank"], ["amount"]), "id"
    )
    assert result.cum_amount.tolist() == teams.amount.cumsum().sort_index().tolist()
    assert (
        result.total_amount.tolist()
        == teams.amount.transform("sum").sort_index().tolist()
    )


def test_skewed_group_is_split_across_partitions(frame):
    result = ordered.running_totals(frame, ["team"], ["rank"], ["amount"])
    partition_ids = to_pandas(
        result.withColumn("task", F.spark_partition_id()), "id"
    ).task
    assert partition_ids.value_counts(normalize=True).max() < 0.6


def test_positions_without_groups(frame, rows):
    result = to_pandas(ordered.with_positions(frame, [], ["rank"]), "id")
    assert result.position.tolist() == rows["rank"].tolist()
    assert set(result.group_size) == {len(rows)}


def test_first_and_next_values_across_blocks(frame, teams):
    result = to_pandas(ordered.with_first_and_next(frame, ["team"], ["rank"]), "id")
    np.testing.assert_array_equal(
        result.next_value, teams["rank"].shift(-1).sort_index()
    )
    np.testing.assert_array_equal(
        result.first_value, teams["rank"].transform("min").sort_index()
    )


def test_fill_forward_propagates_across_all_null_blocks(frame, teams):
    result = to_pandas(ordered.fill_forward(frame, ["team"], ["rank"], ["rare"]), "id")
    np.testing.assert_array_equal(result.rare, teams.rare.ffill().sort_index())


def test_describe_matches_numpy(frame, rows):
    for row in describe(frame, ["team"], [0, 1, 50, 99, 100]).collect():
        values = rows.value[
            rows.team.isna() if row.team is None else rows.team == row.team
        ]
        expected = [
            len(values),
            values.count(),
            values.mean(),
            values.std(),
            values.min(),
            values.max(),
        ]
        expected += list(np.nanpercentile(values, [0, 1, 50, 99, 100]))
        assert list(row)[1:] == pytest.approx(expected)


def test_sample_has_exact_size_and_is_independent_of_partitioning(frame, rows):
    def draw_sample(df, **options):
        return to_pandas(sample_rows(df, 100, ["id"], **options), "id")

    sample = draw_sample(frame, by=["team"])
    expected_sizes = rows.team.value_counts(dropna=False).clip(upper=100)
    assert sample.team.value_counts(dropna=False).to_dict() == expected_sizes.to_dict()
    assert sample.equals(draw_sample(frame.repartition(7, "amount"), by=["team"]))
    assert not sample.equals(draw_sample(frame, by=["team"], seed=1))
    hot_key_sample = sample[sample.team == "hot"].reset_index(drop=True)
    assert hot_key_sample.equals(draw_sample(frame.where("team = 'hot'")))


def test_uniqueness_check_reports_only_table_with_duplicate_keys(frame):
    tables = {"ids": frame.select("id"), "nothing": frame.select("team").limit(0)}
    checks.require_unique(tables)
    with pytest.raises(
        checks.DataCheckError, match=r"^teams repeats its key \['team'\] in 2996"
    ):
        checks.require_unique({**tables, "teams": frame.select("team")})


def test_lookup_profile_predicts_left_join_row_counts(spark):
    facts = create_small_dataframe(
        spark, [("a",), ("a",), ("b",), ("z",), (None,)], "key string"
    )
    lookup = create_small_dataframe(
        spark, [("a",), ("a",), ("b",), ("c",), (None,)], "key string"
    )
    assert tuple(checks.profile_lookup_join(facts, lookup, "key").first()) == (5, 7, 2)


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
