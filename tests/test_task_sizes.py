"""Tests that row-expanding steps scale their partition count to keep task sizes bounded."""

import re

import pytest
from pyspark.sql import functions as F

from ebbtide.features import custom, trailing
from ebbtide.features.spec import Aggregate, FeatureSpec
from ebbtide.functions.months import cohort_range

ROWS_PER_TASK = 1800


@pytest.fixture
def tasks(spark, monkeypatch):
    monkeypatch.setattr(trailing, "SPREAD_ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.sparkContext.defaultParallelism + 7


def build_features(spark, n_tasks, feature, **options):
    """Compute trailing features from one fact row per entity, each falling in 18 windows."""
    facts = spark.range(100 * n_tasks).selectExpr(
        "id", "201801 AS month", "id / 7 AS price"
    )
    options |= {"cohorts": cohort_range(201802, 201810), "windows": [3, 6, 9]}
    spec = FeatureSpec([feature])
    return trailing.compute_trailing_features(
        facts, spec, entity="id", month="month", **options
    )


def assert_balanced_partitions(features, n_tasks):
    partition_ids = features.select(F.spark_partition_id().alias("task"))
    row_counts = [size for _, size in partition_ids.groupBy("task").count().collect()]
    assert (
        sum(row_counts) == n_tasks * ROWS_PER_TASK
        and max(row_counts) < 2 * ROWS_PER_TASK
    )


def test_window_merge_of_stored_facts_has_bounded_task_size(spark, tasks):
    features = build_features(
        spark, tasks, Aggregate("total", "sum", "price"), facts_are_stored=True
    )
    assert_balanced_partitions(features, tasks)


def get_shuffle_partition_counts(df, keys):
    """Return the partition count of each shuffle that is hash-partitioned on exactly these keys."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    key_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({key_pattern}(\d+)\)", plan)
    ]


def test_per_value_state_merge_has_bounded_task_size(spark, tasks):
    features = build_features(
        spark, tasks, custom.concentration("focus", "string(price)")
    )
    assert get_shuffle_partition_counts(features, ["_entity", r"v\d+"]) == [tasks]
    assert features.filter("focus = 1").count() == tasks * ROWS_PER_TASK


@pytest.mark.parametrize("function", ["sum", "nunique"])
def test_window_merge_of_computed_facts_has_bounded_task_size(spark, tasks, function):
    assert_balanced_partitions(
        build_features(spark, tasks, Aggregate("value", function, "price")), tasks
    )


def test_median_ranking_has_bounded_task_size(spark, tasks):
    features = build_features(
        spark, tasks, Aggregate("middle", "median", "price"), partitions=2
    )
    assert get_shuffle_partition_counts(features, ["_entity"]) == [2, tasks]
    assert features.filter("middle = id / 7").count() == tasks * ROWS_PER_TASK
