"""Tests for the trailing-window engine and for features with no exact SQL equivalent."""

import statistics

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ebbtide.features import custom, queries, sql, trailing
from ebbtide.features.catalog import FEATURE_SOURCES, feature_names
from ebbtide.features.spec import Aggregate, CustomAggregate, FeatureSpec, Formula
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.settings import MODEL_FEATURES
from tests.support import assert_same_rows, run_sql, to_pandas


def compute_features(spark, facts, spec, windows=(3,)):
    df = create_small_dataframe(spark, facts, "shop string, month int, x double")
    result = trailing.compute_trailing_features(
        df, spec, entity="shop", month="month", cohorts=[201807], windows=windows
    )
    return {
        row.shop: row[2:] for row in trailing.pivot_windows(result, windows).collect()
    }


def test_catalog_has_370_features_including_production_features():
    names = feature_names((3, 6, 9))
    assert len(set(names)) == 370
    assert set(MODEL_FEATURES) <= set(names)
    assert [len(source.spec.names) for source in FEATURE_SOURCES.values()] == [
        26,
        46,
        17,
        23,
        7,
        4,
    ]


def test_hot_key_medians_match_sql_reference(spark, odd_data, monkeypatch):
    monkeypatch.setattr(trailing, "HOT_ENTITY_ROWS", 40)
    expected = run_sql(sql.FEATURES_FROM_SPEC, odd_data)
    assert_same_rows(queries.features_from_spec(spark, odd_data), expected)


def test_stddev_is_numerically_stable_with_large_values_and_outliers(spark):
    values = [1e9 + 0.01, 1e9 + 0.02, 1e9 + 0.04]
    facts = [("far", 201804 + n, value) for n, value in enumerate(values)] + [
        ("far", 201801, 1.0)
    ]
    facts += [
        ("flat", month, 0.1) for month in (201804, 201805, 201805, 201805, 201806)
    ]
    result = compute_features(
        spark, facts, FeatureSpec([Aggregate("std", "std", "x")]), windows=(3, 6)
    )
    assert result["far"] == pytest.approx(
        [statistics.stdev(values), statistics.stdev([*values, 1])]
    )
    assert result["flat"] == (0, 0)


def test_slope_skips_months_with_no_rows_for_any_entity(spark):
    facts = [("a", 201801, 4.0), ("a", 201806, 10.0), ("b", 201802, None)]
    spec = FeatureSpec([Aggregate("trend", "slope", "x")])
    assert compute_features(spark, facts, spec, windows=(3, 6)) == {
        "a": (None, 3.0),
        "b": (None, 0.0),
    }


@pytest.mark.parametrize("n_cohorts", [0, 70])
def test_distinct_counts_are_exact_for_any_number_of_cohorts(spark, capsys, n_cohorts):
    months = [
        100 * year + month for year in range(2012, 2019) for month in range(1, 13)
    ]
    facts = [
        ("a", month, n * n % k) for n, month in enumerate(months) for k in (3, 7, 11)
    ]
    result = trailing.compute_trailing_features(
        create_small_dataframe(spark, facts, "shop string, month int, x int"),
        FeatureSpec([Aggregate("kinds", "nunique", "x")]),
        entity="shop",
        month="month",
        cohorts=months[5 : 5 + n_cohorts],
        windows=(2, 5),
    )
    assert {(row.cohort, row.window_months): row.kinds for row in result.collect()} == {
        (months[i], window): len(
            {x for _, month, x in facts if month in months[i - window : i]}
        )
        for i in range(5, 5 + n_cohorts)
        for window in (2, 5)
    }
    result.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def test_spec_loads_from_dict_and_supports_feature_subsets(spark):
    spec = FeatureSpec.from_dict(
        {
            "where": "x > 0",
            "derived": {"twice": "2 * x", "more": "twice + 1"},
            "features": [
                {"name": "_total", "function": "sum", "column": "more"},
                {"name": "large", "function": "count", "where": "x > 5"},
                {"name": "monthly", "sql": "_total / window_months"},
            ],
        }
    )
    facts = [
        ("a", 201804, 1.0),
        ("a", 201806, 4.0),
        ("a", 201805, -9.0),
        ("a", 201807, 9.0),
    ]
    assert compute_features(spark, facts, spec) == {"a": (None, 4.0)}
    assert compute_features(spark, facts, spec.only(["monthly"])) == {"a": (4.0,)}


def test_invalid_specs_are_rejected(spark):
    with pytest.raises(ValueError, match="not one of"):
        Aggregate("x", "mode", "x")
    with pytest.raises(AnalysisException, match="no_such_aggregate"):
        compute_features(
            spark, [], FeatureSpec([Formula("y", "no_such_aggregate + 1")])
        )
    as_of_spec = FeatureSpec(
        [Aggregate("n", "nunique", "age")], as_of={"age": "cohort_start"}
    )
    with pytest.raises(ValueError, match="as_of"):
        compute_features(spark, [], as_of_spec)


@pytest.mark.parametrize("dataset", ["odd_data", "large_data"])
def test_approx_customer_reach_is_close_to_exact_counts(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    key = ["seller_id", "cohort", "window_months"]
    estimated = to_pandas(queries.approx_customer_reach(spark, data_dir), *key)
    exact = to_pandas(run_sql(sql.EXACT_CUSTOMER_REACH, data_dir), *key)
    assert estimated[[*key, "n_orders"]].equals(exact[[*key, "n_orders"]])
    count_cols = ["n_buyers", "n_zips"]
    np.testing.assert_allclose(estimated[count_cols], exact[count_cols], rtol=0.03)


def test_custom_aggregates_combine_with_builtin_aggregates_and_formulas(spark):
    product = CustomAggregate(
        "product", ["x"], F.product, F.product, F.abs, where="x != 0"
    )
    mode_count = CustomAggregate(
        "commonest", ["1"], F.count, F.sum, F.max, per="x", where="x > 0"
    )
    spec = FeatureSpec(
        [
            product,
            mode_count,
            custom.concentration("_alike", "x"),
            Aggregate("values", "nunique", "x"),
            Aggregate("middle", "median", "x"),
            Formula("variety", "1 / _alike"),
        ]
    )
    facts = [("a", 201806, x) for x in (2.0, 0.0, None)] + [
        ("a", 201805, -3.0),
        ("b", 201806, 0.0),
    ]
    facts += [("a", 201802, 2.0), ("a", 201807, 9.0)]
    result = compute_features(spark, facts, spec, windows=(3, 6))
    assert result["a"] == pytest.approx((6, 1, 3, 0, 3, 12, 2, 3, 1, 16 / 6))
    assert result["b"] == (None, None, 1, 0, 1) * 2


def test_custom_aggregates_do_not_use_python_workers(spark, odd_data, capsys):
    queries.features_custom_aggregates(spark, odd_data).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and not any(
        word in plan for word in ("Python", "Pandas", "Arrow")
    )
