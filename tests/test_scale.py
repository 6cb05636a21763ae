"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from ebbtide.exploration.queries import key_cardinality_profile
from ebbtide.features import catalog
from ebbtide.features.trailing import compute_trailing_features
from ebbtide.functions.months import cohort_range
from ebbtide.operators.skew import hot_keys, salted_join
from ebbtide.plans.sources import preprocess
from ebbtide.preparation import queries as preparation
from ebbtide.preparation import sql as preparation_sql
from ebbtide.scoring.score_map import ScoreMap
from ebbtide.session import temporary_conf
from ebbtide.sources.buckets import BucketSpec
from ebbtide.sources.store import Layer
from ebbtide.sources.tables import load_tables
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql

# Makes a few thousand rows behave like tables that are too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
}
N_ROWS = 6000


@pytest.fixture(scope="module")
def skewed_data(spark, tmp_path_factory):
    """Write multi-file tables where one order, product and customer each have a third of the rows."""

    def make_key(row_id, hot_remainder):
        return "0" if row_id % 3 == hot_remainder else str(row_id)

    ids = range(N_ROWS)
    purchased_at = datetime(2018, 1, 1)
    tables = {
        "shop_orders": [
            (str(n), make_key(n, 2), "delivered", *[purchased_at] * 5) for n in ids
        ],
        "order_items": [
            (make_key(n, 0), str(n), make_key(n, 1), "s", purchased_at, n / 7, 1.0)
            for n in ids
        ],
        "order_payments": [(make_key(n, 0), n, "voucher", 1, n / 7) for n in ids],
        "order_reviews": [
            (str(n / 7), make_key(n, 0), 5, None, None, purchased_at, purchased_at)
            for n in ids
        ],
        "products": [(str(n), *[None] * 8) for n in ids],
        "customers": [(str(n), str(n), None, None, None) for n in ids],
    }
    staging_dir = write_tables(tmp_path_factory.mktemp("single"), **tables)
    data_dir = tmp_path_factory.mktemp("skewed")
    for name in tables:
        df = spark.read.parquet(f"{staging_dir}/{name}.parquet")
        df.repartition(4).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def get_skew_join_keys(plan):
    """Return the join keys that are split by AQE skew handling or salting."""
    return set(
        re.findall(r"Join(?:\(skew=true\) \[| \[(?=\w+#\d+, _salt#))(\w+)#", plan)
    )


def get_shuffle_row_counts(plan):
    """Yield the per-partition row counts of each shuffle in a physical plan."""
    if plan.nodeName() == "Exchange":
        partitions = plan.execute().toJavaRDD().glom().collect()
        yield [len(partition) for partition in partitions]
    for index in range(plan.children().size()):
        yield from get_shuffle_row_counts(plan.children().apply(index))


@pytest.mark.parametrize(
    ("query", "hot_keys"),
    [
        (preparation.pre_order_items, {"order_id", "product_id"}),
        (preparation.pre_payments, {"order_id"}),
        (preparation.pre_reviews, {"order_id"}),
        (preparation.pre_customers, {"customer_id"}),
        (key_cardinality_profile, {"customer_id"}),
    ],
)
def test_skewed_joins_are_split(spark, skewed_data, capsys, query, hot_keys):
    with temporary_conf(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(query(spark, skewed_data), capsys)
    assert get_skew_join_keys(plan) == hot_keys


@pytest.mark.parametrize(
    "name", ["pre_order_items", "pre_payments", "pre_reviews", "pre_customers"]
)
def test_shuffle_partitions_are_balanced_without_aqe(spark, skewed_data, name):
    with temporary_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        result = getattr(preparation, name)(spark, skewed_data)
        shuffles = list(
            get_shuffle_row_counts(result._jdf.queryExecution().executedPlan())
        )
        assert_same_rows(
            result, run_sql(getattr(preparation_sql, name.upper()), skewed_data)
        )
    assert len(shuffles) >= 2 and all(
        max(counts) < 2 * sum(counts) / len(counts) for counts in shuffles
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_replicates_only_hot_key_rows(spark, how):
    left = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    right = spark.range(3000).selectExpr(
        "IF(id < 2, 1, IF(id % 2 = 0, 4, id)) AS key", "id AS no"
    )
    with temporary_conf(
        spark, {**LARGE_SCALE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        left_hot_keys = hot_keys(left, "key")
        right_hot_keys = hot_keys(right, "key") if how == "inner" else {}
        joined = salted_join(left, right, "key", left_hot_keys, right_hot_keys, how)
        n_shuffled = sum(
            map(
                sum, get_shuffle_row_counts(joined._jdf.queryExecution().executedPlan())
            )
        )
        assert_same_rows(joined, left.join(right, "key", how))
        assert not hot_keys(left, "id") and not hot_keys(left.limit(0), "key")
    assert (len(left_hot_keys), len(right_hot_keys)) == (
        2,
        how == "inner",
    ) and n_shuffled < 12_250


@pytest.fixture
def skewed_parties(spark):
    """Build customers, sellers and geolocations; one seller and one zip have a third of the rows."""
    ids = spark.range(N_ROWS, numPartitions=4)
    skewed_zip_expr = "string(10000 + IF(id % 3 = 1, 0, id))"
    customers = ids.selectExpr(
        "string(id) AS order_id",
        "string(IF(id % 3 = 0, 0, id)) AS seller_id",
        f"{skewed_zip_expr} AS customer_zip_code_prefix",
        "201801 AS cohort_info",
        "'delivered' AS order_status",
    )
    sellers = ids.selectExpr(
        "string(id) AS seller_id", f"{skewed_zip_expr} AS seller_zip_code_prefix"
    )
    geolocations = ids.selectExpr(
        "string(10000 + id)", "id / 100", "id / 90", "'city'", "'QA'"
    )
    columns = (
        f"geolocation_{name}"
        for name in ("zip_code_prefix", "lat", "lng", "city", "state")
    )
    return customers, sellers, geolocations.toDF(*columns)


def test_grouped_scoring_uses_skew_join_for_hot_key(spark, capsys):
    df = spark.range(N_ROWS, numPartitions=4).selectExpr(
        "string(IF(id % 3 = 0, 0, id % 200)) AS state", f"id / {N_ROWS} AS proba"
    )
    with temporary_conf(spark, LARGE_SCALE_CONF):
        plan = get_final_plan(
            ScoreMap.fit(df, "state").apply(df, group="state"), capsys
        )
    assert "Join(skew=true)" in plan


def test_trailing_features_prune_partitions_outside_window(spark, tiny_data, store):
    facts = preprocess(store, load_tables(spark, tiny_data))("pre_orders")

    def compute_features():
        options = {
            "entity": "seller_id",
            "month": "cohort_info",
            "facts_are_stored": True,
        }
        df = compute_trailing_features(
            facts, catalog.ORDERS_SPEC, cohorts=[201803], windows=[9], **options
        )
        return df.toArrow()

    expected = compute_features()
    window_partitions = {
        f"cohort_info={month}" for month in cohort_range(201706, 201802)
    }
    data_files = Path(store.root).glob("*/intermediate/pre_orders/*/*/*.parquet")
    pruned_files = [
        file for file in data_files if file.parent.name not in window_partitions
    ]
    for file in pruned_files:
        file.write_text("Deliberately corrupted for the test.")
    assert pruned_files and expected.num_rows
    assert_same_rows(compute_features(), expected)
