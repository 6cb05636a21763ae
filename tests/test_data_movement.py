"""Tests that jobs avoid unnecessary shuffles and writes."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from ebbtide.operators import checks, key_sets
from ebbtide.plans import deliveries, sources
from ebbtide.session import temporary_conf
from ebbtide.sources import store as stores
from ebbtide.sources.scratch import materialize
from ebbtide.sources.tables import load_tables
from tests.support import assert_same_rows
from tests.test_scale import get_shuffle_row_counts

STATIC_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(df):
    return sum(
        map(sum, get_shuffle_row_counts(df._jdf.queryExecution().executedPlan()))
    )


@pytest.mark.parametrize(
    ("words", "most_shuffled"), [(key_sets.FILTER_WORDS, 200), (1, 6100)]
)
def test_key_set_matches_semi_and_anti_joins(spark, monkeypatch, words, most_shuffled):
    monkeypatch.setattr(key_sets, "FILTER_WORDS", words)
    df = spark.range(6000).selectExpr("id", "string(nullif(id % 3000, 7)) AS key")
    keys_df = spark.range(100).selectExpr("string(nullif(id % 50, 7)) AS key")
    with temporary_conf(spark, STATIC_SHUFFLE_CONF):
        key_set = key_sets.KeySet.of(keys_df)
        for join_type, result_df in (
            ("semi", key_set.matching(df)),
            ("anti", key_set.others(df)),
        ):
            assert_same_rows(result_df, df.join(keys_df, "key", join_type))
            assert count_shuffled_rows(result_df) < most_shuffled


def test_large_prepared_tables_are_not_shuffled_by_month(
    spark, tiny_data, store, monkeypatch
):
    raw, hints = load_tables(spark, tiny_data), []
    expected = sources.preprocess(store.within("small"), raw)
    monkeypatch.setattr(stores, "MOST_GATHERED_ROWS", 0)
    monkeypatch.setattr(
        type(raw("sellers")), "hint", lambda df, *args: hints.append(args) or df
    )
    sources.preprocess(store, raw)
    assert not hints
    for name in sources.PREPARED_TABLES:
        assert_same_rows(store.read(stores.Layer.INTERMEDIATE, name), expected(name))


def test_initial_load_writes_each_table_once(spark, tiny_data, store, monkeypatch):
    written = []
    original_write = stores.TableStore.write

    def spy_write(self, layer, name, *args):
        written.append(name)
        return original_write(self, layer, name, *args)

    monkeypatch.setattr(stores.TableStore, "write", spy_write)
    monkeypatch.setattr(stores, "MOST_GATHERED_ROWS", 0)
    raw = load_tables(spark, tiny_data)
    deliveries.load_delivery(store, raw)
    assert set(sources.PREPARED_TABLES) < set(written) and len(written) == len(
        set(written)
    )
    for name in deliveries.ORDER_FACTS:
        loaded_df = store.read(deliveries.LAYER, f"loaded_{name}").drop("cohort_info")
        assert (
            loaded_df.exceptAll(raw(name)).isEmpty()
            and loaded_df.count() == raw(name).count()
        )


def test_uniqueness_check_shuffles_keys_only_for_duplicate_hashes(spark, monkeypatch):
    checked_keys = []
    original_check = checks.grain_violations
    monkeypatch.setattr(
        checks,
        "grain_violations",
        lambda df, keys: checked_keys.append(keys) or original_check(df, keys),
    )
    # Hashing skips nulls, so these two different keys collide.
    colliding_df = spark.sql("VALUES (1, NULL), (NULL, 1) AS keys(a, b)")
    checks.require_unique({"plain": spark.range(100), "colliding": colliding_df})
    assert checked_keys == [["hash"], ["hash"], ["a", "b"]]
    with pytest.raises(
        checks.DataCheckError, match="twice repeats its key .* in 2 rows"
    ):
        checks.require_unique({"twice": colliding_df.union(colliding_df)})


@pytest.mark.parametrize("layout", [None, stores.BucketSpec("key", 2)])
def test_stored_ids_are_compressed(spark, store, layout):
    ids_df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS key"
    )
    store.write(stores.Layer.RAW, "ids", ids_df, layout)
    assert (
        sum(file.stat().st_size for file in Path(store.root).rglob("*.parquet"))
        < 20_000 * 24
    )


def test_order_ids_are_written_without_dictionary_encoding(spark, store):
    df = spark.range(0, 900, numPartitions=1).selectExpr(
        "md5(string(id div 3)) AS order_id", "string(id % 4) AS order_status"
    )
    for stored_df in (store.write(stores.Layer.RAW, "orders", df), materialize(df)):
        row_group = pq.read_metadata(
            urlparse(stored_df.inputFiles()[0]).path
        ).row_group(0)
        assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [
            False,
            True,
        ]
        assert_same_rows(stored_df, df)
