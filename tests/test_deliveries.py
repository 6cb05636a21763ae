"""Tests that loading deliveries incrementally matches a full rebuild."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ebbtide.cohorts.calendar import aggregate_monthly_activity
from ebbtide.operators.checks import DataCheckError
from ebbtide.plans import deliveries, queries
from ebbtide.plans.sources import PREPARED_TABLES, preprocess
from ebbtide.sources.schemas import RAW_SCHEMAS
from ebbtide.sources.store import Layer, TableStore
from ebbtide.sources.tables import load_tables
from tests.odd_tables import write_tables
from tests.support import assert_same_rows


def by_month(store, name):
    """Return a prepared table's rows and file paths, each grouped by month partition."""
    df = store.read(Layer.INTERMEDIATE, name)
    rows = {}
    files = {}
    for row in df.withColumn("file", F.input_file_name()).collect():
        month = row.asDict().get("cohort_info")
        rows.setdefault(month, set()).add(row[:-1])
        files.setdefault(month, set()).add(row.file)
    return rows, files


def get_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns for path in Path(store.root).rglob("*.parquet")
    }


def test_late_arriving_rows_rewrite_only_affected_partitions_and_match_full_rebuild(
    spark, odd_data, store, monkeypatch
):
    raw = load_tables(spark, odd_data)
    is_late = {name: F.xxhash64(*raw(name).columns) % 5 == 0 for name in RAW_SCHEMAS}
    initial = {name: raw(name).filter(~is_late[name]) for name in RAW_SCHEMAS}
    # One order first arrives with an incorrect status and month; the last delivery corrects it.
    orders_df = (
        initial["shop_orders"]
        .dropna()
        .join(raw("order_items").dropna(), "order_id", "semi")
    )
    order = orders_df.orderBy("order_id").first()
    is_target = F.col("order_id") == order.order_id
    purchased_at = order.order_purchase_timestamp
    incorrect_values = {
        "order_status": F.lit("shipped"),
        "order_purchase_timestamp": F.expr("TIMESTAMP_NTZ '2015-01-01'"),
    }
    incorrect_df = orders_df.filter(is_target).withColumns(incorrect_values)
    initial["shop_orders"] = (
        initial["shop_orders"].filter(~is_target).unionByName(incorrect_df)
    )

    def read_late_rows(name):
        return raw(name).filter(is_late[name])

    def read_correction(name):
        return (
            raw(name).filter(is_target) if name == "shop_orders" else raw(name).limit(0)
        )

    deliveries.load_delivery(store, initial.get)
    for delivery in (read_late_rows, read_correction):
        before = {name: by_month(store, name) for name in PREPARED_TABLES}
        if delivery is read_correction:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(deliveries, "_summarise_sales", lambda *_: 1 / 0)
                deliveries.load_delivery(store, delivery)
            assert by_month(store, "pre_orders") == before["pre_orders"]
        changes = deliveries.load_delivery(store, delivery)
        for name, reported_months in changes.items():
            for old, new in zip(before[name], by_month(store, name), strict=True):
                changed_months = {
                    month for month in old | new if old.get(month) != new.get(month)
                }
                assert changed_months == set(reported_months)
    assert changes["pre_orders"] == [
        201501,
        100 * purchased_at.year + purchased_at.month,
    ]

    mtimes_before = get_file_mtimes(store)
    deliveries.load_delivery(store, initial.get)
    assert deliveries.load_delivery(store, read_correction) == changes
    assert get_file_mtimes(store) == mtimes_before
    rebuilt = preprocess(store.within("rebuilt"), raw)
    incremental = store.tables(Layer.INTERMEDIATE)
    for name in PREPARED_TABLES:
        assert_same_rows(incremental(name), rebuilt(name))
    assert_same_rows(
        incremental(deliveries.SELLER_MONTHS),
        aggregate_monthly_activity(rebuilt("pre_orders")),
    )
    with pytest.raises(DataCheckError, match="not built from deliveries"):
        deliveries.load_delivery(store.within("rebuilt"), read_correction)


def test_delivery_joins_only_referenced_dimension_rows_and_rejects_duplicate_keys(
    spark, store, tmp_path_factory, monkeypatch
):
    def load(**tables):
        data_dir = write_tables(tmp_path_factory.mktemp("delivery"), **tables)
        deliveries.load_delivery(store, load_tables(spark, data_dir))

    def make_order(n):
        purchased_at = datetime(2018, n, 1)
        return {
            "shop_orders": [(f"o{n}", f"c{n}", "delivered", *[purchased_at] * 5)],
            "order_items": [(f"o{n}", "1", f"p{n}", "s", purchased_at, 9.0, 1.0)],
        }

    def spy_preprocess(scratch, raw, require_products):
        captured.update(
            {name: raw(name).collect() for name in ("customers", "products")}
        )
        return preprocess(scratch, raw, require_products)

    customers = [(f"c{n}", f"person{n}", None, None, None) for n in range(50)]
    captured = {}
    products = [(f"p{n}", f"kind{n}", *[None] * 7) for n in range(50)]
    load(customers=customers, products=products, **make_order(1))
    monkeypatch.setattr(deliveries, "preprocess", spy_preprocess)
    load(**make_order(2))
    assert captured == {"customers": [customers[2]], "products": [products[2]]}
    prepared = store.read(Layer.INTERMEDIATE, "pre_customers").collect()
    assert sorted(row.customer_unique_id for row in prepared) == ["person1", "person2"]
    with pytest.raises(DataCheckError, match="customers repeats its key"):
        load(customers=customers[7:8])
