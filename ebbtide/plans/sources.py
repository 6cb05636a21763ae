"""Jobs that populate the raw and intermediate layers."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.exploration.profiles import profile_columns
from ebbtide.operators.reshape import union_with_label
from ebbtide.preparation import marketplace
from ebbtide.preparation.geography import shipping_distances
from ebbtide.session import run_concurrently
from ebbtide.settings import EVENT_MONTH, SELLER
from ebbtide.sources.buckets import CODEC
from ebbtide.sources.csv_files import read_csv
from ebbtide.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from ebbtide.sources.scratch import materialize
from ebbtide.sources.store import Layer, TableStore, choose_partition_layout
from ebbtide.sources.tables import Tables

SELECT_ALL_SQL = "SELECT * FROM {source}"

PREPARED_TABLES = (
    "pre_order_items",
    "pre_orders",
    "pre_payments",
    "pre_reviews",
    "pre_customers",
    "pre_sellers",
    "customer_seller_distance",
)


def ingest(
    store: TableStore, csv_root: str, selections: Mapping[str, str] | None = None
) -> Tables:
    """Overwrite the raw layer with the eight datasets at ``<csv_root>/<name>.csv``.

    ``selections`` maps dataset names to SQL queries over ``{source}``; the default is
    ``SELECT *``. If a value does not match its declared type, the job fails and all
    eight existing tables are left unchanged.
    """
    selections = selections or {}
    if unknown := selections.keys() - RAW_SCHEMAS.keys():
        raise ValueError(f"there are no datasets named {sorted(unknown)}")

    def load_dataset(name: str) -> DataFrame:
        source = read_csv(store.spark, f"{csv_root}/{name}.csv", RAW_SCHEMAS[name])
        for column in REQUIRED_COLUMNS.intersection(source.columns):
            null_error = F.raise_error(F.lit(f"{name}.{column} must not be empty"))
            source = source.withColumn(column, F.coalesce(column, null_error))
        return store.spark.sql(selections.get(name, SELECT_ALL_SQL), source=source)

    builders = {name: partial(load_dataset, name) for name in RAW_SCHEMAS}
    return store.build_all(Layer.RAW, builders).__getitem__


def profile_raw_layer(raw: Tables) -> DataFrame:
    """Compute counts and totals for every raw column, to reconcile the layer with its source."""
    return union_with_label(
        {name: profile_columns(raw(name)) for name in RAW_SCHEMAS}, "table_name"
    )


def preprocess(
    store: TableStore, raw: Tables, require_products: bool = False
) -> Tables:
    """Validate the raw tables' keys, then overwrite the seven intermediate tables together.

    Fact tables are partitioned by month so that a cohort's features scan only earlier months.
    """
    orders = raw("shop_orders")
    items = raw("order_items")
    *_, monthly_layout, pairs = run_concurrently(
        store.spark,
        lambda: marketplace.check_primary_keys(raw, *marketplace.PRIMARY_KEYS),
        lambda: marketplace.check_product_lookup(raw, require_products),
        lambda: choose_partition_layout(EVENT_MONTH, items.count()),
        lambda: materialize(
            marketplace.build_order_seller_pairs(items, orders), "pairs", CODEC
        ),
    )

    def write_facts(layer: TableStore) -> dict[str, DataFrame]:
        products, payments, reviews = map(
            raw, ("products", "order_payments", "order_reviews")
        )
        builders = {
            "pre_order_items": partial(
                marketplace.prepare_items, items, products, orders
            ),
            "pre_orders": partial(marketplace.prepare_orders, pairs),
            "pre_payments": partial(marketplace.prepare_payments, payments, pairs),
            "pre_reviews": partial(marketplace.prepare_reviews, reviews, pairs),
        }
        return layer.build_all(Layer.INTERMEDIATE, builders, monthly_layout)

    def write_dimensions_and_distances(layer: TableStore) -> dict[str, DataFrame]:
        write = partial(layer.write, Layer.INTERMEDIATE)
        customers = marketplace.prepare_customers(raw("customers"), pairs)
        customers, sellers = run_concurrently(
            store.spark,
            partial(write, "pre_customers", customers, monthly_layout),
            partial(write, "pre_sellers", marketplace.prepare_sellers(raw("sellers"))),
        )
        distances = shipping_distances(customers, sellers, raw("geolocation"))
        distances = write("customer_seller_distance", distances, monthly_layout)
        return {
            "pre_customers": customers,
            "pre_sellers": sellers,
            "customer_seller_distance": distances,
        }

    with store.replacing(Layer.INTERMEDIATE) as layer:
        jobs = partial(write_facts, layer), partial(
            write_dimensions_and_distances, layer
        )
        facts, dimensions_and_distances = run_concurrently(store.spark, *jobs)
    return (facts | dimensions_and_distances).__getitem__


def profile_intermediate_layer(prepared: Tables) -> DataFrame:
    """Count rows, sellers and orders per prepared table and month, reporting null months as 0."""
    per_month = (
        union_with_label(
            {name: prepared(name) for name in PREPARED_TABLES}, "table_name"
        )
        .fillna({EVENT_MONTH: 0})
        .groupBy("table_name", EVENT_MONTH)
    )
    return per_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(SELLER).alias("n_sellers"),
        F.count_distinct("order_id").alias("n_orders"),
    )
