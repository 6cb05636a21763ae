"""Standalone queries that run each preparation step against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ebbtide.preparation import marketplace, records, registry
from ebbtide.session import run_concurrently
from ebbtide.sources.scratch import materialize
from ebbtide.sources.tables import Tables, load_tables


def _build_pairs(raw: Tables) -> DataFrame:
    return marketplace.build_order_seller_pairs(raw("order_items"), raw("shop_orders"))


def _materialize_pairs(raw: Tables) -> DataFrame:
    return materialize(_build_pairs(raw), "pairs")


def validate_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw CSV records would fail ingestion, and in which column."""
    return records.validate_records(load_tables(spark, data_dir)("csv_records"))


def pre_order_items(
    spark: SparkSession, data_dir: str, require_products: bool = False
) -> DataFrame:
    """Return distinct sold items with product and order columns and days to shipping deadline."""
    raw = load_tables(spark, data_dir)
    run_concurrently(
        spark,
        lambda: marketplace.check_primary_keys(raw, "products", "shop_orders"),
        lambda: marketplace.check_product_lookup(raw, require_products),
    )
    return marketplace.prepare_items(
        raw("order_items"), raw("products"), raw("shop_orders")
    )


def pre_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order and seller, with the purchase month."""
    raw = load_tables(spark, data_dir)
    marketplace.check_primary_keys(raw, "shop_orders")
    return marketplace.prepare_orders(_build_pairs(raw))


def pre_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct payment once per seller in its order."""
    raw = load_tables(spark, data_dir)
    return marketplace.prepare_payments(raw("order_payments"), _materialize_pairs(raw))


def pre_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct review once per seller in its order, with answer month and delays."""
    raw = load_tables(spark, data_dir)
    return marketplace.prepare_reviews(raw("order_reviews"), _materialize_pairs(raw))


def pre_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer for each (order, seller) pair, with a padded zip code."""
    raw = load_tables(spark, data_dir)
    marketplace.check_primary_keys(raw, "customers")
    return marketplace.prepare_customers(raw("customers"), _materialize_pairs(raw))


def pre_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sellers with padded zip codes."""
    return marketplace.prepare_sellers(load_tables(spark, data_dir)("sellers"))


def clean_seller_registry(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate tax IDs, group business types and parse opening times in the seller registry."""
    raw_registry = load_tables(spark, data_dir)("seller_registry")
    registry.check_tax_ids(raw_registry, strict)
    return registry.clean_registry(raw_registry)
