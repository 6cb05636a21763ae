"""Adds seller and month keys to the marketplace fact tables.

Only items have a seller ID, so orders, payments, reviews and customers get theirs from a bridge
table of distinct (order, seller) pairs. Order, product and customer keys can be heavily skewed,
so joins on them first scan for hot keys. Pass materialized tables to avoid recomputation.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.months import to_cohort, elapsed_days
from ebbtide.functions.text import pad_zip
from ebbtide.operators.checks import DataCheckError, profile_lookup_join, require_unique
from ebbtide.operators.reshape import nan_to_null
from ebbtide.operators.skew import hot_keys, salted_join
from ebbtide.session import run_concurrently
from ebbtide.settings import EVENT_MONTH, SELLER
from ebbtide.sources.tables import Tables

logger = logging.getLogger(__name__)

PURCHASE_TIMESTAMP = "order_purchase_timestamp"
_SOLD_ITEM_COLUMNS = ("order_id", "product_id", SELLER, "price", "freight_value")
_ORDER_COLUMNS = ("customer_id", PURCHASE_TIMESTAMP, "order_status")
PRIMARY_KEYS: Mapping[str, str] = {
    "products": "product_id",
    "shop_orders": "order_id",
    "customers": "customer_id",
}


def check_primary_keys(raw: Tables, *table_names: str) -> None:
    """Raise if any of the given lookup tables has duplicate keys, which would fan out joins."""
    require_unique({name: raw(name).select(PRIMARY_KEYS[name]) for name in table_names})


def check_product_lookup(raw: Tables, require_products: bool = False) -> int:
    """Count and log items with no matching product; raise instead if ``require_products``."""
    join_stats = profile_lookup_join(
        raw("order_items"), raw("products"), "product_id"
    ).first()
    if join_stats.n_joined != join_stats.n_rows:
        raise DataCheckError(
            f"products repeats its key: {join_stats.n_rows} items would become {join_stats.n_joined}"
        )
    if join_stats.n_unmatched:
        message = (
            f"{join_stats.n_unmatched} of {join_stats.n_rows} items have no product"
        )
        if require_products:
            raise DataCheckError(message)
        logger.warning(message)
    return join_stats.n_unmatched


def build_order_seller_pairs(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the distinct (order, seller) pairs in ``items`` with order columns and purchase month.

    ``order_known`` is null for pairs with no match in ``orders``.
    """
    pairs = items.select("order_id", SELLER).dropna(subset=SELLER).distinct()
    order_facts = orders.withColumns(
        {EVENT_MONTH: to_cohort(PURCHASE_TIMESTAMP), "order_known": F.lit(True)}
    )
    return pairs.join(order_facts, "order_id", "left")


def prepare_orders(pairs: DataFrame) -> DataFrame:
    """Return one row per known order and seller, regardless of order status."""
    return pairs.filter("order_known").drop("order_known", "customer_id")


def build_sold_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join sold items to their orders and add the days from purchase to shipping deadline.

    Identical units of a product within an order are deduplicated.
    """
    days_to_post = elapsed_days(PURCHASE_TIMESTAMP, "shipping_limit_date").alias(
        "days_to_post"
    )
    units = nan_to_null(
        items.select(*_SOLD_ITEM_COLUMNS, "shipping_limit_date")
    ).dropna(subset=SELLER)
    if hot_order_ids := hot_keys(items, "order_id"):
        units = units.distinct()
    return (
        salted_join(
            units,
            orders.select("order_id", *_ORDER_COLUMNS),
            "order_id",
            hot_order_ids,
            how="left",
        )
        .select(*_SOLD_ITEM_COLUMNS, *_ORDER_COLUMNS, days_to_post)
        .distinct()
        .withColumn(EVENT_MONTH, to_cohort(PURCHASE_TIMESTAMP))
    )


def prepare_items(
    items: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Enrich the output of ``build_sold_items`` with product attributes."""
    product_columns = [column for column in products.columns if column != "product_id"]
    sold_items, hot_product_ids = run_concurrently(
        items.sparkSession,
        lambda: build_sold_items(items, orders),
        lambda: hot_keys(items, "product_id"),
    )
    enriched = salted_join(
        sold_items, nan_to_null(products), "product_id", hot_product_ids, how="left"
    )
    return enriched.select(
        *_SOLD_ITEM_COLUMNS,
        *product_columns,
        *_ORDER_COLUMNS,
        EVENT_MONTH,
        "days_to_post",
    )


def _join_order_sellers(
    facts: DataFrame, sellers: DataFrame, distinct: bool
) -> DataFrame:
    """Join facts to sellers on ``order_id``, handling key skew on either side.

    Facts are deduplicated before the join if ``distinct`` is set or they contain hot keys.
    """
    fact_hot_keys, seller_hot_keys = run_concurrently(
        facts.sparkSession,
        lambda: hot_keys(facts, "order_id"),
        lambda: hot_keys(sellers, "order_id"),
    )
    facts = facts.distinct() if distinct or fact_hot_keys else facts
    return salted_join(facts, sellers, "order_id", fact_hot_keys, seller_hot_keys)


def prepare_payments(payments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct payment once per seller in its order, without splitting the amount."""
    sellers = pairs.select("order_id", SELLER, EVENT_MONTH, "order_status")
    return _join_order_sellers(nan_to_null(payments), sellers, distinct=True)


def prepare_reviews(reviews: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct review once per seller in its order, keyed by its answer month."""
    sent_column = "review_creation_date"
    answered_column = "review_answer_timestamp"
    timing_columns = {
        EVENT_MONTH: to_cohort(answered_column),
        "delay_answer_review": elapsed_days(sent_column, answered_column),
        "days_to_review": elapsed_days(PURCHASE_TIMESTAMP, answered_column),
        "days_to_sent_survey": elapsed_days(PURCHASE_TIMESTAMP, sent_column),
    }
    review_columns = [
        column
        for column in reviews.columns
        if column not in (sent_column, answered_column)
    ]
    sellers = pairs.select("order_id", SELLER, "order_status", PURCHASE_TIMESTAMP)
    return (
        _join_order_sellers(reviews, sellers, distinct=False)
        .withColumns(timing_columns)
        .select(*review_columns, SELLER, "order_status", *timing_columns)
        .distinct()
    )


def prepare_customers(customers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the customer for each (order, seller) pair, with a padded zip code."""
    zip_column = "customer_zip_code_prefix"
    customer_columns = [
        column for column in customers.columns if column != "customer_id"
    ]
    purchases = pairs.select(
        "customer_id", "order_id", SELLER, EVENT_MONTH, "order_status"
    )
    cleaned = customers.withColumn(zip_column, pad_zip(zip_column))
    hot_customer_ids = hot_keys(pairs, "customer_id")
    return salted_join(purchases, cleaned, "customer_id", hot_customer_ids).select(
        "order_id", SELLER, *customer_columns, EVENT_MONTH, "order_status"
    )


def prepare_sellers(sellers: DataFrame) -> DataFrame:
    """Return deduplicated sellers with padded zip codes."""
    zip_column = "seller_zip_code_prefix"
    return (
        sellers.dropna(subset=SELLER)
        .withColumn(zip_column, pad_zip(zip_column))
        .distinct()
    )


def sales(raw: Tables) -> DataFrame:
    """Return the (order, seller) pairs with a purchase timestamp, regardless of order status."""
    return build_order_seller_pairs(raw("order_items"), raw("shop_orders")).dropna(
        subset=PURCHASE_TIMESTAMP
    )
