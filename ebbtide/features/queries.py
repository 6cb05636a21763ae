"""Per-source feature queries that read directly from a directory of source tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.cohorts.audience import select_eligible_sellers
from ebbtide.cohorts.calendar import aggregate_monthly_activity
from ebbtide.features import catalog, custom
from ebbtide.features.catalog import FEATURE_COHORTS
from ebbtide.features.spec import Aggregate, FeatureSpec, Formula
from ebbtide.features.trailing import (
    get_lookback_months,
    compute_trailing_features,
    pivot_windows,
)
from ebbtide.functions.months import to_cohort, cohort_range, shift_cohort
from ebbtide.operators.reshape import nan_to_null
from ebbtide.preparation import marketplace
from ebbtide.settings import DEFAULTS, IS_DELIVERED, EVENT_MONTH, SELLER
from ebbtide.sources.scratch import materialize
from ebbtide.sources.tables import Tables, load_tables

# Example spec for a different entity: customers in a wholesale orders table.
CUSTOMER_ORDERS_SPEC = FeatureSpec(
    derived={"finished_price": "IF(o_orderstatus = 'F', o_totalprice, NULL)"},
    features=[
        Aggregate("n_orders", "count"),
        Aggregate("n_priorities", "nunique", "o_orderpriority"),
        Aggregate("sum_price", "sum", "o_totalprice"),
        Aggregate("median_price", "median", "o_totalprice"),
        Aggregate("max_finished_price", "max", "finished_price"),
        Formula("orders_per_month", "n_orders / window_months"),
    ],
)

# Example spec that combines built-in and custom aggregates.
SELLING_PATTERNS_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    derived={
        name: f"IF(abs({name}) < double('inf'), {name}, NULL)"
        for name in ("price", "freight_value")
    },
    features=[
        Aggregate("n_items", "count"),
        custom.weighted_mean("weighted_freight", "freight_value", weight="price"),
        custom.latest_value("last_price", "price", time=marketplace.PURCHASE_TIMESTAMP),
        custom.concentration("product_concentration", "product_id"),
        custom.longest_gap("longest_gap_days", marketplace.PURCHASE_TIMESTAMP),
    ],
)


def _compute_audience_features(
    raw: Tables,
    spec: FeatureSpec,
    cohorts: Sequence[int],
    prepare_facts: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute features for eligible sellers from facts built on (order, seller) pairs.

    Only order features need the other order timestamps, so those columns are pruned otherwise.
    Pairs are filtered to the lookback months except for reviews, which are dated by their answer
    and can belong to purchases outside those months.
    """
    pairs = marketplace.build_order_seller_pairs(raw("order_items"), raw("shop_orders"))
    if spec is not catalog.ORDERS_SPEC:
        fact_cols = [
            "customer_id",
            "order_status",
            marketplace.PURCHASE_TIMESTAMP,
            EVENT_MONTH,
        ]
        pairs = pairs.select("order_id", SELLER, *fact_cols)
    if spec is not catalog.REVIEWS_SPEC:
        max_lookback = max(DEFAULTS.history_months, *DEFAULTS.windows)
        pairs = pairs.filter(
            F.col(EVENT_MONTH).isin(get_lookback_months(cohorts, max_lookback))
        )
    pairs = materialize(pairs, "pairs")
    return compute_trailing_features(
        prepare_facts(pairs),
        spec,
        entity=SELLER,
        month=EVENT_MONTH,
        cohorts=cohorts,
        windows=DEFAULTS.windows,
        audience=select_eligible_sellers(
            aggregate_monthly_activity(pairs), cohorts, DEFAULTS
        ),
    )


def features_orders(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = FEATURE_COHORTS
) -> DataFrame:
    """Compute order counts, delivery delays, recency and trend per seller, cohort and window."""
    raw = load_tables(spark, data_dir)
    return _compute_audience_features(
        raw, catalog.ORDERS_SPEC, cohorts, marketplace.prepare_orders
    )


def features_items(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = FEATURE_COHORTS
) -> DataFrame:
    """Compute price, freight, product and trend features per seller, cohort and window."""
    raw = load_tables(spark, data_dir)
    items = marketplace.prepare_items(
        raw("order_items"), raw("products"), raw("shop_orders")
    )
    return _compute_audience_features(
        raw, catalog.ITEMS_SPEC, cohorts, lambda _pairs: items
    )


def features_reviews(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = FEATURE_COHORTS
) -> DataFrame:
    """Compute review score and response delay features per seller and cohort, pivoted by window."""
    raw = load_tables(spark, data_dir)
    prepare_facts = partial(marketplace.prepare_reviews, raw("order_reviews"))
    features = _compute_audience_features(
        raw, catalog.REVIEWS_SPEC, cohorts, prepare_facts
    )
    return pivot_windows(features, DEFAULTS.windows)


def features_payments(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = FEATURE_COHORTS
) -> DataFrame:
    """Compute payment features per seller, cohort and window, overall and by credit card use."""
    raw = load_tables(spark, data_dir)
    prepare_facts = partial(marketplace.prepare_payments, raw("order_payments"))
    return _compute_audience_features(
        raw, catalog.PAYMENTS_SPEC, cohorts, prepare_facts
    )


def features_customers(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = FEATURE_COHORTS
) -> DataFrame:
    """Count distinct buyers, zip prefixes and states per seller and cohort, pivoted by window."""
    raw = load_tables(spark, data_dir)
    prepare_facts = partial(marketplace.prepare_customers, raw("customers"))
    features = _compute_audience_features(
        raw, catalog.CUSTOMERS_SPEC, cohorts, prepare_facts
    )
    return pivot_windows(features, DEFAULTS.windows)


def approx_customer_reach(
    spark: SparkSession, data_dir: str, cohorts: Sequence[int] = FEATURE_COHORTS
) -> DataFrame:
    """Count orders and estimate distinct buyers and zip codes per seller, cohort and window.

    Windows without sales are omitted. The estimates come from HyperLogLog sketches with a
    standard error under 1%.
    """
    raw = load_tables(spark, data_dir)
    fact_cols = ["order_id", SELLER, "customer_id", "order_status", EVENT_MONTH]
    sales = materialize(marketplace.sales(raw).select(*fact_cols), "sales")
    return compute_trailing_features(
        marketplace.prepare_customers(raw("customers"), sales),
        catalog.APPROX_REACH_SPEC,
        entity=SELLER,
        month=EVENT_MONTH,
        cohorts=cohorts,
        windows=DEFAULTS.windows,
    )


def features_from_spec(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = CUSTOMER_ORDERS_SPEC,
    table: str = "orders",
    entity: str = "o_custkey",
    time: str = "o_orderdate",
    windows: Sequence[int] = DEFAULTS.windows,
) -> DataFrame:
    """Apply a feature spec to a table, returning one row per entity, cohort and non-empty window.

    Cohorts range from the month after the earliest fact to the month after the latest.
    """
    facts = nan_to_null(load_tables(spark, data_dir)(table)).dropna(
        subset=[entity, time]
    )
    min_month, max_month = facts.agg(
        to_cohort(F.min(time)), to_cohort(F.max(time))
    ).first()
    return compute_trailing_features(
        facts,
        spec,
        entity=entity,
        month=to_cohort(time),
        cohorts=(
            cohort_range(shift_cohort(min_month, 1), shift_cohort(max_month, 1))
            if min_month
            else []
        ),
        windows=windows,
        facts_are_stored=True,
    ).withColumnRenamed(entity, "entity_id")


def features_custom_aggregates(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = SELLING_PATTERNS_SPEC,
    windows: Sequence[int] = DEFAULTS.windows,
) -> DataFrame:
    """Compute custom aggregates over sold items per seller, cohort and window.

    Every month with an item in its lookback period is a cohort. Empty windows are omitted.
    """
    raw = load_tables(spark, data_dir)
    orders = raw("shop_orders")
    lags = range(1, max(windows) + 1)
    months = (
        orders.select(to_cohort(marketplace.PURCHASE_TIMESTAMP).alias("month"))
        .dropna()
        .distinct()
    )
    return compute_trailing_features(
        marketplace.build_sold_items(raw("order_items"), orders),
        spec,
        entity=SELLER,
        month=EVENT_MONTH,
        cohorts=sorted(
            {shift_cohort(month, lag) for (month,) in months.collect() for lag in lags}
        ),
        windows=windows,
    )
