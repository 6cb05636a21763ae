"""Data quality profiling and seller inactivity queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.exploration import inactivity, profiles
from ebbtide.functions.months import elapsed_days
from ebbtide.functions.text import pad_zip
from ebbtide.operators import checks
from ebbtide.operators.quantiles import describe
from ebbtide.operators.reshape import union_with_label, union_all
from ebbtide.preparation.marketplace import sales
from ebbtide.settings import COHORT, IS_DELIVERED, EVENT_MONTH, KEY, SELLER
from ebbtide.sources.schemas import RAW_SCHEMAS
from ebbtide.sources.tables import load_tables

# Candidate churn thresholds in days, for inactivity gaps per sale and per seller-month.
SALE_GAP_LIMITS = range(20, 900, 30)
MONTHLY_GAP_LIMITS = range(0, 900, 30)

# Inclusive upper bounds of the inactivity bands, in days.
BAND_UPPER_DAYS = (15, 30, 60, 90, 120, 150, 180, 210, 240)

SUMMARY_PERCENTILES = (5, 15, 25, 50, 75, 85, 95, 98)


def _load_delivered_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(load_tables(spark, data_dir)).filter(IS_DELIVERED)


def inactivity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's inactivity gap after each delivered sale."""
    return inactivity.compute_sale_gaps(_load_delivered_sales(spark, data_dir))


def seller_maturity_curve(
    spark: SparkSession,
    data_dir: str,
    first_cohort: int = 201701,
    last_cohort: int = 201806,
) -> DataFrame:
    """Compute the cumulative share of sales by seller tenure, grouped by month of first sale."""
    return inactivity.compute_maturity_curve(
        _load_delivered_sales(spark, data_dir), first_cohort, last_cohort
    )


def inactivity_exceedance(
    spark: SparkSession, data_dir: str, before: int = 201712
) -> DataFrame:
    """Compute the exceedance rate of each candidate churn threshold, per sale and seller-month.

    Seller-months are limited to cohorts earlier than ``before``, because later gaps have had less
    time to grow (right censoring).
    """
    daily_gaps = inactivity.compute_daily_gaps(_load_delivered_sales(spark, data_dir))
    monthly_gaps = inactivity.compute_max_monthly_gaps(daily_gaps, before)
    exceedance_by_grain = {
        "sale": inactivity.compute_exceedance(
            daily_gaps, SALE_GAP_LIMITS, stands_for="n_sales"
        ),
        "seller_month": inactivity.compute_exceedance(monthly_gaps, MONTHLY_GAP_LIMITS),
    }
    return union_with_label(exceedance_by_grain, "grain")


def recovery_by_day_band(
    spark: SparkSession, data_dir: str, before: int = 201712
) -> DataFrame:
    """Compute the share of inactive sellers that reactivate within each band of inactive days."""
    daily_gaps = inactivity.compute_daily_gaps(_load_delivered_sales(spark, data_dir))
    return inactivity.compute_recovery_by_band(
        inactivity.compute_max_monthly_gaps(daily_gaps, before), BAND_UPPER_DAYS
    )


def recovery_by_month_gap(
    spark: SparkSession, data_dir: str, before: int = 201707
) -> DataFrame:
    """Compute recovery rates by gap between active months, for months earlier than ``before``."""
    sales_before_cutoff = _load_delivered_sales(spark, data_dir).filter(
        F.col(EVENT_MONTH) < before
    )
    return inactivity.compute_recovery_by_gap(sales_before_cutoff)


def seller_idle_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense monthly calendar per seller, with the idle streak and next active month."""
    return inactivity.build_idle_calendar(_load_delivered_sales(spark, data_dir))


def recovery_by_idle_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of sellers that stay idle or ever reactivate, by idle streak length."""
    return inactivity.compute_recovery_by_streak(seller_idle_calendar(spark, data_dir))


def data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the grain, foreign key and row-level rules in the raw tables."""
    raw = load_tables(spark, data_dir)
    orders = raw("shop_orders")
    items = raw("order_items")
    reviews = raw("order_reviews")
    customers = raw("customers")
    sellers = raw("sellers")

    def count_unmatched(
        df: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        profile = checks.profile_lookup_join(df, lookup_df, join_key)
        return profile.select("n_rows", F.col("n_unmatched").alias("n_violations"))

    rules = {
        "order_grain": checks.grain_violations(orders, ["order_id"]),
        "item_grain": checks.grain_violations(items, ["order_id", "order_item_id"]),
        "payment_grain": checks.grain_violations(
            raw("order_payments"), ["order_id", "payment_sequential"]
        ),
        "review_grain": checks.grain_violations(reviews, ["review_id"]),
        "seller_grain": checks.grain_violations(sellers, [SELLER]),
        "item_has_product": count_unmatched(items, raw("products"), "product_id"),
        "item_has_order": count_unmatched(items, orders, "order_id"),
        "item_has_seller": count_unmatched(items, sellers, SELLER),
        "order_has_customer": count_unmatched(orders, customers, "customer_id"),
        "answer_after_creation": checks.count_violations(
            reviews,
            F.expr("(review_answer_timestamp >= review_creation_date) IS NOT TRUE"),
        ),
        "customer_ids_differ": checks.count_violations(
            customers, F.expr("customer_unique_id = customer_id")
        ),
    }
    return union_with_label(rules, "rule_name").withColumn(
        "passed", F.col("n_violations") == 0
    )


def column_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of every column in the raw tables."""
    raw = load_tables(spark, data_dir)
    return union_with_label(
        {name: profiles.compute_null_rates(raw(name)) for name in RAW_SCHEMAS},
        "table_name",
    )


def key_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile key cardinalities to show which relations are one-to-many and their fan-out."""
    raw = load_tables(spark, data_dir)
    items = raw("order_items")
    customers = raw("customers")
    person_key = "customer_unique_id"
    # Inner join, then union all customers to keep those without orders: an outer join could not
    # split a skewed customer key across tasks.
    purchases = union_all(
        [customers.join(raw("shop_orders"), "customer_id"), customers]
    )
    relations = {
        "payment_types_per_order": (raw("order_payments"), "order_id", "payment_type"),
        "reviews_per_order": (raw("order_reviews"), "order_id", "review_id"),
        "sellers_per_order": (items, "order_id", SELLER),
        "sellers_per_product": (items, "product_id", SELLER),
        "orders_per_seller": (items, SELLER, "order_id"),
        "zips_per_person": (customers, person_key, "customer_zip_code_prefix"),
        "orders_per_person": (purchases, person_key, "order_id"),
    }
    cardinalities = {
        name: profiles.profile_cardinality(*relation)
        for name, relation in relations.items()
    }
    return union_with_label(cardinalities, "relation")


def order_status_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status and whether they have items. An order counts once per seller."""
    raw = load_tables(spark, data_dir)
    seller_counts = (
        raw("order_items")
        .select("order_id", SELLER)
        .distinct()
        .groupBy("order_id")
        .count()
    )
    orders = raw("shop_orders").join(seller_counts, "order_id", "left")
    return profiles.value_counts(
        orders.withColumn("has_items", F.col("count").isNotNull()),
        ["has_items", "order_status"],
        stands_for="coalesce(count, 1)",
    )


def describe_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review response delays and orders per seller, with exact percentiles."""
    raw = load_tables(spark, data_dir)
    delay = elapsed_days("review_creation_date", "review_answer_timestamp")
    order_counts = profiles.count_distinct_per_key(
        raw("order_items"), SELLER, "order_id"
    )
    orders_per_seller = (
        raw("sellers").select(SELLER).distinct().join(order_counts, SELLER, "left")
    )
    # An extra null affects no statistic, but ensures that an empty measure still gets a row.
    null_row = spark.sql("SELECT bigint(NULL) AS value")
    measures = {
        "review_delay": null_row.union(raw("order_reviews").select(delay)),
        "orders_per_seller": null_row.union(
            orders_per_seller.selectExpr("coalesce(n, 0)")
        ),
    }
    values = union_with_label(measures, "measure").withColumn(
        "value", F.col("value").cast("double")
    )
    percentile_cols = [f"p{percent}" for percent in SUMMARY_PERCENTILES]
    return describe(values, ["measure"], SUMMARY_PERCENTILES).select(
        "measure", "n", "mean", "std", "min_value", *percentile_cols, "max_value"
    )


def zip_set_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap of zip codes across the customer, seller and geolocation tables."""
    raw = load_tables(spark, data_dir)
    zips = {
        "customers": raw("customers").select(pad_zip("customer_zip_code_prefix")),
        "sellers": raw("sellers").select(pad_zip("seller_zip_code_prefix")),
        "geolocation": raw("geolocation").select(
            pad_zip("geolocation_zip_code_prefix")
        ),
    }
    return profiles.compute_set_overlap(zips).withColumnRenamed("n", "n_zips")


def score_label_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched sellers on each side of the score-label join, per cohort."""
    tables = load_tables(spark, data_dir)
    overlap = checks.count_key_overlap(
        tables("score_runs"), tables("label_runs"), KEY, by=COHORT
    )
    return overlap.toDF(COHORT, "n_both", "n_score_only", "n_label_only")
