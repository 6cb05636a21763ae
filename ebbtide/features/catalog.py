"""Seller feature catalog: one feature spec for each of the six sources."""

from collections.abc import Sequence
from dataclasses import dataclass

from ebbtide.features.spec import Aggregate, FeatureSpec, Formula
from ebbtide.functions.months import cohort_range, elapsed_days_sql
from ebbtide.settings import IS_DELIVERED, STATE

# Default cohorts to build features for.
FEATURE_COHORTS = tuple(cohort_range(201710, 201809))

SUMMARY_STATS = ("mean", "std", "max", "min")
SUM_AND_SUMMARY_STATS = ("sum", *SUMMARY_STATS)

PURCHASE_TIME_COL = "order_purchase_timestamp"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
APPROVAL_TIME_COL = "order_approved_at"
SHIPPING_TIME_COL = "order_delivered_carrier_date"
DELIVERY_TIME_COL = "order_delivered_customer_date"

PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
REVIEW_MEASURES = (
    "review_score",
    "days_to_review",
    "delay_answer_review",
    "days_to_sent_survey",
)

IS_CREDIT_CARD = "payment_type = 'credit_card'"
IS_NOT_CREDIT_CARD = "payment_type <> 'credit_card'"
ZIP_COL = "customer_zip_code_prefix"


def _build_aggregates(
    functions: Sequence[str], *columns: str, label: str = "{}", where: str = "true"
) -> list[Aggregate]:
    """Build one aggregate per column and function, named ``<function>_<label>``."""
    return [
        Aggregate(f"{function}_{label.format(column)}", function, column, where)
        for column in columns
        for function in functions
    ]


def _cap_at_cohort_start(time_col: str) -> str:
    """Return SQL that replaces a null or later timestamp with the cohort start."""
    return f"least({time_col}, cohort_start)"


_AS_OF_DELAYS = {
    "days_to_order_approval": elapsed_days_sql(
        PURCHASE_TIME_COL, _cap_at_cohort_start(APPROVAL_TIME_COL)
    ),
    "days_to_order_posting": elapsed_days_sql(
        PURCHASE_TIME_COL, _cap_at_cohort_start(SHIPPING_TIME_COL)
    ),
    "days_to_order_delivery": elapsed_days_sql(
        PURCHASE_TIME_COL, _cap_at_cohort_start(DELIVERY_TIME_COL)
    ),
    "diff_days_actual_estimated_delivery": elapsed_days_sql(
        _cap_at_cohort_start(DELIVERY_TIME_COL), ESTIMATED_DELIVERY_COL
    ),
}

ORDERS_SPEC = FeatureSpec(
    derived={
        "estimated_days_to_order_delivery": elapsed_days_sql(
            PURCHASE_TIME_COL, ESTIMATED_DELIVERY_COL
        )
    },
    as_of=_AS_OF_DELAYS,
    settled_at=f"""IF({APPROVAL_TIME_COL} IS NULL OR {SHIPPING_TIME_COL} IS NULL OR {DELIVERY_TIME_COL} IS NULL,
        NULL, greatest({APPROVAL_TIME_COL}, {SHIPPING_TIME_COL}, {DELIVERY_TIME_COL}))""",
    features=[
        Aggregate("total_orders", "count"),
        Aggregate("nunique_cohorts", "active_months"),
        *_build_aggregates(
            SUMMARY_STATS, "estimated_days_to_order_delivery", *_AS_OF_DELAYS
        ),
        Aggregate("_last_purchase", "max", PURCHASE_TIME_COL),
        Formula("recency", elapsed_days_sql("_last_purchase", "cohort_start")),
        Formula("mean_frequency", "total_orders / window_months"),
        Formula("rate_nunique_cohorts", "nunique_cohorts / window_months"),
        Aggregate("slope_nunique_order_id", "slope"),
    ],
)

ITEMS_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    features=[
        Aggregate("nunique_products", "nunique", "product_id"),
        Aggregate("count_total_unq_products", "count"),
        *_build_aggregates(
            SUM_AND_SUMMARY_STATS, "price", "freight_value", label="{}_products"
        ),
        *_build_aggregates(
            SUMMARY_STATS, *PRODUCT_MEASURES, "days_to_post", label="{}_products"
        ),
        Aggregate("slope_sum_price", "slope", "price"),
        Aggregate("slope_count_product_id", "slope"),
    ],
)

REVIEWS_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    derived={"review_score": "bigint(review_score)"},
    features=[
        Aggregate("nunique_review", "nunique", "review_id"),
        *_build_aggregates(SUMMARY_STATS, *REVIEW_MEASURES),
    ],
)

PAYMENTS_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    derived={
        name: f"bigint({name})"
        for name in ("payment_sequential", "payment_installments")
    },
    features=[
        *_build_aggregates(SUMMARY_STATS, "payment_value", label="value"),
        *_build_aggregates(("max", "median", "min"), "payment_sequential"),
        Aggregate(
            "count_payment_credit_card", "count", "payment_value", IS_CREDIT_CARD
        ),
        *_build_aggregates(
            SUMMARY_STATS,
            "payment_installments",
            label="installments_credit_card",
            where=IS_CREDIT_CARD,
        ),
        *_build_aggregates(
            SUM_AND_SUMMARY_STATS,
            "payment_value",
            label="value_credit_card",
            where=IS_CREDIT_CARD,
        ),
        Aggregate(
            "count_payment_not_credit_card",
            "count",
            "payment_value",
            IS_NOT_CREDIT_CARD,
        ),
        *_build_aggregates(
            SUM_AND_SUMMARY_STATS,
            "payment_value",
            label="value_not_credit_card",
            where=IS_NOT_CREDIT_CARD,
        ),
    ],
)

CUSTOMERS_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    features=[
        Aggregate("nunique_customer_unique_id", "nunique", "customer_unique_id"),
        *(
            Aggregate(
                f"nunique_{ZIP_COL}_dig_{digits}",
                "nunique",
                f"left({ZIP_COL}, {digits})",
            )
            for digits in (1, 2, 3, 4)
        ),
        Aggregate(f"nunique_{ZIP_COL}_dig_5", "nunique", ZIP_COL),
        Aggregate("nunique_customer_state", "nunique", "customer_state"),
    ],
)

DISTANCES_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    features=_build_aggregates(SUMMARY_STATS, "distance_customer_seller"),
)

# Approximate distinct buyer and zip code counts from mergeable sketches, for when the exact
# counts in CUSTOMERS_SPEC are too expensive.
APPROX_REACH_SPEC = FeatureSpec(
    where=IS_DELIVERED,
    features=[
        Aggregate("n_orders", "count"),
        Aggregate("n_buyers", "approx_nunique", "customer_unique_id"),
        Aggregate("n_zips", "approx_nunique", ZIP_COL),
    ],
)


@dataclass(frozen=True)
class FeatureSource:
    """A prepared table with its feature spec and output column prefix."""

    name: str
    prefix: str
    table: str
    spec: FeatureSpec

    def columns(self, windows: Sequence[int]) -> dict[str, str]:
        """Map each of this source's columns in the wide table to its feature name."""
        return {
            f"{self.prefix}{name}_m{w}": name
            for w in windows
            for name in self.spec.names
        }


FEATURE_SOURCES = {
    source.name: source
    for source in (
        FeatureSource("orders", "ord_", "pre_orders", ORDERS_SPEC),
        FeatureSource("items", "itm_", "pre_order_items", ITEMS_SPEC),
        FeatureSource("reviews", "rev_", "pre_reviews", REVIEWS_SPEC),
        FeatureSource("payments", "pay_", "pre_payments", PAYMENTS_SPEC),
        FeatureSource("customers", "ctm_", "pre_customers", CUSTOMERS_SPEC),
        FeatureSource("distance", "geo_", "customer_seller_distance", DISTANCES_SPEC),
    )
}


def feature_names(windows: Sequence[int]) -> list[str]:
    """Return all feature names in the wide table, in column order."""
    return [
        *(
            name
            for source in FEATURE_SOURCES.values()
            for name in source.columns(windows)
        ),
        STATE,
    ]
