"""DuckDB feature queries. Each trailing window joins and aggregates its facts independently."""

from collections.abc import Mapping

from ebbtide.cohorts.sql import AUDIENCE_CTE
from ebbtide.features.catalog import PRODUCT_MEASURES, REVIEW_MEASURES
from ebbtide.preparation import sql as prepared
from ebbtide.sources.sql import to_cohort, elapsed_days, finite_or_null, nan_to_null

_WINDOWS = (3, 6, 9)
_PURCHASE_TIME_COL = "order_purchase_timestamp"
_IN_WINDOW = "fact_month >= starts - to_months(window_months) AND fact_month < starts"


def _spread(name: str, value_sql: str) -> dict[str, str]:
    functions = {"mean": "avg", "std": "stddev_samp", "max": "max", "min": "min"}
    return {
        f"{prefix}_{name}": f"{function}({value_sql})"
        for prefix, function in functions.items()
    }


def _sum_and_summary_stats(name: str, value_sql: str) -> dict[str, str]:
    return {f"sum_{name}": f"coalesce(sum({value_sql}), 0)", **_spread(name, value_sql)}


def _window_features_sql(
    facts_sql: str, features: Mapping[str, str], slopes: Mapping[str, str]
) -> str:
    """Build a query that returns one row per audience member and window.

    ``slopes`` maps each slope feature to the monthly aggregate that it is fitted to.
    """
    monthly_totals = "".join(
        f", coalesce({sql}, 0) AS {name}" for name, sql in slopes.items()
    )
    slope_columns = "".join(
        f", {nan_to_null(f'regr_slope({name}, x)')} AS {name}" for name in slopes
    )
    return f"""
    WITH {AUDIENCE_CTE},
    facts AS (SELECT *, strptime(cohort_info::VARCHAR, '%Y%m') AS fact_month FROM ({facts_sql})),
    frames AS (
        SELECT *, unnest({list(_WINDOWS)}) AS window_months FROM audience WHERE cohort <= 201809),
    aggregated AS (
        SELECT seller_id, cohort, window_months,
            {", ".join(f"{sql} AS {name}" for name, sql in features.items())}
        FROM frames JOIN facts USING (seller_id) WHERE {_IN_WINDOW}
        GROUP BY seller_id, cohort, window_months, starts),
    monthly AS (
        SELECT seller_id, cohort, window_months, row_number() OVER (
            PARTITION BY seller_id, cohort, window_months ORDER BY fact_month) AS x {monthly_totals}
        FROM frames JOIN (SELECT DISTINCT fact_month FROM facts) ON {_IN_WINDOW}
            LEFT JOIN facts USING (seller_id, fact_month)
        GROUP BY seller_id, cohort, window_months, fact_month),
    trends AS (SELECT seller_id, cohort, window_months {slope_columns} FROM monthly GROUP BY 1, 2, 3)
    SELECT * EXCLUDE (starts) FROM frames LEFT JOIN (
        SELECT * FROM aggregated JOIN trends USING (seller_id, cohort, window_months)
    ) USING (seller_id, cohort, window_months)"""


def _pivoted_features_sql(facts_sql: str, features: Mapping[str, str]) -> str:
    columns = ", ".join(
        f"max({name}) FILTER (window_months = {window}) AS {name}_m{window}"
        for window in _WINDOWS
        for name in features
    )
    per_window_sql = _window_features_sql(facts_sql, features, {})
    return f"SELECT seller_id, cohort, {columns} FROM ({per_window_sql}) GROUP BY seller_id, cohort"


def _cap_at_cohort_start(time_col: str) -> str:
    return f"CASE WHEN {time_col} < starts THEN {time_col} ELSE starts END"


_CAPPED_DELIVERY_TIME = _cap_at_cohort_start("order_delivered_customer_date")
_ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

FEATURES_ORDERS = _window_features_sql(
    prepared.PRE_ORDERS,
    {
        "total_orders": "count(DISTINCT order_id)",
        "nunique_cohorts": "count(DISTINCT fact_month)",
        **_spread(
            "estimated_days_to_order_delivery",
            elapsed_days(_PURCHASE_TIME_COL, _ESTIMATED_DELIVERY_COL),
        ),
        **_spread(
            "days_to_order_approval",
            elapsed_days(_PURCHASE_TIME_COL, _cap_at_cohort_start("order_approved_at")),
        ),
        **_spread(
            "days_to_order_posting",
            elapsed_days(
                _PURCHASE_TIME_COL, _cap_at_cohort_start("order_delivered_carrier_date")
            ),
        ),
        **_spread(
            "days_to_order_delivery",
            elapsed_days(_PURCHASE_TIME_COL, _CAPPED_DELIVERY_TIME),
        ),
        **_spread(
            "diff_days_actual_estimated_delivery",
            elapsed_days(_CAPPED_DELIVERY_TIME, _ESTIMATED_DELIVERY_COL),
        ),
        "recency": elapsed_days(f"max({_PURCHASE_TIME_COL})", "starts"),
        "mean_frequency": "count(DISTINCT order_id) / window_months",
        "rate_nunique_cohorts": "count(DISTINCT fact_month) / window_months",
    },
    {"slope_nunique_order_id": "count(DISTINCT order_id)"},
)

FEATURES_ITEMS = _window_features_sql(
    f"SELECT * FROM ({prepared.PRE_ORDER_ITEMS}) WHERE order_status = 'delivered'",
    {
        "nunique_products": "count(DISTINCT product_id)",
        "count_total_unq_products": "count(*)",
        **_sum_and_summary_stats("price_products", "price"),
        **_sum_and_summary_stats("freight_value_products", "freight_value"),
        **{
            name: sql
            for column in (*PRODUCT_MEASURES, "days_to_post")
            for name, sql in _spread(f"{column}_products", column).items()
        },
    },
    {"slope_sum_price": "sum(price)", "slope_count_product_id": "count(product_id)"},
)

FEATURES_REVIEWS = _pivoted_features_sql(
    f"SELECT * FROM ({prepared.PRE_REVIEWS}) WHERE order_status = 'delivered'",
    {
        "nunique_review": "count(DISTINCT review_id)",
        **{
            name: sql
            for column in REVIEW_MEASURES
            for name, sql in _spread(column, f"{column}::BIGINT").items()
        },
    },
)


def _payment_group_features(
    group_name: str, condition: str, with_installments: bool
) -> dict[str, str]:
    value_sql = f"CASE WHEN {condition} THEN payment_value END"
    installments_sql = f"CASE WHEN {condition} THEN payment_installments::BIGINT END"
    features = {
        f"count_payment_{group_name}": f"count({value_sql})",
        **(
            _spread(f"installments_{group_name}", installments_sql)
            if with_installments
            else {}
        ),
        **_sum_and_summary_stats(f"value_{group_name}", value_sql),
    }
    return {
        name: f"CASE WHEN bool_or({condition}) THEN {sql} END"
        for name, sql in features.items()
    }


FEATURES_PAYMENTS = _window_features_sql(
    f"SELECT * FROM ({prepared.PRE_PAYMENTS}) WHERE order_status = 'delivered'",
    {
        **_spread("value", "payment_value"),
        "max_payment_sequential": "max(payment_sequential::BIGINT)",
        "median_payment_sequential": "median(payment_sequential::DOUBLE)",
        "min_payment_sequential": "min(payment_sequential::BIGINT)",
        **_payment_group_features("credit_card", "payment_type = 'credit_card'", True),
        **_payment_group_features(
            "not_credit_card", "payment_type <> 'credit_card'", False
        ),
    },
    {},
)

_DELIVERED_CUSTOMERS = (
    f"SELECT * FROM ({prepared.PRE_CUSTOMERS}) WHERE order_status = 'delivered'"
)
_ZIP_COL = "customer_zip_code_prefix"

FEATURES_CUSTOMERS = _pivoted_features_sql(
    _DELIVERED_CUSTOMERS,
    {
        "nunique_customer_unique_id": "count(DISTINCT customer_unique_id)",
        **{
            f"nunique_{_ZIP_COL}_dig_{n}": f"count(DISTINCT left({_ZIP_COL}, {n}))"
            for n in (1, 2, 3, 4)
        },
        f"nunique_{_ZIP_COL}_dig_5": f"count(DISTINCT {_ZIP_COL})",
        "nunique_customer_state": "count(DISTINCT customer_state)",
    },
)

FEATURES_SELLERS = f"""
WITH {AUDIENCE_CTE}
SELECT DISTINCT seller_id, cohort, seller_state AS sel_seller_state
FROM audience LEFT JOIN sellers USING (seller_id) WHERE cohort <= 201809"""

# Requires a ``distances`` view containing the rows of customer_seller_distance.
DISTANCE_STATS = _pivoted_features_sql(
    "SELECT * FROM distances WHERE order_status = 'delivered'",
    _spread("distance_customer_seller", "distance_customer_seller"),
)

_EXACT_REACH = {
    "n_orders": "count(DISTINCT order_id)",
    "n_buyers": "count(DISTINCT customer_unique_id)",
    "n_zips": f"count(DISTINCT {_ZIP_COL})",
}
EXACT_CUSTOMER_REACH = (
    f"{_window_features_sql(_DELIVERED_CUSTOMERS, _EXACT_REACH, {})} WHERE n_orders > 0"
)

FEATURES_FROM_SPEC = f"""
WITH facts AS (
    SELECT *, date_trunc('month', o_orderdate)::TIMESTAMP AS fact_month,
        {nan_to_null("o_totalprice")} AS price
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL),
frames AS (
    SELECT starts, unnest({list(_WINDOWS)}) AS window_months FROM (
        SELECT unnest(generate_series(min(fact_month), max(fact_month), INTERVAL 1 MONTH))
            + INTERVAL 1 MONTH AS starts FROM facts))
SELECT o_custkey AS entity_id, {to_cohort("starts")} AS cohort, window_months,
    count(*) AS n_orders, count(DISTINCT o_orderpriority) AS n_priorities,
    coalesce(sum(price), 0) AS sum_price, median(price) AS median_price,
    max(price) FILTER (o_orderstatus = 'F') AS max_finished_price,
    count(*) / window_months AS orders_per_month
FROM facts JOIN frames ON {_IN_WINDOW} GROUP BY o_custkey, starts, window_months"""

FEATURES_CUSTOM_AGGREGATES = f"""
WITH items AS (
    SELECT seller_id, product_id, {_PURCHASE_TIME_COL} AS bought, {finite_or_null("price")} AS price,
        {finite_or_null("freight_value")} AS freight, unnest({list(_WINDOWS)}) AS window_months
    FROM ({prepared.PRE_ORDER_ITEMS}) WHERE order_status = 'delivered' AND {_PURCHASE_TIME_COL} IS NOT NULL),
framed AS (
    SELECT *, {to_cohort("date_trunc('month', bought) + to_months(ahead::INTEGER)")} AS cohort
    FROM (SELECT *, unnest(range(1, window_months + 1)) AS ahead FROM items)),
ordered AS (
    SELECT *,
        lag(bought) OVER (PARTITION BY seller_id, cohort, window_months ORDER BY bought) AS prior,
        count(*) OVER (PARTITION BY seller_id, cohort, window_months, product_id) AS alike
    FROM framed)
SELECT seller_id, cohort, window_months, count(*) AS n_items,
    sum(price * freight) / nullif(sum(price) FILTER (freight IS NOT NULL), 0) AS weighted_freight,
    first(price ORDER BY bought DESC, price DESC) FILTER (price IS NOT NULL) AS last_price,
    avg(alike) / count(*) AS product_concentration,
    max({elapsed_days("prior", "bought")}) FILTER (prior < bought) AS longest_gap_days
FROM ordered GROUP BY seller_id, cohort, window_months"""
