"""DuckDB SQL equivalents of the exploration queries."""

from ebbtide.sources.schemas import RAW_SCHEMAS
from ebbtide.sources.sql import (
    SALES_CTE,
    to_cohort,
    elapsed_days,
    pad_zip_code,
    nan_to_null,
)

_DELIVERED_CTE = (
    f"{SALES_CTE}, delivered AS (SELECT * FROM sales WHERE order_status = 'delivered')"
)

INACTIVITY_GAPS = f"""
WITH {_DELIVERED_CTE}
SELECT seller_id, order_id, purchased_at, {to_cohort("sale_month")} AS cohort_info,
    {to_cohort("first_month")} AS first_cohort,
    date_diff('month', first_month, sale_month)::INTEGER AS months_since_first, next_purchase,
    {elapsed_days("purchased_at", "next_purchase")} AS inactivity_days
FROM (
    SELECT *, order_purchase_timestamp AS purchased_at,
        min(sale_month) OVER (PARTITION BY seller_id) AS first_month,
        coalesce(lead(order_purchase_timestamp) OVER (
                PARTITION BY seller_id ORDER BY order_purchase_timestamp, order_id),
            max(order_purchase_timestamp) OVER ()) AS next_purchase
    FROM delivered)"""

_GAPS_CTE = f"""gaps AS ({INACTIVITY_GAPS}),
monthly AS (
    SELECT max(inactivity_days) AS inactivity_days FROM gaps WHERE cohort_info < 201712
    GROUP BY seller_id, cohort_info)"""

SELLER_MATURITY_CURVE = f"""
SELECT *, sum(volume) OVER (PARTITION BY first_cohort ORDER BY months_since_first)
    / sum(volume) OVER (PARTITION BY first_cohort) AS cum_share
FROM (SELECT first_cohort, months_since_first, count(*) AS volume FROM ({INACTIVITY_GAPS})
      WHERE first_cohort BETWEEN 201701 AND 201806 GROUP BY 1, 2)"""

INACTIVITY_EXCEEDANCE = f"WITH {_GAPS_CTE} " + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, step::INTEGER AS limit_days, (SELECT count(*) FROM {table}) AS n,
        (SELECT count(*) FROM {table} WHERE inactivity_days > step) AS n_above,
        (SELECT avg((inactivity_days > step)::INTEGER) FROM {table}) AS rate
    FROM range({min_days}, 900, 30) AS limits(step)"""
    for grain, table, min_days in (("sale", "gaps", 20), ("seller_month", "monthly", 0))
)

RECOVERY_BY_DAY_BAND = f"""
WITH {_GAPS_CTE},
bands AS (
    SELECT unnest(range(1, 11))::INTEGER AS band,
        unnest([-1, 15, 30, 60, 90, 120, 150, 180, 210, 240]) AS lower_days,
        unnest([15, 30, 60, 90, 120, 150, 180, 210, 240, NULL]) AS upper_days),
counted AS (
    SELECT band, upper_days,
        count(inactivity_days) FILTER (upper_days IS NULL OR inactivity_days <= upper_days)
            AS volume,
        count(inactivity_days) AS reached
    FROM bands LEFT JOIN monthly ON inactivity_days > lower_days GROUP BY 1, 2)
SELECT *, 1 - advance AS recovery
FROM (SELECT *, lead(reached) OVER (ORDER BY band) / nullif(reached, 0) AS advance FROM counted)"""

RECOVERY_BY_MONTH_GAP = f"""
WITH {_DELIVERED_CTE},
active AS (
    SELECT DISTINCT seller_id, sale_month FROM delivered WHERE sale_month < DATE '2017-07-01'),
gaps AS (
    SELECT date_diff('month', sale_month, coalesce(
        lead(sale_month) OVER (PARTITION BY seller_id ORDER BY sale_month), max(sale_month) OVER ()
    ))::INTEGER AS gap_months FROM active),
counted AS (
    SELECT gap_months, count(*) AS volume,
        sum(count(*)) OVER (ORDER BY gap_months DESC)::BIGINT AS reached
    FROM gaps GROUP BY 1)
SELECT *, 1 - recovery AS advance FROM (
    SELECT *, CASE WHEN gap_months < max(gap_months) OVER () THEN volume / reached END AS recovery
    FROM counted)"""

SELLER_IDLE_CALENDAR = f"""
WITH {_DELIVERED_CTE},
selling AS (SELECT DISTINCT seller_id, sale_month FROM delivered),
calendar AS (
    SELECT seller_id, unnest(generate_series(min(sale_month),
        (SELECT max(sale_month) FROM selling), INTERVAL 1 MONTH)) AS starts
    FROM selling GROUP BY seller_id)
SELECT seller_id, {to_cohort("starts")} AS cohort, bool_or(sale_month = starts) AS active,
    date_diff('month', max(sale_month) FILTER (sale_month <= starts), starts)::INT AS idle_months,
    {to_cohort("min(sale_month) FILTER (sale_month >= starts)")} AS next_active
FROM calendar JOIN selling USING (seller_id) GROUP BY seller_id, starts"""

RECOVERY_BY_IDLE_MONTHS = f"""
SELECT idle_months, count(*) AS volume,
    lead(count(*)) OVER (ORDER BY idle_months) / count(*) AS advance,
    1 - lead(count(*)) OVER (ORDER BY idle_months) / count(*) AS recovery,
    CASE WHEN idle_months > 0 THEN count(next_active) / count(*) END AS return_rate
FROM ({SELLER_IDLE_CALENDAR}) GROUP BY idle_months"""


def _duplicate_count_sql(keys: str) -> str:
    return f"count(*) - count(DISTINCT row({keys}))"


def _unmatched_count_sql(join_key: str, lookup_table: str) -> str:
    return f"count(*) FILTER (({join_key} IN (SELECT {join_key} FROM {lookup_table})) IS NOT TRUE)"


_RULES = {
    "order_grain": ("shop_orders", _duplicate_count_sql("order_id")),
    "item_grain": ("order_items", _duplicate_count_sql("order_id, order_item_id")),
    "payment_grain": (
        "order_payments",
        _duplicate_count_sql("order_id, payment_sequential"),
    ),
    "review_grain": ("order_reviews", _duplicate_count_sql("review_id")),
    "seller_grain": ("sellers", _duplicate_count_sql("seller_id")),
    "item_has_product": ("order_items", _unmatched_count_sql("product_id", "products")),
    "item_has_order": ("order_items", _unmatched_count_sql("order_id", "shop_orders")),
    "item_has_seller": ("order_items", _unmatched_count_sql("seller_id", "sellers")),
    "order_has_customer": (
        "shop_orders",
        _unmatched_count_sql("customer_id", "customers"),
    ),
    "answer_after_creation": (
        "order_reviews",
        "count(*) - count(*) FILTER (review_answer_timestamp >= review_creation_date)",
    ),
    "customer_ids_differ": (
        "customers",
        "count(*) FILTER (customer_unique_id = customer_id)",
    ),
}

DATA_CHECKS = " UNION ALL ".join(
    f"""SELECT *, n_violations = 0 AS passed FROM (
        SELECT '{rule}' AS rule_name, count(*) AS n_rows, {count_sql} AS n_violations FROM {table})"""
    for rule, (table, count_sql) in _RULES.items()
)

COLUMN_NULL_RATES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({nan_to_null(column) if data_type == "double" else column}) AS n_null,
        n_null / nullif(n_rows, 0) AS null_rate
    FROM {table}"""
    for table, columns in RAW_SCHEMAS.items()
    for column, data_type in columns.items()
)

_CUSTOMER_ORDERS_JOIN = "customers LEFT JOIN shop_orders USING (customer_id)"
_RELATIONS = {
    "payment_types_per_order": ("order_payments", "order_id", "payment_type"),
    "reviews_per_order": ("order_reviews", "order_id", "review_id"),
    "sellers_per_order": ("order_items", "order_id", "seller_id"),
    "sellers_per_product": ("order_items", "product_id", "seller_id"),
    "orders_per_seller": ("order_items", "seller_id", "order_id"),
    "zips_per_person": ("customers", "customer_unique_id", "customer_zip_code_prefix"),
    "orders_per_person": (_CUSTOMER_ORDERS_JOIN, "customer_unique_id", "order_id"),
}

KEY_CARDINALITY_PROFILE = " UNION ALL ".join(
    f"""SELECT '{relation}' AS relation, count(*) AS n_keys, max(n) AS max_count,
        avg(n) AS mean_count, count(*) FILTER (n > 1) AS n_multiple,
        avg((n > 1)::INTEGER) AS share_multiple
    FROM (SELECT count(DISTINCT {value_col}) AS n FROM {table}
        WHERE {key} IS NOT NULL GROUP BY {key})"""
    for relation, (table, key, value_col) in _RELATIONS.items()
)

ORDER_STATUS_COVERAGE = """
SELECT items.order_id IS NOT NULL AS has_items, order_status, count(*) AS n,
    count(*) / sum(count(*)) OVER () AS volume_share
FROM shop_orders LEFT JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) AS items
    ON items.order_id = shop_orders.order_id
WHERE order_status IS NOT NULL GROUP BY 1, 2"""

_MEASURES = {
    "review_delay": f"""SELECT {elapsed_days("review_creation_date", "review_answer_timestamp")}
        ::DOUBLE AS value FROM order_reviews""",
    "orders_per_seller": """SELECT count(DISTINCT order_id)::DOUBLE AS value
        FROM sellers LEFT JOIN order_items USING (seller_id) GROUP BY seller_id""",
}
_PERCENTILES = ", ".join(
    f"quantile_cont(value, {percent / 100}) AS p{percent}"
    for percent in (5, 15, 25, 50, 75, 85, 95, 98)
)

DESCRIBE_DISTRIBUTIONS = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(value) AS n, avg(value) AS mean,
        stddev_samp(value) AS std, min(value) AS min_value, {_PERCENTILES}, max(value) AS max_value
    FROM ({subquery})""" for measure, subquery in _MEASURES.items()
)

ZIP_SET_OVERLAP = f"""
WITH zips AS (
    SELECT bit_or(source) AS region FROM (
        SELECT customer_zip_code_prefix AS zip, 4 AS source FROM customers
        UNION ALL SELECT seller_zip_code_prefix, 2 FROM sellers
        UNION ALL SELECT geolocation_zip_code_prefix, 1 FROM geolocation)
    WHERE zip IS NOT NULL GROUP BY {pad_zip_code("zip")})
SELECT mask & 4 > 0 AS in_customers, mask & 2 > 0 AS in_sellers, mask & 1 > 0 AS in_geolocation,
    count(region) AS n_zips, 100 * count(region) / nullif((SELECT count(*) FROM zips), 0) AS pct
FROM range(1, 8) AS regions(mask) LEFT JOIN zips ON region = mask GROUP BY mask"""

SCORE_LABEL_OVERLAP = """
SELECT cohort, count(*) FILTER (scored AND labelled) AS n_both,
    count(*) FILTER (labelled IS NULL) AS n_score_only,
    count(*) FILTER (scored IS NULL) AS n_label_only
FROM (SELECT DISTINCT seller_id, cohort, true AS scored FROM score_runs)
    FULL JOIN (SELECT DISTINCT seller_id, cohort, true AS labelled FROM label_runs)
    USING (seller_id, cohort)
WHERE cohort IN (SELECT cohort FROM score_runs INTERSECT SELECT cohort FROM label_runs)
GROUP BY cohort"""
