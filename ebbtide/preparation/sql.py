"""DuckDB reference queries for the preparation steps."""

from ebbtide.sources.sql import (
    ORDER_SELLER_PAIRS_CTE,
    to_cohort,
    elapsed_days,
    pad_zip_code,
    nan_to_null,
)

_PURCHASE = "order_purchase_timestamp"
_SENT = "review_creation_date"
_ANSWERED = "review_answer_timestamp"


def _numbers(*columns: str) -> str:
    return ", ".join(f"{nan_to_null(column)} AS {column}" for column in columns)


PRE_ORDER_ITEMS = f"""
SELECT DISTINCT order_id, product_id, seller_id, {_numbers("price", "freight_value")},
    product_category_name, {_numbers("product_name_lenght", "product_description_lenght")},
    product_photos_qty,
    {_numbers("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")},
    customer_id, {_PURCHASE}, order_status, {to_cohort(_PURCHASE)} AS cohort_info,
    {elapsed_days(_PURCHASE, "shipping_limit_date")} AS days_to_post
FROM order_items LEFT JOIN products USING (product_id) LEFT JOIN shop_orders USING (order_id)
WHERE seller_id IS NOT NULL"""

PRE_ORDERS = f"""
WITH {ORDER_SELLER_PAIRS_CTE}
SELECT order_id, seller_id, order_status, {_PURCHASE}, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    {to_cohort(_PURCHASE)} AS cohort_info
FROM pairs JOIN shop_orders USING (order_id)"""

PRE_PAYMENTS = f"""
WITH {ORDER_SELLER_PAIRS_CTE}
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments,
    {_numbers("payment_value")}, seller_id, {to_cohort(_PURCHASE)} AS cohort_info, order_status
FROM order_payments JOIN pairs USING (order_id) LEFT JOIN shop_orders USING (order_id)"""

PRE_REVIEWS = f"""
WITH {ORDER_SELLER_PAIRS_CTE}
SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message,
    seller_id, order_status, {to_cohort(_ANSWERED)} AS cohort_info,
    {elapsed_days(_SENT, _ANSWERED)} AS delay_answer_review,
    {elapsed_days(_PURCHASE, _ANSWERED)} AS days_to_review,
    {elapsed_days(_PURCHASE, _SENT)} AS days_to_sent_survey
FROM order_reviews JOIN pairs USING (order_id) LEFT JOIN shop_orders USING (order_id)"""

PRE_CUSTOMERS = f"""
WITH {ORDER_SELLER_PAIRS_CTE}
SELECT order_id, seller_id, customer_unique_id,
    {pad_zip_code("customer_zip_code_prefix")} AS customer_zip_code_prefix, customer_city,
    customer_state, {to_cohort(_PURCHASE)} AS cohort_info, order_status
FROM pairs JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)"""

PRE_SELLERS = f"""
SELECT DISTINCT seller_id, {pad_zip_code("seller_zip_code_prefix")} AS seller_zip_code_prefix,
    seller_city, seller_state
FROM sellers"""

ZIP_DIRECTORY = rf"""
SELECT zip, count(*) AS n_points, avg({nan_to_null("geolocation_lat")}) AS lat,
    avg({nan_to_null("geolocation_lng")}) AS lng, count(DISTINCT place) AS n_cities,
    min(place) AS city, min(geolocation_state) AS state
FROM (
    SELECT *, {pad_zip_code("geolocation_zip_code_prefix")} AS zip,
        trim(regexp_replace(strip_accents(geolocation_city), '[^\x00-\x7f]', '', 'g')) AS place
    FROM geolocation)
WHERE zip IS NOT NULL GROUP BY zip"""

CLEAN_SELLER_REGISTRY = r"""
SELECT row_id, seller_id,
    CASE WHEN tax_id IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(tax_id, '[0-9]+') THEN 'not_numeric'
        WHEN length(tax_id) NOT IN (11, 14) THEN 'bad_length' ELSE 'ok' END AS tax_status,
    CASE WHEN tax_status = 'ok' THEN left(tax_id, length(tax_id) - 2) END AS tax_root,
    CASE WHEN business_type IN ('retailer', 'maker', 'importer', 'wholesaler') THEN business_type
        ELSE 'OUTROS' END AS business_group,
    CASE WHEN regexp_full_match(opened_serial, '[0-9]{1,5}(\.[0-9]+)?') THEN TIMESTAMP '1899-12-30'
        + to_milliseconds(round(TRY_CAST(opened_serial AS DOUBLE) * 86400000)) END AS opened_at
FROM seller_registry"""
