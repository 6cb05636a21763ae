"""Declared schemas of the source tables."""

from ebbtide.settings import NUMERIC_FEATURES, STATE

# Columns and types of the eight marketplace datasets. "lenght" is how the source spells it.
RAW_SCHEMAS = {
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "string",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_lenght": "double",
        "product_description_lenght": "double",
        "product_photos_qty": "bigint",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "string",
        "geolocation_city": "string",
        "geolocation_state": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
}

# Integer columns that must be non-null in source records.
REQUIRED_COLUMNS = frozenset(
    {"payment_sequential", "payment_installments", "review_score"}
)

SCHEMAS = {
    **RAW_SCHEMAS,
    "score_runs": {
        "seller_id": "string",
        "cohort": "int",
        "run_date": "date",
        **dict.fromkeys(NUMERIC_FEATURES, "double"),
        STATE: "string",
        "proba": "double",
        "score": "double",
        "rating": "string",
    },
    "label_runs": {
        "seller_id": "string",
        "cohort": "int",
        "run_date": "date",
        "target_churn": "double",
    },
    "csv_records": {"record_id": "bigint", "dataset": "string", "csv_text": "string"},
    "seller_registry": {
        "row_id": "bigint",
        "seller_id": "string",
        "tax_id": "string",
        "business_type": "string",
        "opened_serial": "string",
    },
}

# These values rarely repeat within a file, so Parquet would build a dictionary and then discard it.
_HIGH_CARDINALITY_COLUMNS = (
    *(
        "order_id",
        "customer_id",
        "customer_unique_id",
        "review_id",
        "order_purchase_timestamp",
    ),
    *(
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    ),
    *("shipping_limit_date", "review_answer_timestamp"),
)
PARQUET_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in _HIGH_CARDINALITY_COLUMNS
}


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )
