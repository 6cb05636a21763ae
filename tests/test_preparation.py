"""Tests for record validation, key checks, distances, audience selection and labelling."""

import logging
import math
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ebbtide.cohorts.audience import select_eligible_sellers, label_churn
from ebbtide.cohorts.calendar import DataAvailability
from ebbtide.functions.months import cohort_range
from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.preparation import queries
from ebbtide.settings import Settings
from ebbtide.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from tests.odd_tables import write_tables

PURCHASE_TIME = datetime(2018, 1, 5)
ACTIVITY_SCHEMA = (
    "seller_id string, cohort_info int, n_orders bigint, n_delivered bigint"
)


def order(order_id, customer_id="c"):
    return (order_id, customer_id, "delivered", PURCHASE_TIME, None, None, None, None)


def make_order_item(order_id, seller_id="s", product_id="p"):
    return (order_id, seller_id, product_id, seller_id, None, 1.0, 1.0)


def parse_csv_record(text):
    """Parse a CSV record character by character and return its fields, or None if badly quoted."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                fields[-1] += character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif state == "closed" or character in '"\r\n':
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def matches_data_type(field, data_type):
    if data_type == "timestamp_ntz":
        try:
            return datetime.fromisoformat(field).isoformat(" ", "seconds")[:19] == field
        except ValueError:
            return False
    pattern = {"string": "(?s).*", "double": r"-?\d+(\.\d+)?"}.get(
        data_type, r"-?\d{1,9}"
    )
    return re.fullmatch(pattern, field, re.ASCII)


def validate_record(dataset, text):
    fields = None if text is None else parse_csv_record(text)
    schema = RAW_SCHEMAS.get(dataset, {})
    if fields is None or len(fields) != len(schema):
        return "shape", None
    for field, (name, data_type) in zip(fields, schema.items(), strict=True):
        if not field and name in REQUIRED_COLUMNS:
            return "missing", name
        if field and not matches_data_type(field, data_type):
            return "cast", name
    return "ok", None


# Synthetic test records, most of them deliberately malformed.
CSV_RECORD_CASES = [
    ("order_payments", "o,1,card,2,9.5", "ok", None),
    ("order_payments", '"o","1","a,""b""\r\nc","2",""', "ok", None),
    ("order_payments", 'o,"",card,x,9.5', "missing", "payment_sequential"),
    ("order_payments", "o, 1,card,2,9.5", "cast", "payment_sequential"),
    ("order_payments", "o,1234567890,card,2,9.5", "cast", "payment_sequential"),
    ("order_payments", 'o,"1\n",card,2,9.5', "cast", "payment_sequential"),
    ("order_payments", 'o,1,card,2,"9,5"', "cast", "payment_value"),
    ("order_payments", "o,1,card,2,1e3", "cast", "payment_value"),
    ("order_payments", "o,1,card,2,9.5,", "shape", None),
    ("order_payments", 'o,1,"card,2,9.5', "shape", None),
    ("order_payments", 'o,1,ca"rd,2,9.5', "shape", None),
    ("order_payments", 'o,1,"card"x,2,9.5', "shape", None),
    ("order_items", "o,1,p,s,2020-02-29 23:59:59,1,-2.0", "ok", None),
    ("order_items", "o,1,p,s,2018-02-29 00:00:00,1,2", "cast", "shipping_limit_date"),
    ("order_items", "o,1,p,s,2018-02-01 24:00:00,1,2", "cast", "shipping_limit_date"),
    ("order_items", "o,1,p,s,2018-02-01,1,2", "cast", "shipping_limit_date"),
    ("sellers", ",,,", "ok", None),
    ("sellers", 's,1,"' + 'x""' * 50_000 + '",QA', "ok", None),
    ("sellers", "", "shape", None),
    ("sellers", None, "shape", None),
    ("unheard_of", "a", "shape", None),
]


def test_csv_record_validation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        csv_records=[(n, *case[:2]) for n, case in enumerate(CSV_RECORD_CASES)],
    )
    results = sorted(queries.validate_csv_records(spark, data_dir).collect())
    assert [row[2:] for row in results] == [case[2:] for case in CSV_RECORD_CASES]


def test_csv_record_validation_matches_reference_parser(spark, large_data):
    records = pq.read_table(f"{large_data}/csv_records.parquet").to_pylist()
    expected = {
        row["record_id"]: validate_record(row["dataset"], row["csv_text"])
        for row in records
    }
    results = queries.validate_csv_records(spark, large_data).collect()
    assert {row.record_id: row[2:] for row in results} == expected


@pytest.mark.parametrize(
    ("query", "table", "row"),
    [
        (queries.pre_orders, "shop_orders", order("o")),
        (queries.pre_order_items, "products", ("p", *[None] * 8)),
        (queries.pre_customers, "customers", ("c", None, None, None, None)),
    ],
)
def test_duplicate_lookup_key_raises(spark, tmp_path, query, table, row):
    with pytest.raises(DataCheckError, match=f"{table} repeats its key"):
        query(spark, write_tables(tmp_path, **{table: [row, row]}))


def test_items_without_product_are_logged_or_rejected(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, order_items=[make_order_item("o")])
    assert queries.pre_order_items(spark, data_dir).count() == 1
    assert "1 of 1 items have no product" in caplog.text
    with pytest.raises(DataCheckError, match="no product"):
        queries.pre_order_items(spark, data_dir, require_products=True)


def test_invalid_tax_ids_raise_in_strict_mode(spark, odd_data):
    with pytest.raises(DataCheckError, match="not_numeric"):
        queries.clean_seller_registry(spark, odd_data, strict=True)


@pytest.mark.parametrize(
    ("volumes", "last_complete"),
    [([50, 60, 2], 201802), ([5, 5, 5], 201803), ([2, 50, 60], 201803), ([], None)],
)
def test_last_complete_month_skips_low_volume_final_month(
    spark, volumes, last_complete
):
    rows = [("s", 201801 + n, volume, volume) for n, volume in enumerate(volumes)]
    assert (
        DataAvailability.of(
            create_small_dataframe(spark, rows, ACTIVITY_SCHEMA), 6
        ).last_complete
        == last_complete
    )


def test_unavailable_cohorts_are_logged(caplog):
    availability = DataAvailability(201808, 6)
    cohorts = cohort_range(201803, 201810)
    with caplog.at_level(logging.WARNING):
        assert availability.scorable(cohorts)[-1] == 201809
        assert availability.labelled(cohorts) == [201803]
    assert "[201810] are not available yet" in caplog.text
    assert "too recent to label" in caplog.text


def test_cohort_month_is_excluded_from_history_and_included_in_horizon(spark):
    months_by_seller = {
        "too_early": [201703],
        "only_in_cohort": [201801],
        "sells_at_once": [201704, 201801],
        "sells_at_last": [201712, 201806],
        "sells_too_late": [201712, 201807],
    }
    rows = [
        (seller, month, 1, 1)
        for seller, months in months_by_seller.items()
        for month in months
    ]
    activity = create_small_dataframe(
        spark, [*rows, ("undelivered", 201712, 1, 0)], ACTIVITY_SCHEMA
    )
    spine = label_churn(
        select_eligible_sellers(activity, [201801], Settings()), activity, [201801], 6
    )
    labels = {row.seller_id: row.target_churn for row in spine.collect()}
    assert labels == {"sells_at_once": 0, "sells_at_last": 0, "sells_too_late": 1}
    custom_settings = Settings(
        history_months=1, audience_filters={"flag_has_delivered_order_m1": [0]}
    )
    assert select_eligible_sellers(activity, [201801], custom_settings).collect() == [
        ("undelivered", 201801)
    ]
