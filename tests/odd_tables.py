"""A small synthetic marketplace dataset with many edge cases.

Values are sampled from small pools, so ties, duplicates, nulls, NaN, orphaned foreign keys and
month boundaries are common. The data is skewed: one seller has about half of all items.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ebbtide.functions.months import cohort_range
from ebbtide.settings import NUMERIC_FEATURES
from ebbtide.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
ORDERS_SCHEMA = {
    "o_custkey": "bigint",
    "o_orderstatus": "string",
    "o_totalprice": "double",
    "o_orderdate": "timestamp_ntz",
    "o_orderpriority": "string",
}

ZIPS = ["01234", "1234", "98765", "987654", "55555", "40000", "7", "", None]
CITIES = ["São Félix", "São Félix", " Sao Felix ", "SAO FELIX", "", None]
STATES = ["QA", "QA", "QA", "QB", "qb", "QC", "Missing", "ALL", None]
STATUSES = [*["delivered"] * 8, "Delivered", "delivered ", "canceled", None]
AMOUNTS = [0.0, -0.0, 19.9, 19.9, 0.1, 250.0, 1234.56, math.nan, None]
COMMENTS = [None, "", " ok ", 'said "fine", \\ twice', "one\r\ntwo\nthree", "ótimo 😀"]


def write_table(path: Path, columns: dict[str, str], rows: list[tuple]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every source table to ``data_dir``; omitted tables are written empty."""
    for name, columns in {**SCHEMAS, "orders": ORDERS_SCHEMA}.items():
        write_table(data_dir / f"{name}.parquet", columns, rows_by_table.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        **_generate_marketplace_rows(rng),
        **_generate_run_rows(rng),
        **_generate_export_rows(rng),
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Sample a timestamp from a month range with gaps, often a month's first or last microsecond."""
    cohort = rng.choice(
        [c for c in cohort_range(201611, 201808) if c not in (201708, 201709)]
    )
    offset = rng.choice([timedelta(0), timedelta(seconds=rng.randrange(27 * 86400))])
    if cohort != 201710 and rng.random() < 0.1:
        offset = -timedelta(microseconds=1)
    return datetime(*divmod(cohort, 100), 1) + offset if rng.random() > 0.04 else None


def _random_timestamp_after(
    rng: random.Random, start: datetime | None
) -> datetime | None:
    hours = rng.choice([None, -1, 0, 23, 24, 100, 700, 2000, 9000])
    return (
        None
        if hours is None
        else (start or datetime(2018, 1, 1)) + timedelta(hours=hours)
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_marketplace_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    sellers = [*["s0"] * 30, *(f"s{i}" for i in range(30)), None]
    orders, items, payments, reviews = [], [], [], []
    for i in range(260):
        order_id, purchased_at = f"o{i}", _random_timestamp(rng)
        if i < 250:
            customer_id = choice([f"c{i}", f"c{i}", "c0", "unknown", None])
            timestamps = (_random_timestamp_after(rng, purchased_at) for _ in range(4))
            orders.append(
                (order_id, customer_id, choice(STATUSES), purchased_at, *timestamps)
            )
        for line in range(choice([0, 1, 1, 2, 3])):
            item = (
                f"p{rng.randrange(14)}",
                choice(sellers),
                _random_timestamp_after(rng, purchased_at),
            )
            item += (choice(AMOUNTS), choice(AMOUNTS))
            items += [
                (order_id, f"{line}.{unit}", *item) for unit in range(choice([1, 1, 2]))
            ]
        for _ in range(choice([0, 1, 1, 3])):
            payment_type = choice(
                ["credit_card", "credit_card", "CREDIT_CARD", "voucher", None]
            )
            sequence = rng.randint(1, 6)
            installments = rng.randint(0, 9)
            payments.append(
                (order_id, sequence, payment_type, installments, choice(AMOUNTS))
            )
        for _ in range(choice([0, 1, 1, 2])):
            sent_at = _random_timestamp_after(rng, purchased_at)
            review = (f"r{rng.randrange(150)}", order_id, rng.randint(1, 5))
            reviews.append(
                (
                    *review,
                    choice(COMMENTS),
                    choice(COMMENTS),
                    sent_at,
                    _random_timestamp_after(rng, sent_at),
                )
            )
    locations = [
        (choice(ZIPS[:4] + [None]), choice(CITIES), choice(STATES))
        + (
            choice([-23.5, -8.25, math.nan, None]),
            choice([-46.5, -35.0, math.nan, None]),
        )
        for _ in range(60)
    ]
    locations += [("55555", None, None, 0.0, 0.0), ("40000", None, None, None, 12.0)]
    return {
        "shop_orders": orders,
        "order_items": _add_duplicates(rng, items),
        "order_payments": _add_duplicates(rng, payments),
        "order_reviews": _add_duplicates(rng, reviews),
        "customers": [
            (f"c{n}", choice([f"u{n % 40}", f"c{n}", "", None]))
            + (choice(ZIPS), choice(CITIES), choice(STATES))
            for n in range(255)
        ],
        "sellers": _add_duplicates(
            rng,
            [
                (f"s{n}", ZIPS[n % 9], choice(CITIES), choice(STATES))
                for n in (*range(27), 99)
            ],
        ),
        "products": [
            (
                f"p{n}",
                choice(["toys", None]),
                choice(AMOUNTS),
                choice(AMOUNTS),
                choice([1, 4, None]),
            )
            + tuple(rng.choices(AMOUNTS, k=4))
            for n in range(12)
        ],
        "geolocation": locations,
    }


def _generate_run_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def sample_features(cohort: int) -> list[float | None]:
        edge_cases = [
            5.0,
            None,
            choice([0.0, 1.0, 3.0]),
            rng.random() + cohort % 100,
            None if 201802 <= cohort <= 201803 else rng.random(),
            choice([0.0] * 8 + [rng.random()]),
        ]
        value_pool = [math.nan, math.inf, -math.inf, None, *map(float, range(-3, 9))]
        return edge_cases + rng.choices(
            value_pool, k=len(NUMERIC_FEATURES) - len(edge_cases)
        )

    scores, labels = [], []
    for cohort in cohort_range(201710, 201806):
        shared = (*sample_features(cohort), "QA")
        for seller_id in (f"s{i}" for i in range(30)):
            for day in rng.sample(range(1, 9), choice([0, 1, 1, 1, 2, 3])):
                features = (
                    shared
                    if rng.random() < 0.2
                    else (*sample_features(cohort), choice(STATES))
                )
                proba = choice(
                    [0.0, 0.25, 0.5, 0.5, 0.7, 0.3, 1.0, round(rng.random(), 3)]
                )
                score = choice(
                    [0.0, 1000.0, 207.4315643310547, round(1000 * (1 - proba), 1)]
                )
                outputs = (proba, score, choice("AABCEG"))
                scores.append(
                    (seller_id, cohort, date(2019, 1, day), *features, *outputs)
                )
            for day in rng.sample(range(1, 9), choice([0, 1, 1, 1, 2])):
                label = 1.0 if cohort == 201804 else choice([0.0, 0.0, 1.0])
                labels.append(
                    (seller_id, cohort + (cohort == 201806), date(2019, 7, day), label)
                )
    return {"score_runs": scores, "label_runs": labels}


def _generate_export_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    # These tax IDs are synthetic test values.
    tax_ids = [
        "12345678901",
        "12345678000199",
        "123.456.789-01",
        "1234",
        "12345678901\n",
        "",
        None,
    ]
    serials = ["43000", "43000.5", "1.0000001", "0", "99999"]
    serials += ["123456", "42,5", "n/a", "5.", "", None]
    seller_types = ["retailer", "Retailer", "maker ", "importer", "", None]
    return {
        "seller_registry": [
            (
                n,
                choice(["s0", "s1", None]),
                choice(tax_ids),
                choice(seller_types),
                choice(serials),
            )
            for n in range(80)
        ],
        "orders": [
            (
                choice([1, 1, 1, 2, 3, None]),
                choice(["F", "f", "O", None]),
                choice(AMOUNTS),
            )
            + (_random_timestamp(rng), choice(["1-URGENT", "1-urgent", "", None]))
            for _ in range(150)
        ],
    }
