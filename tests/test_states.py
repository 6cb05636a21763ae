"""Tests comparing features built from stored monthly aggregation states with a full recompute."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from ebbtide.features.spec import Aggregate, CustomAggregate, FeatureSpec
from ebbtide.features.trailing import state_signature, compute_trailing_features
from ebbtide.functions.months import cohort_range
from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.preparation.queries import pre_orders
from ebbtide.settings import EVENT_MONTH, SELLER
from ebbtide.sources.store import Layer, TableStore

COHORTS, WINDOWS = [201804, 201806], [2, 4]
AGGREGATE_SPEC = FeatureSpec(
    [Aggregate(name, name, "price") for name in ("sum", "std", "slope")]
)


@pytest.fixture
def sales(spark, store):
    rows = [
        (seller, month, price)
        for seller, prices in {"a": [1.0, 1.0, 5.0], "b": [None], None: [2.0]}.items()
        for month in (*cohort_range(201801, 201806), None)
        for price in prices
    ]
    facts = create_small_dataframe(
        spark, rows, f"{SELLER} string, {EVENT_MONTH} int, price double"
    )
    facts = facts.withColumn("price", F.expr(f"price + {EVENT_MONTH} % 3"))
    return store.write(Layer.INTERMEDIATE, "sales", facts, EVENT_MONTH)


def features(store, spec, cohorts=COHORTS, states=None):
    return compute_trailing_features(
        store.read(Layer.INTERMEDIATE, "sales"),
        spec,
        entity=SELLER,
        month=EVENT_MONTH,
        cohorts=cohorts,
        windows=WINDOWS,
        facts_are_stored=True,
        states=states.current("sales", spec, cohorts, WINDOWS) if states else None,
    )


def test_state_signature_matches_only_for_equivalent_aggregations(spark):
    distinct_cases = [
        (AGGREGATE_SPEC, WINDOWS),
        (AGGREGATE_SPEC, [2, 5]),
        (replace(AGGREGATE_SPEC, where="price > 1"), WINDOWS),
        (replace(AGGREGATE_SPEC, derived={"price": "price * 2"}), WINDOWS),
        (
            FeatureSpec(
                [replace(agg, column="freight") for agg in AGGREGATE_SPEC.features]
            ),
            WINDOWS,
        ),
        *(
            (
                FeatureSpec(
                    [CustomAggregate("own", ["price"], partial_agg, F.max, F.abs)]
                ),
                WINDOWS,
            )
            for partial_agg in (F.min, F.max)
        ),
    ]
    assert len({state_signature(*case) for case in distinct_cases}) == len(
        distinct_cases
    )
    renamed_spec = FeatureSpec(
        [replace(agg, name=f"my_{agg.name}") for agg in AGGREGATE_SPEC.features]
    )
    assert state_signature(renamed_spec, [1, 4]) == state_signature(
        AGGREGATE_SPEC, WINDOWS
    )
