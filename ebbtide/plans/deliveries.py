"""Incrementally load deliveries of new and late-arriving rows into the intermediate layer.

A prepared row depends only on its own order and that order's product, customer and seller. So only
the orders affected by a delivery are reprocessed, and only the month partitions whose rows change
are rewritten. To look up those orders' existing facts, all delivered data is stored alongside the
prepared tables as ``loaded_<name>``, with facts partitioned by their order's purchase month.

Only key columns are read from the other months. The same applies to customers and products from
earlier deliveries that no affected order references. All tables and the delivery log are written
in a single commit, so each load is atomic.
"""

import hashlib
import json
import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.cohorts.calendar import aggregate_monthly_activity
from ebbtide.functions.months import to_cohort
from ebbtide.functions.text import pad_zip
from ebbtide.operators.checks import DataCheckError, content_digest
from ebbtide.operators.key_sets import KeySet
from ebbtide.operators.reshape import (
    create_small_dataframe,
    union_with_label,
    union_all,
)
from ebbtide.operators.skew import hot_keys, salted_join
from ebbtide.plans.sources import PREPARED_TABLES, preprocess
from ebbtide.preparation.marketplace import PRIMARY_KEYS, PURCHASE_TIMESTAMP
from ebbtide.session import map_concurrently
from ebbtide.settings import EVENT_MONTH, SELLER
from ebbtide.sources.schemas import RAW_SCHEMAS
from ebbtide.sources.scratch import materialize, new_temp_table_path
from ebbtide.sources.store import Layer, TableStore, choose_partition_layout
from ebbtide.sources.tables import Tables

logger = logging.getLogger(__name__)

LAYER = Layer.INTERMEDIATE
LOG, SELLER_MONTHS = "deliveries", "seller_months"

ORDER = "order_id"
ORDER_FACTS = ("shop_orders", "order_items", "order_payments", "order_reviews")
DIRECTORIES = ("customers", "sellers", "products", "geolocation")

# Dimension tables that grow with the facts, mapped to the fact table that references each.
_REFERRED_TO_BY = {"customers": "shop_orders", "products": "order_items"}

_DELIVERY = "delivery"
_LOG_SCHEMA = f"{_DELIVERY} int, fingerprint string, changes string"

# Changed month partitions per prepared table. None represents rows without a month.
type Changes = Mapping[str, list[int | None]]


def load_delivery(
    store: TableStore, delivery: Tables, require_products: bool = False
) -> Changes:
    """Load a delivery of the eight source tables. The first load expects an empty store.

    Orders are upserted and all other rows are appended. The prepared tables then match the output
    of ``preprocess`` on all loaded data. Loads are idempotent: a delivery whose content fingerprint
    is already logged writes nothing and returns the changes from its original load.
    """
    log, (row_counts, fingerprint) = _read_delivery_log(store), _profile_delivery(
        delivery
    )
    for _, logged_fingerprint, changes in log:
        if logged_fingerprint == fingerprint:
            return json.loads(changes)
    with store.replacing(LAYER) as layer:
        if log:
            changes = _load_incremental(
                layer, delivery, row_counts, len(log), require_products
            )
        else:
            changes = _load_initial(layer, delivery, row_counts, require_products)
        _summarise_sales(layer, changes["pre_orders"])
        log.append((len(log), fingerprint, json.dumps(changes)))
        layer.write(LAYER, LOG, create_small_dataframe(store.spark, log, _LOG_SCHEMA))
    for name, changed_months in changes.items():
        logger.info("%s changed in the months %s", name, changed_months)
    return changes


def _load_initial(
    layer: TableStore,
    delivery: Tables,
    row_counts: Mapping[str, int],
    require_products: bool,
) -> Changes:
    """Write each table once, directly to its destination, as there is no existing data to merge."""

    def write_fact_table(name: str) -> None:
        df = (
            orders
            if name == "shop_orders"
            else _with_order_month(delivery(name), orders)
        )
        layer.write(
            LAYER,
            f"loaded_{name}",
            df,
            choose_partition_layout(EVENT_MONTH, row_counts[name]),
        )

    def list_months(name: str) -> list[int | None]:
        if EVENT_MONTH not in prepared(name).columns:
            return [None]
        month_rows = prepared(name).select(EVENT_MONTH).distinct().collect()
        return sorted((month for (month,) in month_rows), key=lambda month: month or 0)

    orders = delivery("shop_orders").withColumn(
        EVENT_MONTH, to_cohort(PURCHASE_TIMESTAMP)
    )
    raw = {name: delivery(name) for name in ORDER_FACTS}
    raw |= _append_dimensions(layer, delivery, row_counts, 0, raw)
    prepared = preprocess(layer, raw.__getitem__, require_products)
    map_concurrently(layer.spark, write_fact_table, ORDER_FACTS)
    written_months = map_concurrently(layer.spark, list_months, PREPARED_TABLES)
    return dict(zip(PREPARED_TABLES, written_months, strict=True))


def _load_incremental(
    layer: TableStore,
    delivery: Tables,
    row_counts: Mapping[str, int],
    delivery_id: int,
    require_products: bool,
) -> Changes:
    """Reprocess affected orders in a staging store and overwrite the changed month partitions."""
    update = _IncrementalUpdate.of(layer, delivery, row_counts)
    facts = update.current_facts(delivery)
    raw = {name: df.drop(EVENT_MONTH) for name, df in facts.items()}
    raw |= _append_dimensions(layer, delivery, row_counts, delivery_id, facts)
    staging_store = TableStore(
        layer.spark, new_temp_table_path(layer.spark, "prepared")
    )
    prepared = preprocess(staging_store, raw.__getitem__, require_products)
    staged = {name: prepared(name) for name in PREPARED_TABLES}
    staged |= {f"loaded_{name}": df for name, df in facts.items()}
    months = map_concurrently(
        layer.spark, lambda name: update.apply(name, staged[name]), staged
    )
    return dict(zip(PREPARED_TABLES, months, strict=False))


def _with_order_month(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's month to each fact row, or null if there is no matching order."""
    order_months = orders.select(ORDER, EVENT_MONTH)
    joined = salted_join(facts, order_months, ORDER, hot_keys(facts, ORDER), how="left")
    return joined.select(*facts.columns, EVENT_MONTH)


@dataclass(frozen=True)
class _IncrementalUpdate:
    """A delivery's affected order keys (``touched``) and their existing partitions (``months``)."""

    layer: TableStore
    touched: KeySet
    months: Collection[int | None]

    @classmethod
    def of(cls, layer: TableStore, delivery: Tables, row_counts: Mapping[str, int]):
        order_keys = [delivery(name).select(ORDER) for name in ORDER_FACTS]
        loaded = cache(lambda name: layer.read(LAYER, f"loaded_{name}"))
        affected = KeySet.of(
            union_all(
                [*order_keys, *_find_affected_orders(loaded, delivery, row_counts)]
            )
        )
        stored_months = (
            affected.matching(loaded("shop_orders")).select(EVENT_MONTH).distinct()
        )
        # Include the null partition, which holds facts that arrived before their order.
        return cls(
            layer, affected, {None, *(month for (month,) in stored_months.collect())}
        )

    def current_facts(self, delivery: Tables) -> dict[str, DataFrame]:
        """Return existing and new facts for affected orders, with each order's current month."""

        def merge_with_existing(name: str) -> DataFrame:
            stored = self._stored(f"loaded_{name}", self.months)
            existing = self.touched.matching(stored).drop(EVENT_MONTH)
            if name == "shop_orders":
                existing = existing.join(delivery(name), ORDER, "anti")
            return delivery(name).unionByName(existing)

        def materialize_with_month(name: str) -> DataFrame:
            return materialize(
                _with_order_month(merge_with_existing(name), orders), name
            )

        orders = merge_with_existing("shop_orders").withColumn(
            EVENT_MONTH, to_cohort(PURCHASE_TIMESTAMP)
        )
        orders = materialize(orders, "orders")
        child_facts = map_concurrently(
            self.layer.spark, materialize_with_month, ORDER_FACTS[1:]
        )
        return dict(zip(ORDER_FACTS, [orders, *child_facts], strict=True))

    def apply(self, name: str, staged_df: DataFrame) -> list[int | None]:
        """Replace the affected orders' rows with ``staged_df`` and return the changed months."""
        if EVENT_MONTH not in staged_df.columns:
            if staged_df.subtract(self.layer.read(LAYER, name)).isEmpty():
                return []
            self.layer.write(LAYER, name, staged_df)
            return [None]
        after = _compute_monthly_digests(staged_df)
        before = _compute_monthly_digests(
            self.touched.matching(self._stored(name, {*self.months, *after}))
        )
        changed = [
            month
            for month in {*before, *after}
            if before.get(month) != after.get(month)
        ]
        if changed:
            unaffected_df = self.touched.others(self._stored(name, changed))
            merged_df = staged_df.filter(_among(changed)).unionByName(unaffected_df)
            self.layer.patch(LAYER, name, merged_df, EVENT_MONTH, changed)
        return sorted(changed, key=lambda month: month or 0)

    def _stored(self, name: str, months: Collection[int | None]) -> DataFrame:
        return self.layer.read(LAYER, name).filter(_among(months))


def _read_delivery_log(store: TableStore) -> list[tuple]:
    prepared_version, log_version = (
        store.version(LAYER, name) for name in ("pre_orders", LOG)
    )
    if prepared_version and prepared_version > (log_version or ""):
        raise DataCheckError(
            "the intermediate layer of this store was not built from deliveries"
        )
    return sorted(map(tuple, store.read(LAYER, LOG).collect())) if log_version else []


def _profile_delivery(delivery: Tables) -> tuple[dict[str, int], str]:
    """Return per-table row counts and a delivery fingerprint that is independent of row order."""
    summaries = {
        name: delivery(name).agg(*content_digest(delivery(name)))
        for name in RAW_SCHEMAS
    }
    table_stats = sorted(map(tuple, union_with_label(summaries, "name").collect()))
    fingerprint = hashlib.sha256(
        json.dumps(table_stats, default=str).encode()
    ).hexdigest()
    return {name: row_count for name, row_count, _ in table_stats}, fingerprint


def _find_affected_orders(
    loaded: Tables, delivery: Tables, row_counts: Mapping[str, int]
) -> list[DataFrame]:
    """Find existing orders affected by delivered product, customer, seller or geolocation rows."""
    zips = delivery("geolocation").select(
        pad_zip("geolocation_zip_code_prefix").alias("zip")
    )
    references = (
        ("products", "product_id", "order_items", None),
        ("customers", "customer_id", "shop_orders", "customer_zip_code_prefix"),
        ("sellers", SELLER, "order_items", "seller_zip_code_prefix"),
    )
    orders = []
    for dimension, key, fact_table, zip_column in references:
        key_dfs = [delivery(dimension).select(key)] if row_counts[dimension] else []
        if zip_column and row_counts["geolocation"]:
            dimension_df = loaded(dimension).withColumn("zip", pad_zip(zip_column))
            key_dfs.append(dimension_df.join(zips, "zip", "semi").select(key))
        if key_dfs:
            orders.append(
                KeySet.of(union_all(key_dfs)).matching(loaded(fact_table)).select(ORDER)
            )
    return orders


def _append_dimensions(
    layer: TableStore,
    delivery: Tables,
    row_counts: Mapping[str, int],
    delivery_id: int,
    facts: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Append delivered customer, seller, product and geolocation rows as one partition per table.

    Return all seller and geolocation rows, but only customers and products whose keys appear in
    ``facts`` or in this delivery. Including the latter lets the primary key check detect duplicates.
    """

    def append_partition(name: str) -> DataFrame:
        if delivery_id and not row_counts[name]:
            return layer.read(LAYER, f"loaded_{name}")
        df = delivery(name).withColumn(_DELIVERY, F.lit(delivery_id))
        return layer.patch(LAYER, f"loaded_{name}", df, _DELIVERY, [delivery_id])

    def load_dimension(name: str) -> DataFrame:
        df = append_partition(name)
        if delivery_id and name in _REFERRED_TO_BY:
            key = PRIMARY_KEYS[name]
            fact_df = facts[_REFERRED_TO_BY[name]]
            df = _look_up(df, fact_df.select(key).union(delivery(name).select(key)))
        return df.drop(_DELIVERY)

    return dict(
        zip(
            DIRECTORIES,
            map_concurrently(layer.spark, load_dimension, DIRECTORIES),
            strict=True,
        )
    )


def _look_up(dimension_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows matching ``keys``, read from only the delivery partitions that contain them."""
    matched_df = KeySet.of(keys).matching(dimension_df)
    delivery_ids = [
        delivery_id
        for (delivery_id,) in matched_df.select(_DELIVERY).distinct().collect()
    ]
    return materialize(
        matched_df.filter(F.col(_DELIVERY).isin(delivery_ids)), "entries"
    )


def _summarise_sales(layer: TableStore, months: Collection[int | None]) -> None:
    """Refresh the monthly seller sales aggregates used to build audiences and labels."""
    sales = layer.read(LAYER, "pre_orders", pending=True).filter(_among(months))
    layer.patch(
        LAYER, SELLER_MONTHS, aggregate_monthly_activity(sales), EVENT_MONTH, months
    )


def _among(months: Collection[int | None]) -> Column:
    in_months = F.col(EVENT_MONTH).isin(
        [month for month in months if month is not None]
    )
    return in_months | F.col(EVENT_MONTH).isNull() if None in months else in_months


def _compute_monthly_digests(df: DataFrame) -> dict[int | None, tuple]:
    per_month = df.groupBy(EVENT_MONTH).agg(*content_digest(df))
    return {
        month: (row_count, digest) for month, row_count, digest in per_month.collect()
    }
