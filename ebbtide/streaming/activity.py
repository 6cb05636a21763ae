"""Streaming updates to monthly seller activity, which is used to build audiences and labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.cohorts.calendar import aggregate_monthly_activity
from ebbtide.functions.months import to_cohort
from ebbtide.preparation.marketplace import PURCHASE_TIMESTAMP
from ebbtide.session import temporary_conf
from ebbtide.settings import EVENT_MONTH, SELLER
from ebbtide.streaming.upsert import (
    AVAILABLE_NOW,
    MonthlyTable,
    TriggerConfig,
    read_file_stream,
    start,
)

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class SellerActivityStream:
    """Maintains order counts, delivered counts and the latest purchase per seller and month.

    The order and item streams share one state row per order, which tracks the batches in which the
    order and each of its sellers appeared. An (order, seller) pair is counted in the first batch
    where both have arrived. Keying state by order spreads large sellers across all tasks, avoiding
    skew. Late data must never be dropped, so there is no watermark and state grows with the number
    of orders. It is therefore stored in RocksDB rather than in memory.

    ``state_partitions`` defaults to the shuffle partition count and is fixed after the first run.
    """

    def __init__(
        self, spark: SparkSession, root: str, state_partitions: int | None = None
    ):
        self.spark, self.root = spark, root
        self.options = {
            "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER
        }
        if state_partitions:
            self.options["spark.sql.shuffle.partitions"] = str(state_partitions)
        schema = """seller_id string, cohort_info int, n_orders bigint, n_delivered bigint,
            last_purchase timestamp_ntz"""
        self.activity = MonthlyTable(
            spark, root, "seller_activity", schema, EVENT_MONTH
        )

    def start(
        self, orders_dir: str, items_dir: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        orders = (
            read_file_stream(self.spark, orders_dir, "shop_orders", trigger)
            .select("order_id", "order_status", PURCHASE_TIMESTAMP)
            .dropna(subset=PURCHASE_TIMESTAMP)
        )
        order_sellers = (
            read_file_stream(self.spark, items_dir, "order_items", trigger)
            .select("order_id", SELLER)
            .dropna(subset=SELLER)
        )
        sales = _get_new_sales(orders, order_sellers).withColumn(
            EVENT_MONTH, to_cohort(PURCHASE_TIMESTAMP)
        )
        with temporary_conf(self.spark, self.options):
            return start(sales, self._on_batch, self.root, trigger, "update")

    def table(self) -> DataFrame:
        return self.activity.read()

    def _on_batch(self, sales: DataFrame, batch_id: int) -> None:
        self.activity.upsert(aggregate_monthly_activity(sales), batch_id, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy(SELLER, EVENT_MONTH).agg(
            F.sum("n_orders").alias("n_orders"),
            F.sum("n_delivered").alias("n_delivered"),
            F.max("last_purchase").alias("last_purchase"),
        )


def _get_new_sales(orders: DataFrame, order_sellers: DataFrame) -> DataFrame:
    """Return the (order, seller) pairs matched for the first time in the current micro-batch.

    Batches are identified by their timestamp, which Spark logs, so replays are deterministic.
    """
    seller_entry = F.when(F.col(SELLER).isNotNull(), F.struct(SELLER, "batch"))
    state = (
        orders.unionByName(order_sellers, allowMissingColumns=True)
        .withColumn("batch", F.current_timestamp())
        .groupBy("order_id")
        .agg(
            F.max("order_status").alias("order_status"),
            F.max(PURCHASE_TIMESTAMP).alias(PURCHASE_TIMESTAMP),
            F.collect_set(
                F.when(F.col(PURCHASE_TIMESTAMP).isNotNull(), F.col("batch"))
            ).alias("batches"),
            F.collect_set(seller_entry).alias("sellers"),
        )
    )
    order_seen_before = F.exists(
        "batches", lambda batch: batch != F.current_timestamp()
    )
    counted_sellers = F.filter(
        "sellers",
        lambda entry: order_seen_before & (entry["batch"] != F.current_timestamp()),
    )
    new_sellers = F.array_except(F.col("sellers")[SELLER], counted_sellers[SELLER])
    return state.dropna(subset=PURCHASE_TIMESTAMP).select(
        "order_id",
        "order_status",
        PURCHASE_TIMESTAMP,
        F.explode(new_sellers).alias(SELLER),
    )
