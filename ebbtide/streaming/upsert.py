"""File stream helpers and micro-batch upserts into Parquet tables partitioned by month."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.operators.reshape import create_small_dataframe
from ebbtide.sources import files
from ebbtide.sources.schemas import get_schema_ddl


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    Without an ``interval`` such as '10 minutes', the query processes all available files and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_file_stream(
    spark: SparkSession, source_dir: str, table: str, config: TriggerConfig
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    return reader.option("maxFilesPerTrigger", config.files_per_batch).parquet(
        source_dir
    )


def start(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    root: str,
    config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``on_batch`` on each micro-batch, resuming from the checkpoint under ``root`` if any."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", f"{root}/checkpoint")
    return (
        writer.outputMode(output_mode).trigger(**trigger).foreachBatch(on_batch).start()
    )


@dataclass(frozen=True)
class MonthlyTable:
    """A plain Parquet table at ``<root>/<name>``, partitioned by the column named in ``month``."""

    spark: SparkSession
    root: str
    name: str
    schema: str
    month: str

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        path = f"{self.root}/{self.name}"
        empty_df = create_small_dataframe(self.spark, [], self.schema)
        if not files.exists(self.spark, path):
            return empty_df
        return (
            self.spark.read.schema(self.schema).parquet(path).select(*empty_df.columns)
        )

    def replace_months(self, df: DataFrame) -> None:
        """Overwrite only the month partitions present in ``df``."""
        rebalanced_df = df.hint("rebalance", self.month)
        files.overwrite_partitions(
            rebalanced_df, f"{self.root}/{self.name}", [self.month]
        )

    def upsert(
        self,
        updates_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Upsert a micro-batch exactly once and return all rows of the affected partitions.

        ``merge_fn`` reduces existing and new rows, which have the same columns, to one row per key.
        The result is staged under ``batch_id`` before any partition is overwritten. If the job is
        interrupted, the replayed batch reuses the staged result and only repeats the overwrite.
        """
        staging_dir = f"{self.root}/staging/{self.name}"
        batch_dir = f"{staging_dir}/batch={batch_id}"
        updates_df = updates_df.persist()
        try:
            # This also evaluates the whole batch on replay, which stateful operators require.
            months = [
                row[0] for row in updates_df.select(self.month).distinct().collect()
            ]
            if not months:
                return self.read().limit(0)
            if not all(
                files.exists(self.spark, path)
                for path in (batch_dir, f"{staging_dir}/_SUCCESS")
            ):
                existing_df = self.read().filter(F.col(self.month).isin(months))
                merged_df = merge_fn(existing_df.unionByName(updates_df)).withColumn(
                    "batch", F.lit(batch_id)
                )
                writer = merged_df.write.mode("overwrite").option(
                    "partitionOverwriteMode", "static"
                )
                writer.partitionBy("batch").parquet(staging_dir)
        finally:
            updates_df.unpersist()
        merged_df = self.spark.read.schema(self.schema).parquet(batch_dir)
        self.replace_months(merged_df)
        return merged_df
