"""Bucketed Parquet tables for shuffle-free joins."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbtide.functions.columns import quoted
from ebbtide.sources.files import resolve_hadoop_path

# Stored tables are mostly hexadecimal IDs, which Spark's default codec cannot compress.
CODEC = "zstd"


@dataclass(frozen=True)
class BucketSpec:
    """Bucket column and count. Tables sharing a spec join and group on it without a shuffle.

    Spark reads bucketing metadata only from the catalog, so each table is temporarily registered
    as an external table while it is written or opened.
    """

    column: str
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, self.column)

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Write one file per bucket and return the stored table."""
        spark = df.sparkSession
        with _temporary_table_name(spark) as name:
            writer = self.deal(df).write.bucketBy(self.count, self.column)
            writer.saveAsTable(
                name, "parquet", path=_qualify_path(spark, path), compression=CODEC
            )
            return spark.table(name)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet
                CLUSTERED BY ({quoted(self.column)}) INTO {self.count} BUCKETS
                LOCATION '{location}'"""
            )
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"ebbtide_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog does not resolve it against the warehouse directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()
