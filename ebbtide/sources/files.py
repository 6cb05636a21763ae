"""File and partition utilities for Hadoop-compatible file systems (hdfs, s3a, abfss, ...)."""

import json
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URL, using the session configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def generate_version_id() -> str:
    """Generate a unique version directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value to a single JSON file, overwriting any existing file."""
    content = json.dumps(value, indent=2).encode()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def overwrite_partitions(
    df: DataFrame, path: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full Parquet table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List data files under ``root`` with their path, modified_at, n_bytes and partition columns.

    Marker and checksum files are excluded, and no file is opened.
    """
    return (
        spark.read.format("binaryFile")
        .load(root)
        .drop("content")
        .withColumnsRenamed({"modificationTime": "modified_at", "length": "n_bytes"})
    )


def get_partition_stats(
    spark: SparkSession, root: str, partition_ddl: str
) -> DataFrame:
    """Return the row count, file count and last modified time per partition of a Parquet table.

    ``partition_ddl`` declares the partition columns. Row counts come from file footers.
    """
    df = spark.read.schema(partition_ddl).parquet(root)
    partition_columns = df.columns
    row_counts = df.groupBy(*partition_columns).agg(F.count("*").alias("n_rows"))
    return (
        row_counts.unionByName(list_data_files(spark, root), allowMissingColumns=True)
        .groupBy(*partition_columns)
        .agg(
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.count("path").alias("n_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )
