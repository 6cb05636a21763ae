"""Read source tables stored as ``<name>.parquet`` files or directories."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.sources.schemas import SCHEMAS, get_schema_ddl

# Looks up a table by name, so jobs can read source directories and store layers interchangeably.
type Tables = Callable[[str], DataFrame]


def load_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return a reader for the tables in ``data_dir``, applying declared schemas where available."""

    def read_table(name: str) -> DataFrame:
        reader = (
            spark.read.schema(get_schema_ddl(name)) if name in SCHEMAS else spark.read
        )
        return reader.parquet(f"{data_dir}/{name}.parquet")

    return read_table
