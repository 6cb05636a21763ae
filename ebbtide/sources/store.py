"""Layered storage for tables, small JSON artefacts and models."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from enum import StrEnum
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ebbtide.operators.checks import DataCheckError
from ebbtide.operators.reshape import union_all
from ebbtide.session import map_concurrently
from ebbtide.sources import files
from ebbtide.sources.buckets import CODEC, BucketSpec
from ebbtide.sources.schemas import PARQUET_OPTIONS
from ebbtide.sources.scratch import new_scratch_path
from ebbtide.sources.tables import Tables

# Namespaces: one for the layers shared by all jobs, and one per run type.
SOURCES = "sources"
MODELING = "modeling"
SCORING = "scoring"

_COMMITS = "_commits"
_SCHEMA = "_schema.json"
_BUCKETS = "_buckets.json"
_INHERITED = "_inherited.json"
_ORIGIN = "_origin.json"

# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Up to this row count, shuffling is cheaper than writing many small files.
MOST_GATHERED_ROWS = 1_000_000


@dataclass(frozen=True)
class UnshuffledPartitioning:
    """Partitioning by ``column`` in which each task writes its own files without a shuffle."""

    column: str


# A table's physical layout: partitioned by a column, bucketed, or unpartitioned.
type Layout = str | UnshuffledPartitioning | BucketSpec | None


def choose_partition_layout(column: str, estimated_rows: int) -> Layout:
    """Return a layout partitioned by ``column`` that skips the shuffle for large tables."""
    return (
        column
        if estimated_rows <= MOST_GATHERED_ROWS
        else UnshuffledPartitioning(column)
    )


class Layer(StrEnum):
    """Data layers, in pipeline order."""

    RAW = "raw"
    INTERMEDIATE = "intermediate"
    AUDIENCE = "audience"
    FEATURES = "features"
    MODEL_INPUT = "model_input"
    MODELS = "models"
    MODEL_OUTPUT = "model_output"
    HISTORY = "history"
    REPORTING = "reporting"


@dataclass(frozen=True)
class TableStore:
    """Versioned tables under ``<root>/<namespace>/<layer>/<name>``, on any Hadoop file system.

    Tables are never overwritten in place. Each write creates a version directory that becomes
    visible only once its layer has a matching commit marker, so readers see the previous version
    while a job is running or after it fails. Old versions remain until the storage retention policy
    expires them. Do not expire versions of patched tables, as newer versions reference their files.
    History tables are the exception: they are unversioned and grow by adding partitions.
    """

    spark: SparkSession
    root: str
    namespace: str = MODELING
    open_version: str | None = None

    @classmethod
    def open(
        cls, spark: SparkSession, root: str | None = None, namespace: str = MODELING
    ) -> Self:
        """Open the store at ``root``, or at a new scratch path if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "store"), namespace)

    def within(self, namespace: str) -> Self:
        """Return a store for another namespace under the same root."""
        return replace(self, namespace=namespace, open_version=None)

    def path(self, layer: Layer, name: str) -> str:
        return f"{self.root}/{self.namespace}/{layer}/{name}"

    def version(self, layer: Layer, name: str, pending: bool = False) -> str | None:
        """Return a table's latest committed version, or None if it has none.

        With ``pending``, also consider the version written by this store's open transaction.
        """
        for version in reversed(files.list_names(self.spark, self.path(layer, name))):
            is_pending = pending and version == self.open_version
            if is_pending or files.exists(
                self.spark, self.path(layer, f"{_COMMITS}/{version}")
            ):
                return version
        return None

    def read(self, layer: Layer, name: str, pending: bool = False) -> DataFrame:
        """Read the latest version of a table, as resolved by ``version``."""
        table_dir = self.path(layer, name)
        if layer == Layer.HISTORY:
            return self.spark.read.parquet(table_dir)
        if not (version := self.version(layer, name, pending)):
            raise DataCheckError(f"no table is stored at {table_dir}")
        path = f"{table_dir}/{version}"
        schema = StructType.fromJson(self._note(path, _SCHEMA))
        if bucket_metadata := self._note(path, _BUCKETS):
            return BucketSpec(**bucket_metadata).read(self.spark, path, schema)
        inherited = self._note(path, _INHERITED).items()
        inherited_dfs = (
            self._open(f"{table_dir}/{old_version}", schema, *partitions)
            for old_version, partitions in inherited
        )
        return union_all([self._open(path, schema), *inherited_dfs])

    def tables(self, layer: Layer) -> Tables:
        """Return a function that reads tables from ``layer`` by name."""
        return partial(self.read, layer)

    @contextmanager
    def replacing(self, layer: Layer) -> Iterator[Self]:
        """Yield a transactional store whose writes to ``layer`` commit atomically on success."""
        if self.open_version:
            yield self
            return
        version = files.generate_version_id()
        yield replace(self, open_version=version)
        files.write_json(self.spark, self.path(layer, f"{_COMMITS}/{version}"), {})

    def write(
        self, layer: Layer, name: str, df: DataFrame, by: Layout = None
    ) -> DataFrame:
        """Write a new table version with the layout ``by`` and return the stored table."""
        with self.replacing(layer) as store:
            path = f"{self.path(layer, name)}/{store.open_version}"
            if isinstance(by, BucketSpec):
                stored_df = by.write(df, path)
                files.write_json(self.spark, f"{path}/{_BUCKETS}", asdict(by))
            else:
                _create_writer(df, by).options(**PARQUET_OPTIONS).parquet(
                    path, compression=CODEC
                )
                stored_df = self._open(path, df.schema)
            files.write_json(self.spark, f"{path}/{_SCHEMA}", df.schema.jsonValue())
        return stored_df

    def patch(
        self,
        layer: Layer,
        name: str,
        df: DataFrame,
        by: str,
        values: Collection[int | None],
    ) -> DataFrame:
        """Replace only the partitions where ``by`` is in ``values`` and return the full table.

        The new version references the other partitions without rewriting their files.
        """
        replaced_partitions = {_partition_dir_name(by, value) for value in values}
        table_dir, inherited = self.path(layer, name), {}
        for entry, version in self._contents(layer, name).items():
            if entry.startswith(f"{by}=") and entry not in replaced_partitions:
                inherited.setdefault(version, []).append(entry)
        with self.replacing(layer) as store:
            store.write(layer, name, df, by)
            files.write_json(
                self.spark, f"{table_dir}/{store.open_version}/{_INHERITED}", inherited
            )
            return store.read(layer, name, pending=True)

    def partition_versions(
        self, layer: Layer, name: str, by: str, values: Collection[int | None]
    ) -> dict[int | None, str | None]:
        """Map each partition value to the version that last wrote it, or None if it is missing.

        If the table is not partitioned on ``by``, every value maps to the latest version.
        """
        contents = self._contents(layer, name)
        other_versions = (
            version
            for entry, version in contents.items()
            if not entry.startswith(f"{by}=")
        )
        fallback = max(other_versions, default=None)
        return {
            value: contents.get(_partition_dir_name(by, value), fallback)
            for value in values
        }

    def record_origin(self, layer: Layer, name: str, lineage: Any) -> None:
        """Record a table's lineage. Must be called in the ``replacing`` block that wrote it."""
        if not self.open_version:
            raise ValueError("an origin is recorded while its layer is being replaced")
        version_dir = f"{self.path(layer, name)}/{self.open_version}"
        files.write_json(self.spark, f"{version_dir}/{_ORIGIN}", lineage)

    def origin(self, layer: Layer, name: str) -> Any:
        """Return the lineage of a table's latest version, or an empty dict if none was recorded."""
        version = self.version(layer, name)
        return (
            self._note(f"{self.path(layer, name)}/{version}", _ORIGIN)
            if version
            else {}
        )

    def write_all(
        self, layer: Layer, dfs: Mapping[str, DataFrame], by: Layout = None
    ) -> dict[str, DataFrame]:
        """Replace several tables atomically and return the stored tables."""
        return self.build_all(layer, {name: partial(dfs.get, name) for name in dfs}, by)

    def build_all(
        self,
        layer: Layer,
        builders: Mapping[str, Callable[[], DataFrame]],
        by: Layout = None,
    ) -> dict[str, DataFrame]:
        """Build and write tables concurrently in a single commit.

        Use instead of ``write_all`` when building a DataFrame itself triggers Spark jobs.
        """
        with self.replacing(layer) as store:
            stored_dfs = map_concurrently(
                self.spark,
                lambda name: store.write(layer, name, builders[name](), by),
                builders,
            )
        return dict(zip(builders, stored_dfs, strict=True))

    def _contents(self, layer: Layer, name: str) -> dict[str, str]:
        """Map each of a table's partition directories or data files to its containing version."""
        if not (latest_version := self.version(layer, name)):
            return {}
        path = f"{self.path(layer, name)}/{latest_version}"
        latest_entries = [
            entry
            for entry in files.list_names(self.spark, path)
            if entry[0] not in "_."
        ]
        manifest = self._note(path, _INHERITED) | {latest_version: latest_entries}
        return {
            entry: version for version, entries in manifest.items() for entry in entries
        }

    def _note(self, path: str, name: str) -> dict:
        """Read a version's JSON metadata file, or return an empty dict if it is missing."""
        file_exists = files.exists(self.spark, f"{path}/{name}")
        return files.read_json(self.spark, f"{path}/{name}") if file_exists else {}

    def _open(self, path: str, schema: StructType, *partitions: str) -> DataFrame:
        input_paths = [f"{path}/{partition}" for partition in partitions] or [path]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*input_paths)
        )
        return df if df.columns == schema.names else df.select(*schema.names)

    def read_json(self, layer: Layer, name: str) -> Any:
        return files.read_json(self.spark, self.path(layer, f"{name}.json"))

    def write_json(self, layer: Layer, name: str, value: Any) -> None:
        files.write_json(self.spark, self.path(layer, f"{name}.json"), value)


def _create_writer(
    df: DataFrame, by: str | UnshuffledPartitioning | None
) -> DataFrameWriter:
    if isinstance(by, UnshuffledPartitioning):
        return df.write.partitionBy(by.column)
    return df.hint("rebalance", by).write.partitionBy(by) if by else df.write


def _partition_dir_name(by: str, value: int | None) -> str:
    return f"{by}={_NULL_PARTITION if value is None else value}"
