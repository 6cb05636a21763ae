"""Temporary tables stored in the checkpoint directory shared by all executors."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ebbtide.sources.files import resolve_hadoop_path
from ebbtide.sources.schemas import PARQUET_OPTIONS

# Paths to delete when the innermost ``cleanup_temp_tables`` block exits.
_cleanup_paths: ContextVar[list[str]] = ContextVar("to_remove")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the Spark context.

    If it is unset, local sessions fall back to a temporary directory deleted on process exit.
    Cluster sessions must set it, because other nodes cannot read a driver-local directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="ebbtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint subdirectory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/ebbtide-{app_id}/{label}-{uuid.uuid4().hex}"


def new_temp_table_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path that an enclosing ``cleanup_temp_tables`` block will delete."""
    path = new_scratch_path(spark, label)
    _cleanup_paths.get([]).append(path)
    return path


def materialize(
    frame: DataFrame, label: str = "table", codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back.

    The copy survives executor loss and truncates the lineage. Parquet enables column pruning
    downstream and gives the planner accurate size statistics for choosing join strategies.
    """
    spark = frame.sparkSession
    path = new_temp_table_path(spark, label)
    frame.write.options(**PARQUET_OPTIONS).parquet(path, compression=codec)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cleanup_temp_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the temporary tables created in this block, e.g. by ``materialize``.

    DataFrames that depend on them become invalid, so save or consume results inside the block.
    """
    temp_paths = []
    token = _cleanup_paths.set(temp_paths)
    try:
        yield
    finally:
        _cleanup_paths.reset(token)
        for path in temp_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


def with_temp_table_cleanup[Result](
    job: Callable[..., Result],
) -> Callable[..., Result]:
    """Decorate a job to delete its temporary tables on exit.

    The job must take a session as its first argument, and its result must not depend on the tables.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> Result:
        with cleanup_temp_tables(spark):
            return job(spark, *args, **kwargs)

    return wrapper
