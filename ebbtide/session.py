"""Utilities for creating a Spark session and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # A single order, product or zip code can account for a third of a table. Lower the AQE skew
    # thresholds and split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Rows fan out across cohorts and windows after the shuffle, so even a small shuffle can
    # produce enough work for every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression is slow for plans with 370 features.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates several hundred classes; the default cache of 100 would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    name: str = "ebbtide",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; entries in ``conf`` take precedence."""
    builder = SparkSession.builder.appName(name).config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_conf(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently[Item, Result](
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool so that the Spark stages can overlap.

    Results are returned in input order. Threads inherit the caller's job group and context.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
