"""Spark session setup and concurrent job execution."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when the dimension's partitions fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Incremental loads reuse the same few hundred generated classes for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

CONCURRENT_JOBS = 12


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("wardlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run the jobs concurrently and return their results in submission order.

    Table sizes within a layer vary by 100x, so concurrent submission lets small jobs use the
    cores that large ones leave idle. Exceptions are raised only after all jobs have finished,
    so no writes are still in flight when the caller retries.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Spark tracks the running query in thread-local properties, so each job needs its own copy.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Apply `job` to each item using `run_concurrently`."""
    return run_concurrently(spark, *[partial(job, item) for item in items])
