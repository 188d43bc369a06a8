"""Spark session setup and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 8

# Settings that must be set at session startup.
_START_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression makes the wide sheet plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default cache holds, so a stream would recompile them for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Performance tuning for large tables. These settings never affect results, and loads apply them to any session.
PREFERRED_SETTINGS = {
    # When neither side of a join is small enough to broadcast, split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Avoid sorts in joins of the fact table with job orders by using a hash join when every partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load with too many job orders to broadcast can still prefilter the stored fact table with a Bloom filter.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g",
    # Rows take about 20x their on-disk size in memory, so sorting or aggregating a larger split would spill.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Cap file listing tasks: by default, a stream lists each micro-batch's files with one task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def _set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already configured and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the preferred settings unless `settings` or spark-submit overrides them."""
    builder = SparkSession.builder.appName("lotwise").config(
        map=_START_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _set_defaults(spark, PREFERRED_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: dict[str, str] = PREFERRED_SETTINGS
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured.

    The changes are visible to other jobs in the session, so use this only for settings that do not affect results.
    """
    applied_keys = _set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently[Result](
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Returns results in input order. Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
