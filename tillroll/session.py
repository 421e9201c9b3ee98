"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillroll.errors import PartialFailureError

T = TypeVar("T")

_settings_lock = RLock()

# Performance tuning only; these settings do not affect results.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, avoiding the sort, when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default INT96 encoding has no min/max statistics, which prevents data skipping by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that can only be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Without this, Spark cannot detect skew in shuffles with more than 2,000 partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Reduce query planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, ``spark-submit``, then SQL defaults."""
    builder = SparkSession.builder.appName("tillroll").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_DEFAULTS)
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not yet set in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Like :func:`set_defaults`, but restore the session config on exit."""
    with _settings_lock:
        applied_keys = set_defaults(spark, defaults)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently, wait for all, then raise the first failure, if any."""
    return {
        name: future.result() for name, future in _run_in_threads(spark, steps).items()
    }


def run_and_collect_failures(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Like :func:`run_concurrently`, but raise one error with all failures and partial results."""
    futures = _run_in_threads(spark, steps)
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    results = {
        name: future.result()
        for name, future in futures.items()
        if name not in failures
    }
    if failures:
        raise PartialFailureError(failures, results) from next(iter(failures.values()))
    return results


def _run_in_threads(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, Future[T]]:
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
