"""SparkSession setup and concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model training runs many short jobs, and the settings below reduce per-job startup overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("strataline").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items in a thread pool, so that their Spark jobs share the cluster instead of queueing."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
