"""Create and configure the Spark session, and run independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance and resource usage, never results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()


@cache
def apply_defaults(spark: SparkSession) -> None:
    """Apply the default runtime config once per session, without overriding values already set."""
    defaults = {
        # Split skewed join partitions aggressively, even if that adds a shuffle downstream.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # Run partition discovery with one task per core instead of one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
        # Accept JSON with duplicate keys; the last value is used.
        "spark.sql.variant.allowDuplicateKeys": True,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order.

    Waits for all actions to complete, then re-raises the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
