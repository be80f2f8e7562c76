"""Spark settings that the library's plans rely on, and concurrent execution in one session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # A join on user_id is usually followed by an aggregation whose keys start with user_id. By
    # default Spark leaves such a join skewed to avoid an extra shuffle, which puts all rows of a
    # high-volume account in one task.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows with the number of events and alerts, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single digest generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure_session(
    spark: SparkSession, settings: dict[str, str] = RUNTIME_SETTINGS
) -> SparkSession:
    """Apply runtime settings without overriding explicitly configured values."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    name: str = "dawnpost", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session.

    The master, memory and shuffle partition count come from spark-submit or `settings`.
    """
    builder = SparkSession.builder.appName(name).config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    return configure_session(builder.getOrCreate())


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve executor utilization."""
    with ThreadPoolExecutor(len(steps)) as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session(step)) for step in steps
        ]
    return [future.result() for future in futures]
