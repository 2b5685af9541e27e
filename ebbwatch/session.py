"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from operator import call
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings don't affect results; the library works in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Codegen for wide feature tables can produce methods too large for the JVM to compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Every micro-batch runs the same few dozen plans; cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Short Python tasks otherwise spend most of their time waiting on a loopback connection.
    "spark.python.unix.domain.socket.enabled": "true",
    # A file stream otherwise launches one listing task per file in a micro-batch.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("ebbwatch")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def cpu_bound_partition_count(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, where input size understates the processing cost.

    Without an explicit count, adaptive query execution coalesces partitions by size and leaves cores idle.
    """
    return max(
        2 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that short jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run different Spark actions concurrently, and return their results in order."""
    return map_concurrently(spark, call, actions)
