"""Spark session configuration and concurrent execution of actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str | int] | None = None
) -> SparkSession:
    """Get or create a session. Cluster size, memory and partitions are left to the launcher."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Recording the Python call site of every column makes large plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The JVM does not JIT-compile larger methods, so wide projections run faster when split.
            "spark.sql.codegen.hugeMethodLimit": 8000,
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = 0
) -> list:
    """Run independent actions concurrently, so that small stages do not leave cores idle.

    Returns their results in input order. The actions inherit the caller's job group and tags.
    A nonzero ``at_once`` sets the maximum concurrency.
    """
    with ThreadPoolExecutor(at_once or max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
