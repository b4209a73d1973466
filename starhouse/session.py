"""SparkSession setup and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Recording a Python call site costs a dozen JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Avoid recompilation: one run generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let small batches use every core; partitions of large batches are well above this size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Above this threshold, a read first runs a listing task per path, queued behind other jobs.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # The JVM does not JIT-compile larger methods, so it is faster to skip whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Concurrent writers avoid a sort when one task writes to several partitions, such as months.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Unlike the default INT96, this type has the min/max statistics needed to skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state retains keys indefinitely, so it must be kept off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_MAX_THREADS = 16


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for these jobs. ``conf`` and cluster settings override the defaults."""
    builder = SparkSession.builder.appName("starhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_CONF, **(conf or {})}).getOrCreate()
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then raises the first error in input order, if any.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
