"""Spark session configuration and a helper for running independent loads concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Key columns compress very well, especially hot keys, so byte sizes underestimate the work.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # A run submits hundreds of short queries; these four settings reduce per-query overhead.
    "spark.buffer.pageSize": "2m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries retain one state row per plan indefinitely, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("starloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session on the same SparkContext and apply ``settings`` to the clone only."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(name) != value:
            new_session.conf.set(name, value)
    return new_session


def with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Return a cloned session that deletes each step's shuffle files as soon as the step ends.

    By default Spark keeps them until the shuffle is garbage collected, so a run with many loads
    needs enough disk space for all of their shuffles at once.
    """
    return clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables that submit Spark jobs concurrently; return results in order.

    All callables finish before the first exception is raised, so no write is left running.
    """
    with ThreadPoolExecutor(max_workers=max(len(funcs), 1)) as pool:
        make_inheritable = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, make_inheritable(func)) for func in funcs
        ]
    return [future.result() for future in futures]
