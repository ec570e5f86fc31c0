"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Payloads with duplicate JSON keys are still usable.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A single restaurant, fleet or guest account can make up a third of a table. Its skewed
    # join partition must be split even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

RECOMMENDED_SETTINGS = {
    # A warehouse load compiles the same several hundred plans on every run.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Spark estimates join input size from Parquet files, several times smaller than the raw rows.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Tables are partitioned by day. Even a small write to many partitions benefits from several
    # tasks, and listing a year of partitions on the driver is faster than launching a job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "dishledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **REQUIRED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


class JobPool(ThreadPoolExecutor):
    """Thread pool whose jobs inherit the caller's job group, scheduler pool and scratch scope."""

    def __init__(self, spark: SparkSession, num_threads: int) -> None:
        super().__init__(max_workers=max(num_threads, 1))
        self._spark = spark

    def start(self, func: Callable[..., Any], *args: Any) -> Future:
        thread_target = inheritable_thread_target(self._spark)(func)
        return self.submit(contextvars.copy_context().run, thread_target, *args)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so straggler tasks don't leave the cluster idle."""
    with JobPool(spark, len(jobs)) as pool:
        futures = [pool.start(job) for job in jobs]
        return [future.result() for future in futures]
