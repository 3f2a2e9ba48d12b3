"""Spark session setup, partition sizing and concurrent job submission."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# Performance tuning only; results do not depend on these settings.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_TARGET_TASK_COUNT = 8


def build_session(
    app_name: str = "pulsemill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(conf or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions, taking AQE's initial partition count into account."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial_partitions or 0),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def compute_task_count(n_rows: int, min_per_task: int, max_per_task: int) -> int:
    """Return a task count that gives each task between ``min_per_task`` and ``max_per_task`` rows.

    The count is independent of cluster size, so models that depend on it are reproducible across clusters.
    """
    return max(
        1,
        min(_TARGET_TASK_COUNT, n_rows // min_per_task),
        math.ceil(n_rows / max_per_task),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to at least one partition per core, ahead of an expensive per-row step.

    A DataFrame that is streaming or already has enough partitions is returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Name, Callable[[], Result]]
) -> dict[Name, Result]:
    """Run independent Spark actions concurrently, so that one job's stragglers overlap with other jobs."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
