"""Spark runtime helpers for task sizing, concurrent actions and shipping code to executors."""

import contextlib
import contextvars
import sys
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_HEAVY_TASK = 4 * 2**20
_BYTES_PER_STREAM_TASK = 64 * 2**20
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, which is measured for stored tables and tends to be high for joins."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def plan_hash(table: DataFrame) -> int:
    """Return the semantic hash of the optimized plan. Equivalent plans have the same hash."""
    return table._jdf.queryExecution().optimizedPlan().semanticHash()


def estimate_num_tasks(table: DataFrame) -> int:
    """Return a task count for expensive work: one per core or per few megabytes, capped at the shuffle partitions."""
    spark = table.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(table) // _BYTES_PER_HEAVY_TASK,
    )
    return min(num_tasks, shuffle_partitions(spark))


def micro_batch_bytes(spark: SparkSession) -> int:
    """Return the target input size of a streaming micro-batch, in bytes."""
    return _BYTES_PER_STREAM_TASK * shuffle_partitions(spark)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query. Otherwise the files accumulate until JVM garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Return a lazy, memoized wrapper for the action. Concurrent callers block until the result is available."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Any:
        with lock:
            return cached_action()

    return get_result


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors don't need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
