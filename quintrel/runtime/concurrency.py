"""Run independent Spark actions concurrently to improve cluster utilization."""

import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply `action` to `items` concurrently, preserving order. Threads inherit the caller's job group and tags."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def max_concurrent_fits(examples: DataFrame) -> int:
    """Return the number of concurrent MLlib fits. Each caches its own input, so use only enough to fill the cores."""
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    return min(
        max(2 * parallelism // max(examples.rdd.getNumPartitions(), 1), 1),
        MAX_CONCURRENT_ACTIONS,
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    return map_concurrently(spark, lambda action: action(), actions)


class locked_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance, owner=None):
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", threading.Lock()):
            return super().__get__(instance, owner)
