"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def together(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run actions concurrently, wait for all, and raise the first failure in submission order.

    Individual micro-batch writes are too small to saturate a cluster, so running them
    sequentially would only add latency. The actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
