"""Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and tags, so job cancellation propagates to them.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap once per item: a wrapper's copy of the local properties must not be shared.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
