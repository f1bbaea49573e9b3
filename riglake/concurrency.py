"""Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> dict[Item, Result]:
    """Run ``action`` on a small collection, one thread per item. Wait for all threads before raising any error."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


@contextmanager
def running(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run ``action`` in a background thread during the ``with`` block. Wait for both before raising any error."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        try:
            yield future
        finally:
            future.result()
