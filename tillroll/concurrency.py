"""Concurrent execution of independent job steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` in separate threads to use idle cores, and return their results in order.

    The steps inherit the caller's job group and scheduler pool. Exceptions are raised only after
    all steps have finished, so no writes are still in progress when the job is retried.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
