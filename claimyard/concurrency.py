"""Helpers for submitting independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions in a thread pool and return their results in input order.

    This lets small table writes overlap with large ones. Waits for all actions to finish
    before returning or raising.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Any, Any], Any], items: Mapping
) -> dict:
    """Call ``func(key, value)`` per item via :func:`run_concurrently` and return results by key."""
    results = run_concurrently(
        spark, *(partial(func, key, value) for key, value in items.items())
    )
    return dict(zip(items, results))
