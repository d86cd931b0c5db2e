"""Concurrent execution of independent Spark actions."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run ``actions`` concurrently so that straggler tasks in one action don't leave the cluster idle.

    Waits for all actions to finish, then returns their results in input order or raises the first exception in
    that order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
