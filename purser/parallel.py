"""Run independent Spark jobs concurrently, so that one job's small final stages overlap with the other jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *funcs: Callable[[], object]) -> list:
    """Run the callables in a thread pool and return their results in order.

    Their Spark jobs inherit the caller's job group, tags and scheduler pool.

    The callables must not share a local DataFrame with a SQL lambda applied to it: Spark evaluates the lambda during
    planning and shares its variable across threads. Pass such a DataFrame through `purser.workspace.materialize` first.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
