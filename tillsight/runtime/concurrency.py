"""Runs the independent steps of a job side by side, so that the cluster is not idle between them."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps as concurrent Spark jobs and return their results in order, once all have ended."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        running = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [step.result() for step in running]


def shared_property(compute: Callable) -> property:
    """Like ``functools.cached_property``, but concurrent steps wait for the first instead of repeating its work."""

    @wraps(compute)
    def get(instance: object) -> object:
        known, name = vars(instance), compute.__name__
        with known.setdefault(f"_{name}_lock", Lock()):
            if name not in known:
                known[name] = compute(instance)
            return known[name]

    return property(get)
