"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs and micro-batches run the same short plans repeatedly. These settings let them reuse
    # compiled code and avoid expensive lookups on each compilation and Column call.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "casemart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit.

    The library's results do not depend on the session's time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(actions: Mapping[str, Callable[[], Result]]) -> dict[str, Result]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Waits for all actions to finish before returning the results or raising the first failure.
    """
    inherit_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_session(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
