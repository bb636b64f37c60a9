"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM doesn't JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Views, folds and iterations repeat the same stages; the default cache evicts their generated code before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column dominates the planning time of wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("scoreloom").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *funcs: Callable, at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run functions that submit Spark jobs in a thread pool, so that cores left idle by one are used by the others.

    If a function fails, those that haven't started are cancelled.
    """
    targets = [
        partial(copy_context().run, inheritable_thread_target(spark)(func))
        for func in funcs
    ]
    with ThreadPoolExecutor(at_once) as pool:
        return list(pool.map(call, targets))


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
