"""Spark session tuning and concurrent action execution. The tuning affects performance only, not results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 6

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

TUNING_CONFIG = {
    "spark.ui.enabled": "false",
    # The tables are wide, and the JVM does not JIT-compile generated methods larger than this many bytes.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    # A refresh generates more classes than the default cache size of 100 and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "queuelight", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Master, memory and shuffle partitions come from ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**TUNING_CONFIG, **(options or {})})
        .getOrCreate()
    )


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force AQE skew join optimization even if it adds a shuffle, unless the session already sets this option."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated method size at the JVM's JIT compilation limit, unless the session already sets a limit."""
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, TUNING_CONFIG[_HUGE_METHOD_LIMIT_KEY])


@contextmanager
def side_by_side(
    spark: SparkSession,
    actions: Sequence[Callable[[], Result]],
    at_once: int = _MAX_CONCURRENT_ACTIONS,
) -> Iterator[list[Future[Result]]]:
    """Run independent Spark actions concurrently to improve core utilization, and yield their futures.

    The actions inherit the caller's job group and scratch scope. Exiting the context waits for running
    actions and cancels pending ones.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)
