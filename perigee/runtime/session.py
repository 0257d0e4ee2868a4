"""Utilities for working with a caller-owned SparkSession."""

import sys
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"

_defaults_lock = Lock()
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the block, without overriding values that the caller has set.

    Settings are reference counted across threads and unset when the last block using them exits.
    """
    with _defaults_lock:
        for key, value in settings.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _default_ref_counts[spark, key] = 0
        applied = [
            (spark, key) for key in settings if (spark, key) in _default_ref_counts
        ]
        _default_ref_counts.update(applied)
    try:
        yield
    finally:
        with _defaults_lock:
            _default_ref_counts.subtract(applied)
            for _, key in applied:
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core instead of one per date partition."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return default_settings(spark, {_LISTING_PARALLELISM_CONF: parallelism})


def parallelize_small_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Use all cores even for small writes, where opening a file per date dominates the cost."""
    return default_settings(spark, {_MIN_PARTITION_SIZE_CONF: "1k"})


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave cores idle.

    All actions finish before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need the package installed.

    Functions that run on executors must not call into other modules of the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
