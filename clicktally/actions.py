"""Helpers for jobs that write multiple outputs from one input."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from clicktally.session import CACHE_SETTINGS, set_defaults


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from their lineage."""
    # The cache captures the config when persist() is called, so the session config can be restored immediately.
    temporary_keys = set_defaults(rows.sparkSession, CACHE_SETTINGS)
    rows.persist()
    for key in temporary_keys:
        rows.sparkSession.conf.unset(key)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
