"""Helpers for running Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Processes one batch, given its DataFrame and batch ID. Must be idempotent.
BatchHandler = Callable[[DataFrame, int], None]


@contextmanager
def cached(rows: DataFrame, *, fill: bool = True) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is preserved, so lost partitions can be recomputed.

    The cache is materialized eagerly so that concurrent actions don't each compute the DataFrame.
    Pass `fill=False` if the block starts with a single action that scans all rows.
    """
    rows.persist()
    try:
        if fill:
            force_evaluation(rows.select())
        yield rows
    finally:
        rows.unpersist()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job, or a huge value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate the DataFrame by writing it to the noop sink."""
    rows.write.save(format="noop", mode="append")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results.

    All actions finish before any exception is raised, so a failed job leaves no writes in flight.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
