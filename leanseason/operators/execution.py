"""Helpers that control how Spark executes a plan without changing its result."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, inline, struct

from leanseason.session import new_workspace_path

log = logging.getLogger(__name__)
T = TypeVar("T")

# Target rows per partition for tasks that hold per-key state in memory.
TASK_ROWS = 2_000_000


def select_once(rows: DataFrame, *columns: str, **expressions: Column) -> DataFrame:
    """Select expensive expressions so that downstream filters do not re-evaluate them.

    Catalyst pushes a filter below a plain projection by inlining the expressions, once per reference.
    It does not push filters below a generator, so here each expression is evaluated once per row.
    """
    values = struct(*(expr.alias(name) for name, expr in expressions.items()))
    return rows.select(*columns, inline(array(values)))


def select_many_once(
    rows: DataFrame, *columns: str, **expressions: Column
) -> DataFrame:
    """Variant of :func:`select_once` for many expressions on narrow rows.

    Inside a generator, codegen would emit one method that is too large for the JVM to compile and repeats common
    subexpressions. The expressions are computed in a projection instead, and only the results go through the generator.
    """
    projected = rows.select(
        *columns, *(expr.alias(f"_{name}") for name, expr in expressions.items())
    )
    passthrough_cols = projected.columns[: -len(expressions)]
    return select_once(
        projected, *passthrough_cols, **{name: col(f"_{name}") for name in expressions}
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for scans that are small on disk but slow to process.

    A scan that already has enough partitions, as any large table does, is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


def dealt_out(rows: DataFrame, key: Sequence[str], size: int) -> DataFrame:
    """Repartition by key ahead of a high-cardinality aggregation, with enough partitions for up to ``size`` rows.

    By default Spark runs a partial aggregation before the shuffle, where each task holds every key in its input files.
    """
    return rows.repartition(
        max(-(-size // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism),
        *key,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpointed(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared workspace and read it back, truncating its lineage.

    Unlike with ``DataFrame.checkpoint``, downstream steps get column pruning and accurate size statistics. Pass
    ``spark`` to read the result in a different session.
    """
    spark = spark or rows.sparkSession
    path = new_workspace_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Return the :func:`checkpointed` DataFrame and the value of an aggregate observed during the write."""
    observation = Observation()
    materialized = checkpointed(rows.observe(observation, metric.alias("measure")))
    return materialized, observation.get["measure"]


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently. Wait for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(step: Callable[[], T], retries: int) -> T:
    """Run an idempotent step, retrying up to ``retries`` times on failure."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except Exception:
            log.warning("Attempt %d of %d failed", attempt, retries + 1, exc_info=True)
    return step()


def portable(task_function: T) -> T:
    """Register a function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[task_function.__module__])
    return task_function
