"""Validate typed price batches against the raw table's constraints and load each batch atomically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, count, count_if, size, when

from leanseason.operators.constraints import (
    column_violations,
    layout_violations,
    range_violations,
)
from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.operators.groups import join_groups
from leanseason.schemas import RAW_PRICES, Field, Table
from leanseason.storage.store import Store, Transaction
from leanseason.storage.writes import insert_new, filter_new_rows

INVALID_ROWS = Table(
    "faulty_staged_prices",
    (
        Field("row_id", "bigint"),
        Field("batch_id", "bigint"),
        Field("constraints", "array<string>"),
    ),
    key=("batch_id", "row_id"),
)


def load_batches(store: Store, staged: DataFrame) -> DataFrame:
    """Insert the first row for each new key from fully valid batches, and return a load summary for every batch.

    Duplicate keys and null prices are not violations. Invalid rows are added to ``INVALID_ROWS`` in the same commit.
    """
    batch_counts = tally_batches(staged)
    valid_rows = filter_valid_batches(staged, batch_counts)
    invalid_rows = staged.withColumn("constraints", _violated_constraints()).filter(
        "size(constraints) > 0"
    )

    def load(transaction: Transaction) -> DataFrame:
        new_rows = checkpointed(
            filter_new_rows(transaction, RAW_PRICES, valid_rows, ["batch_id", "row_id"])
        )
        run_concurrently(
            store.spark,
            lambda: transaction.append(RAW_PRICES, new_rows),
            lambda: insert_new(transaction, INVALID_ROWS, invalid_rows),
        )
        return new_rows

    inserted = store.run(load)
    return batch_counts.join(
        inserted.groupBy("batch_id").count(), "batch_id", "left"
    ).selectExpr(
        "batch_id",
        "if(faulty > 0, 'refused', 'committed') AS status",
        "submitted",
        "faulty",
        "coalesce(count, 0) AS inserted",
        "if(faulty > 0, 0, submitted - coalesce(count, 0)) AS skipped",
    )


def tally_batches(staged: DataFrame) -> DataFrame:
    """Count the ``submitted`` and invalid (``faulty``) rows in each batch and checkpoint the result."""
    aggregates = count("*").alias("submitted"), count_if(
        size(_violated_constraints()) > 0
    ).alias("faulty")
    return checkpointed(staged.groupBy("batch_id").agg(*aggregates))


def filter_valid_batches(staged: DataFrame, batch_counts: DataFrame) -> DataFrame:
    """Return the staged rows whose batch has no invalid rows according to ``batch_counts``."""
    return join_groups(
        staged, batch_counts.filter("faulty = 0").select("batch_id"), ["batch_id"]
    )


def _violated_constraints() -> Column:
    violations = (
        column_violations(RAW_PRICES)
        | range_violations(RAW_PRICES)
        | layout_violations(RAW_PRICES)
    )
    return array_compact(
        array(*(when(is_violated, name) for name, is_violated in violations.items()))
    )
