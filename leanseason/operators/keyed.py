"""Deduplication and uniqueness checks by key. Rows are selected by aggregation, so hot keys are reduced map-side."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat,
    count,
    first,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from leanseason.operators.execution import checkpoint_with_metric, dealt_out
from leanseason.operators.groups import BROADCAST_GROUPS


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``. DataFrames are unordered, so the order must come from the data."""
    return _select_row_per_key(rows, key, order, min_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_row_per_key(rows, key, order, max_by)


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key]
    deduplicated = rows.groupBy(*key).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in key else f"picked.{name}" for name in rows.columns)
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count in ``copies``. Scans the input up to three times.

    Most keys are unique, so only their hashes are counted first. Keys with a duplicate hash are then compared exactly.
    """
    keys = rows.select(*key, xxhash64(*key).alias("_hash"))
    row_count = rows.count()
    hash_counts = (
        dealt_out(keys.select("_hash"), ["_hash"], row_count).groupBy("_hash").count()
    )
    dup_hashes, dup_count = checkpoint_with_metric(
        hash_counts.filter("count > 1").select("_hash"), count("*")
    )
    if dup_count <= BROADCAST_GROUPS:
        candidates = keys.join(broadcast(dup_hashes), "_hash", "left_semi")
    else:
        candidates = dealt_out(keys.drop("_hash"), key, row_count)
    return (
        candidates.groupBy(*key)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def require_unique(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``rows`` with a lazy check that fails the job on a duplicate key."""
    value_cols = [name for name in rows.columns if name not in key]
    grouped = rows.groupBy(*key).agg(
        count("*").alias("_copies"), *(first(c).alias(c) for c in value_cols)
    )
    error_message = concat(lit("Repeated key "), to_json(struct(*key)))
    return grouped.filter(
        assert_true(col("_copies") == 1, error_message).isNull()
    ).select(*rows.columns)
