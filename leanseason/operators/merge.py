"""Merge a batch into stored rows by key. Keys are compared exactly and are never null."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from leanseason.operators.keyed import require_unique


def unseen(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``."""
    return batch.join(stored.select(*key), list(key), "left_anti")


def apply_upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``stored``, flagging inserted and updated rows with ``from_batch``.

    Matched rows take ``update_cols`` (all columns by default) from the batch, including nulls, and keep their
    other values. Rows with new keys are inserted in full. A duplicate key in the batch fails the job.
    """
    value_cols = [name for name in stored.columns if name not in key]
    target = stored.select(*key, struct(*value_cols).alias("old"))
    source = require_unique(batch, key).select(*key, struct(*value_cols).alias("new"))

    def merge_column(name: str) -> Column:
        primary, fallback = (
            ("new", "old")
            if update_cols is None or name in update_cols
            else ("old", "new")
        )
        return (
            when(col(primary).isNotNull(), col(primary)[name])
            .otherwise(col(fallback)[name])
            .alias(name)
        )

    return target.join(source, list(key), "full").select(
        *(name if name in key else merge_column(name) for name in stored.columns),
        col("new").isNotNull().alias("from_batch"),
    )


def any_field_differs(left: Column, right: Column, fields: Sequence[str]) -> Column:
    """Return whether two structs differ in any of ``fields``, using null-safe equality."""
    return reduce(or_, (~left[name].eqNullSafe(right[name]) for name in fields))
