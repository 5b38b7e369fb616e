"""Shared helpers for the price and indicator page parsers.

A parser returns *validated* rows: one per record, plus one per unreadable page, each with
``page_id``, ``position`` and a rejection ``reason`` that is null for valid records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, posexplode_outer, when

from leanseason.functions import json_text
from leanseason.operators.execution import select_once
from leanseason.schemas import Field

# Columns that sort records in arrival order.
ARRIVAL_ORDER = ("page_id", "position")

UNREADABLE_POSITION = -1


def explode_records(
    pages: DataFrame,
    context: Sequence[str],
    fields: Sequence[str],
    document: Column,
    records: Callable[[Column], Column],
    is_readable: Callable[[Column], Column],
) -> DataFrame:
    """Explode the ``records`` of each page's ``document`` into rows with the raw ``element`` and parsed ``record``.

    Each record is parsed independently. A page without a record list produces no rows if its document passes
    ``is_readable``, and otherwise one row at position -1 with the payload in ``unreadable_text``.
    """
    parsed = select_once(pages, "page_id", *context, "payload", document=document)
    is_unreadable = ~is_readable(col("document"))
    # Drop the payload before exploding to avoid copying a large page once per record.
    projected = select_once(
        parsed,
        "page_id",
        *context,
        records=records(col("document")),
        unreadable=is_unreadable,
        unreadable_text=when(is_unreadable, col("payload")),
    )
    return (
        projected.select("*", posexplode_outer("records").alias("position", "element"))
        .filter(col("unreadable") | col("position").isNotNull())
        .select(
            "page_id",
            coalesce("position", lit(UNREADABLE_POSITION)).alias("position"),
            *context,
            "unreadable_text",
            "element",
            json_text.members(col("element"), *fields).alias("record"),
        )
    )


def with_rejection_reason(
    df: DataFrame, columns: Sequence[str], rejection_rules: dict[str, Column]
) -> DataFrame:
    """Add the first matching rule as each exploded row's ``reason``, and the rejected input as ``raw_text``."""
    reason = when(col("position") == UNREADABLE_POSITION, "unreadable_page")
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    raw_text = when(col("position") == UNREADABLE_POSITION, col("unreadable_text"))
    raw_text = raw_text.when(
        col("reason").isNotNull(), json_text.as_json(col("element"))
    )
    return df.withColumn("reason", reason).select(
        *ARRIVAL_ORDER, *columns, "reason", raw_text.alias("raw_text")
    )


def any_empty(*names: str) -> Column:
    return reduce(or_, (col(name).isNull() | (col(name) == "") for name in names))


def any_too_long(*fields: Field) -> Column:
    return reduce(or_, (length(field.name) > field.max_length for field in fields))


def accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.filter(col("reason").isNull()).drop("reason", "raw_text")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, in the quarantine table schema."""
    return validated.filter(col("reason").isNotNull()).select(
        *ARRIVAL_ORDER, "reason", "raw_text"
    )
