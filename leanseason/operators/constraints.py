"""Checks for a table's declared not-null, length, layout and unique key constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    trunc,
    when,
)

from leanseason.functions.dates import hour_start, utc_date, utc_midnight
from leanseason.operators.keyed import find_duplicate_keys
from leanseason.schemas import Table


def column_violations(table: Table) -> dict[str, Column]:
    """Return the violation condition for each not-null and length constraint, keyed by constraint name."""
    null_checks = {
        f"{f.name}_not_null": f"`{f.name}` IS NULL"
        for f in table.fields
        if not f.nullable
    }
    length_checks = {
        f"{f.name}_length": f"length(`{f.name}`) > {f.max_length}"
        for f in table.fields
        if f.max_length
    }
    return {
        name: expr(condition)
        for name, condition in (null_checks | length_checks).items()
    }


def range_violations(table: Table) -> dict[str, Column]:
    """Return named violation conditions for decimal values that overflow their column's declared type."""
    decimal_fields = (
        field for field in table.fields if field.type.startswith("decimal")
    )
    return {
        f"{f.name}_range": isnotnull(f.name) & col(f.name).try_cast(f.type).isNull()
        for f in decimal_fields
    }


def layout_violations(table: Table) -> dict[str, Column]:
    """Return the named violation condition for a layout column that is not truncated to its hour, month or year."""
    if table.layout is None:
        return {}
    column = table.layout.column
    grain = table.layout.grain
    if grain == "hour":
        period_start = hour_start(column)
    elif table.field(column).type == "date":
        period_start = trunc(column, grain)
    else:
        period_start = utc_midnight(trunc(utc_date(column), grain))
    return {f"{column}_starts_{grain}": col(column) != period_start}


def enforce_constraints(
    df: DataFrame, table: Table, violations: dict[str, Column]
) -> DataFrame:
    """Return ``df`` with a lazy check that fails the job if a row matches any of the ``violations``."""
    if not violations:
        return df
    violated = coalesce(
        *(when(condition, name) for name, condition in violations.items())
    )
    error_message = concat(lit(f"A row of {table.name} breaks "), violated)
    # Attach the check to a column, because a filter could be pushed down to rows that are never written.
    first_col = table.columns[0]
    return df.withColumn(
        first_col,
        when(isnull(violated), col(first_col)).otherwise(raise_error(error_message)),
    )


def count_violations(df: DataFrame, table: Table) -> DataFrame:
    """Count ``failures`` per constraint: violating rows, or duplicate keys for ``unique_key``."""
    violations = column_violations(table) | layout_violations(table)
    counts = df.agg(
        *(count_if(condition).alias(name) for name, condition in violations.items())
    )
    report = counts.unpivot([], list(violations), "constraint", "failures")
    if table.key:
        duplicate_counts = find_duplicate_keys(df, table.key).agg(
            count("*").alias("failures")
        )
        report = report.unionByName(
            duplicate_counts.withColumn("constraint", lit("unique_key"))
        )
    return report.select(lit(table.name).alias("table_name"), "constraint", "failures")
