"""Table partitioning: ``write=<id>``, then a period such as ``month=2024-11-01`` if the table has a layout."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, from_json, lit, pmod, xxhash64

from leanseason.functions.dates import (
    SECONDS_PER_HOUR,
    time_bucket,
    utc_date,
    utc_midnight_sql,
)
from leanseason.operators.execution import TASK_ROWS
from leanseason.schemas import Table

WRITE = "write"

# Splits are hash-partitioned, so several can land in the same task. They are sized so that this many fill one task.
TASK_SHARES = 4


def period_partition_columns(table: Table) -> list[str]:
    """Return the partition columns below ``write``, or an empty list if the table has no layout."""
    return [table.layout.grain] if table.layout else []


def period_of(folder: str) -> str:
    """Extract the period, such as ``2024-11-01``, from the end of a partition path."""
    return folder.rpartition("=")[2]


def partition_column_types(table: Table) -> dict[str, str]:
    """Map each partition column to its SQL type. Hour partitions are hours since the epoch."""
    return {WRITE: "string"} | {
        grain: "bigint" if grain == "hour" else "date"
        for grain in period_partition_columns(table)
    }


def partition_ddl(table: Table) -> str:
    return ", ".join(
        f"`{name}` {data_type}"
        for name, data_type in partition_column_types(table).items()
    )


def placeholder_folder(table: Table) -> str:
    """Return a never-committed partition path for an empty file. It sorts first, so Spark infers the schema from it."""
    epoch_partitions = (
        f"{grain}={0 if grain == 'hour' else '1970-01-01'}"
        for grain in period_partition_columns(table)
    )
    return "/".join([f"{WRITE}=-blank", *epoch_partitions])


def projection(table: Table) -> list[str]:
    """Build SQL for the declared columns, deriving the layout column from the partition value to enable pruning."""
    select_exprs = {name: f"`{name}`" for name in table.columns}
    if table.layout is not None:
        column = table.layout.column
        grain = table.layout.grain
        if grain == "hour":
            value_sql = f"timestamp_seconds(`{grain}` * {SECONDS_PER_HOUR})"
        elif table.field(column).type == "date":
            value_sql = f"`{grain}`"
        else:
            value_sql = utc_midnight_sql(f"`{grain}`")
        select_exprs[column] = f"{value_sql} AS `{column}`"
    return list(select_exprs.values())


def arrange(
    rows: DataFrame,
    table: Table,
    most_files: Mapping[str, int] | None = None,
    shares: Mapping[str, int] | None = None,
) -> DataFrame:
    """Add the partition column and repartition the rows by period.

    A large period is split by size in bytes, or into at most its ``most_files`` count if given. Size-based splitting
    never separates rows from one map task, so time-ordered input also needs ``shares`` from :func:`count_period_splits`.
    """
    if table.layout is None:
        return rows
    with_period_df = rows.withColumn(table.layout.grain, _partition_value(table))
    if most_files is not None:
        return with_period_df.repartition(
            sum(most_files.values()), table.layout.grain, _share(table, most_files)
        )
    if shares:
        salted_df = with_period_df.withColumn("_share", _share(table, shares))
        return salted_df.hint("rebalance", table.layout.grain, "_share").drop("_share")
    return with_period_df.hint("rebalance", table.layout.grain)


def count_period_splits(rows: DataFrame, table: Table) -> dict[str, int]:
    """Return the number of splits for each period with too many rows for one task. Triggers a Spark job."""
    if table.layout is None:
        return {}
    field = table.field(table.layout.column)
    typed_df = rows.select(col(field.name).cast(field.type).alias(field.name))
    large_periods_df = (
        typed_df.groupBy(_partition_value(table).alias("folder"))
        .count()
        .filter(col("count") > TASK_ROWS)
    )
    num_splits = ceil(col("count") * TASK_SHARES / TASK_ROWS)
    return dict(
        large_periods_df.select(col("folder").cast("string"), num_splits).collect()
    )


def _share(table: Table, shares: Mapping[str, int]) -> Column:
    """Return each row's salt, or null if its period is not in ``shares``. Deterministic across task retries."""
    num_splits = from_json(lit(json.dumps(shares)), "map<string, int>")[
        period_partition_value(table)
    ]
    return pmod(xxhash64(*(table.key or table.columns)), num_splits)


def sort_for_write(
    rows: DataFrame, table: Table, partition_columns: list[str]
) -> DataFrame:
    """Sort within partitions. Partition columns come first; otherwise the writer would re-sort by them alone."""
    sort_spec = table.layout or table.clustering
    return (
        rows.sortWithinPartitions(*partition_columns, *sort_spec.order)
        if sort_spec
        else rows
    )


def period_partition_value(table: Table) -> Column:
    """Return each row's period as the string used in its partition path."""
    return _partition_value(table).cast("string")


def collect_periods(rows: DataFrame, table: Table) -> set[str] | None:
    """Return the distinct period partition values, or None if the table has no layout. Triggers a Spark job."""
    if table.layout is None:
        return None
    return {
        period
        for (period,) in rows.select(period_partition_value(table)).distinct().collect()
    }


def _partition_value(table: Table) -> Column:
    column = table.layout.column
    if table.layout.grain == "hour":
        return time_bucket(column, SECONDS_PER_HOUR)
    return col(column) if table.field(column).type == "date" else utc_date(column)
