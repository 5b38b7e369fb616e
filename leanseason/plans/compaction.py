"""Compact the small files that repeated loads create in the raw tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_distinct, input_file_name

from leanseason.functions.dates import month_number, utc_date
from leanseason.schemas import Table
from leanseason.storage.layout import period_partition_value
from leanseason.storage.store import Snapshot, Store, Transaction

# Target rows per file. Each period partition needs ceil(rows / FILE_ROWS) files.
FILE_ROWS = 1_000_000


def ingestion_month() -> Column:
    """Return the UTC month in which a raw row was ingested, which identifies its load."""
    return month_number(utc_date("ingested_at"))


def compact_raw_table(store: Store, table: Table, measure_col: str) -> DataFrame:
    """Rewrite every period partition that has too many files, in one commit and sorted by the table's layout.

    Returns per-period statistics read back after the commit: load, row and country counts, the sum of
    ``measure_col``, and the file counts before and after. A second run rewrites nothing.
    """

    def compact(transaction: Transaction) -> Transaction:
        stats = _count_files(transaction, table, "files").withColumn(
            "needed", ceil(col("rows") / FILE_ROWS)
        )
        # Collects only one row per period.
        if file_targets := dict(
            stats.filter("files > needed")
            .select(period_partition_value(table), "needed")
            .collect()
        ):
            transaction.replace(
                table,
                transaction.read(table, file_targets),
                file_targets,
                most_files=file_targets,
            )
        return transaction

    after = store.run(compact)
    before = Snapshot(store, after.base)
    grouped = after.read(table).groupBy(
        "time", ingestion_month().alias("load"), "country_code"
    )
    totals = (
        grouped.agg(count("*").alias("rows"), F.sum(measure_col).alias("total"))
        .groupBy("time")
        .agg(
            count_distinct("load").alias("loads"),
            F.sum("rows").alias("row_count"),
            count_distinct("country_code").alias("country_count"),
            F.sum("total").cast("decimal(28,4)").alias("measure_sum"),
        )
    )
    file_counts = _count_files(before, table, "files_before").join(
        _count_files(after, table, "files_after"), "time"
    )
    return (
        totals.join(file_counts, "time")
        .select(utc_date("time").alias("period"), "*")
        .drop("time", "rows")
    )


def _count_files(snapshot: Snapshot, table: Table, name: str) -> DataFrame:
    files = snapshot.read(table).select("time", input_file_name().alias("file"))
    return files.groupBy("time").agg(
        count_distinct("file").alias(name), count("*").alias("rows")
    )
