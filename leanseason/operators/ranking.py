"""Ranks, running totals and exact medians of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    spark_partition_id,
)

from leanseason.operators.execution import checkpointed, checkpoint_with_metric
from leanseason.operators.groups import join_groups

MAX_SORT_VALUES = 100_000


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Add each row's rank within its group by descending score. Ties get the same rank.

    Scores must be non-null and have bounded cardinality. Only the count per score goes through a
    window, whereas ``rank()`` would shuffle all of a group's rows into one task.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(window), lit(0)) + 1
    ranks = (
        df.groupBy(*group_cols, score_col)
        .count()
        .select(*group_cols, score_col, rank.cast("int").alias(output_col))
    )
    return join_groups(df, ranks, [*group_cols, score_col]).select(
        *df.columns, output_col
    )


def with_preceding_total(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running total of ``value_col``, excluding the current row. ``order`` must have no ties.

    Rows are range-partitioned, and only the partition totals go through a single task. Scans the input twice.
    """

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partitioned = checkpointed(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        "_range", sum_preceding("_total", Window.orderBy("_range")).alias("_start")
    )
    local_sum = sum_preceding(value_col, Window.partitionBy("_range").orderBy(*order))
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_start") + local_sum).alias(output_col)
    )


def find_median_bounds(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    buckets: Sequence[Column],
    sortable: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Return each group's non-null count ``n`` and its two middle values, ``low`` and ``high``.

    They are equal if ``n`` is odd, and their mean is the exact median. Spark's ``median`` buffers all of a
    group's values in one task's memory, so this narrows the range with histograms instead. ``buckets`` are
    non-decreasing expressions of the value, ordered from coarse to fine. Each pass keeps only the one or two
    buckets that contain the middle values, until no group has more than ``sortable`` values left.
    """
    non_null = df.filter(col(value_col).isNotNull())
    candidates = non_null.selectExpr("*", "CAST(NULL AS BIGINT) AS n", "0L AS skipped")
    for bucket in buckets:
        bounds, max_remaining = checkpoint_with_metric(
            _find_median_buckets(candidates, group_cols, bucket), F.max("left")
        )
        candidates = join_groups(non_null, bounds, group_cols).filter(
            bucket.between(col("low"), col("high"))
        )
        if (max_remaining or 0) <= sortable:
            break
    return _find_median_buckets(candidates, group_cols, col(value_col)).drop(
        "skipped", "left"
    )


def _find_median_buckets(
    candidates: DataFrame, group_cols: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each group's median bucket range, with the count of values in it (``left``) and below it (``skipped``)."""
    histogram = candidates.groupBy(
        *group_cols, "n", "skipped", bucket.alias("bucket")
    ).count()
    running_window = Window.partitionBy(*group_cols).orderBy("bucket")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "n": coalesce("n", F.sum("count").over(group_window)),
            "through": col("skipped") + F.sum("count").over(running_window),
        }
    )
    count_before = col("through") - col("count")
    n = col("n")
    median_buckets = cumulative.filter(
        (count_before * 2 <= n) & (col("through") * 2 >= n)
    )
    return median_buckets.groupBy(*group_cols, "n").agg(
        F.min("bucket").alias("low"),
        F.max("bucket").alias("high"),
        F.min(count_before).alias("skipped"),
        F.sum("count").alias("left"),
    )
