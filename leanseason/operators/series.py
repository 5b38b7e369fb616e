"""Window functions for time series.

Each expects one row per series and period, so a window partition is bounded by the number of calendar periods,
regardless of how many fact rows were aggregated into them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lag,
    lit,
    row_number,
    sort_array,
)

from leanseason.functions.dates import shift_months
from leanseason.functions.numbers import float_mean
from leanseason.operators.execution import checkpoint_with_metric
from leanseason.operators.groups import join_groups

MonthReader = Callable[[Sequence[date]], DataFrame]


def series_window(series_key: Sequence[str], order: str = "period") -> WindowSpec:
    """Return an ordered window per series. The coarsest key goes last, as a selective leading key sorts faster."""
    return Window.partitionBy(*series_key[1:], series_key[0]).orderBy(order)


def previous(value_col: str, series_key: Sequence[str]) -> Column:
    """Return the value from the previous row of the series. Missing periods are skipped; null values are not."""
    return lag(value_col).over(series_window(series_key))


def preceding_window(series_key: Sequence[str], num_rows: int) -> WindowSpec:
    """Return a window over up to ``num_rows`` preceding rows of a series, regardless of gaps in time."""
    return series_window(series_key).rowsBetween(-num_rows, -1)


def trailing_mean(value_col: str, series_key: Sequence[str], num_rows: int) -> Column:
    """Return the mean of up to ``num_rows`` preceding rows, or null for the first row of a series."""
    return float_mean(col(value_col), preceding_window(series_key, num_rows))


def recency(series_key: Sequence[str]) -> Column:
    """Number the rows of each series from latest to earliest, starting at 1."""
    return row_number().over(Window.partitionBy(*series_key).orderBy(desc("period")))


def filter_months(
    df: DataFrame, months: Sequence[date], read_months: MonthReader | None = None
) -> DataFrame:
    return (
        read_months(months) if read_months else df.filter(col("period").isin(*months))
    )


def filter_latest_months(
    df: DataFrame,
    group_cols: Sequence[str],
    lookback_months: int = 0,
    read_months: MonthReader | None = None,
) -> DataFrame:
    """Return the rows in each group's latest period and the ``lookback_months`` calendar months before it.

    Adds ``is_latest``, and ``has_earlier`` to indicate whether the group has rows in the lookback months.
    Groups can be any size, since only their distinct periods are aggregated. Only the required months
    are then re-read. Pass ``read_months`` if a filter on ``period`` would not be pushed down to the scan.
    """
    periods = df.groupBy(*group_cols).agg(
        sort_array(collect_set("period"), asc=False).alias("periods")
    )
    start_month = add_months(get("periods", 0), -lookback_months)
    date_ranges = periods.select(
        *group_cols,
        get("periods", 0).alias("latest"),
        start_month.alias("since"),
        coalesce(get("periods", 1) >= start_month, lit(False)).alias("has_earlier"),
    )
    date_ranges, latest_months = checkpoint_with_metric(
        date_ranges, collect_set("latest")
    )
    months = sorted(
        {
            shift_months(month, -offset)
            for month in latest_months
            for offset in range(lookback_months + 1)
        }
    )
    return (
        join_groups(filter_months(df, months, read_months), date_ranges, group_cols)
        .filter(col("period") >= col("since"))
        .select(
            *df.columns,
            (col("period") == col("latest")).alias("is_latest"),
            "has_earlier",
        )
    )
