"""The three monitoring views, defined in SQL so they can be registered in the catalog and never go stale.

In each SQL template, ``{prices}`` and ``{indicators}`` are placeholders for the two core views.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    row_number,
    struct,
    to_csv,
    unix_millis,
    when,
)

from leanseason.functions.bands import band_sql, null_rate_band
from leanseason.functions.dates import timestamp_literal_sql, next_run_sql, utc_date_sql

# Freshness thresholds for a monthly source, in days since the last load.
WARN_AFTER_DAYS, ERROR_AFTER_DAYS = 35, 40

# Source age thresholds, in hours, for the dashboard's colour bands.
ORANGE_FROM_HOURS, RED_FROM_HOURS = 36, 72

LATEST_NULL_RATES_LIMIT = 24


@dataclass(frozen=True)
class Source:
    """Monitoring config for a raw table: its time grain and the raw and core names of the monitored column."""

    name: str
    table: str
    grain: str
    raw_measure: str
    core_measure: str


SOURCES = (
    Source("prices", "raw_prices", "month", "price_local", "price_local"),
    Source("indicators", "raw_indicators", "year", "value", "indicator_value"),
)


def age_band_sql(hours: str) -> str:
    """Build SQL that maps a source's age to a colour band. A null age (never loaded) maps to red."""
    return f"coalesce({band_sql(hours, (ORANGE_FROM_HOURS, RED_FROM_HOURS), ('green', 'orange', 'red'))}, 'red')"


def freshness_view(now: datetime | None) -> str:
    """Build SQL for each raw table's last load, age, row count and status as of ``now`` (query time if None)."""
    now_sql = "current_timestamp()" if now is None else timestamp_literal_sql(now)
    load_stats_sql = " UNION ALL ".join(
        f"SELECT '{source.table}' AS source_table, count(*) AS total_rows,"
        f" max(ingested_at) AS last_ingested_at FROM {{{source.name}}}"
        for source in SOURCES
    )
    return f"""
        WITH aged AS (
            SELECT *, (unix_micros({now_sql}) - unix_micros(last_ingested_at)) / 3600000000.0 AS exact_hours
            FROM ({load_stats_sql})
        )
        SELECT source_table, total_rows, last_ingested_at,
            CAST(exact_hours AS DECIMAL(12, 1)) AS age_hours,
            CASE WHEN exact_hours <= 24 * {WARN_AFTER_DAYS} THEN 'pass'
                 WHEN exact_hours <= 24 * {ERROR_AFTER_DAYS} THEN 'warn' ELSE 'error' END AS status,
            {age_band_sql("round(exact_hours, 1)")} AS age_band,
            {next_run_sql(now_sql)} AS next_run,
            datediff({utc_date_sql(next_run_sql(now_sql))}, {utc_date_sql(now_sql)}) AS days_until
        FROM aged
    """


def null_rates_view() -> str:
    """Build SQL for the monitored column's null rate per source and period."""
    counts_sql = " UNION ALL ".join(
        f"SELECT '{source.name}' AS source, '{source.raw_measure}' AS monitored_column,"
        f" trunc(period, '{source.grain}') AS period, count(*) AS total_rows,"
        f" count_if({source.core_measure} IS NULL) AS null_count FROM {{{source.name}}} GROUP BY ALL"
        for source in SOURCES
    )
    return f"SELECT *, CAST(100.0 * null_count / total_rows AS DECIMAL(5, 2)) AS null_rate_pct FROM ({counts_sql})"


def row_counts_view() -> str:
    """Build SQL for row counts per source, period and country, with each period's total."""
    counts_sql = " UNION ALL ".join(
        f"SELECT '{source.name}' AS source, trunc(period, '{source.grain}') AS period, country_code,"
        f" count(*) AS row_count FROM {{{source.name}}} GROUP BY ALL"
        for source in SOURCES
    )
    return f"SELECT *, sum(row_count) OVER (PARTITION BY source, period) AS source_total FROM ({counts_sql})"


def evaluate(view: str, prices: DataFrame, indicators: DataFrame) -> DataFrame:
    """Run a monitoring view's SQL against core DataFrames instead of the catalog."""
    return prices.sparkSession.sql(view, prices=prices, indicators=indicators)


def with_display_times(freshness: DataFrame) -> DataFrame:
    """Add the last load time as epoch milliseconds and as a UTC string with minute precision."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    csv_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm"}
    formatted_time = to_csv(struct("last_ingested_at"), csv_options)
    return freshness.withColumns(
        {
            "last_load_ms": unix_millis("last_ingested_at"),
            "last_load": when(col("last_ingested_at").isNotNull(), formatted_time),
        }
    )


def newest_null_rates(
    null_rates: DataFrame, limit: int = LATEST_NULL_RATES_LIMIT
) -> DataFrame:
    """Return the latest ``limit`` null rates with a row number and colour band."""
    sort_order = [desc("period"), asc("source")]
    position = row_number().over(Window.orderBy(*sort_order)).alias("position")
    latest_rates = null_rates.orderBy(*sort_order).limit(limit)
    return latest_rates.select(
        position, "*", null_rate_band(col("null_rate_pct")).alias("band")
    )
