"""Core views over the raw tables, with a fixed column set and analyst-facing names. Null measures are kept."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leanseason.functions.dates import start_of_day, time_in_range, utc_date_sql
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES
from leanseason.sources.tables import read_table

# A price series has at most one row per month.
PRICE_SERIES = ("country_code", "market_name", "commodity")

_PERIOD = f"{utc_date_sql('time')} AS period"

PRICE_COLUMNS = (
    _PERIOD,
    "country_code",
    "market_name",
    "commodity",
    "unit",
    "currency",
    "price_local",
    "price_usd",
    "ingested_at",
)
INDICATOR_COLUMNS = (
    _PERIOD,
    "country_code",
    "indicator_code",
    "indicator_name",
    "value AS indicator_value",
    "ingested_at",
)


def core_prices(raw_prices: DataFrame) -> DataFrame:
    """Select the core price columns, converting ``time`` to the ``period`` date."""
    return raw_prices.selectExpr(*PRICE_COLUMNS)


def prices_in(raw_prices: DataFrame, months: Iterable[date]) -> DataFrame:
    """Return core prices for the given months, filtering on ``time`` to allow predicate pushdown."""
    return core_prices(raw_prices.filter(col("time").isin(*map(start_of_day, months))))


def core_indicators(raw_indicators: DataFrame) -> DataFrame:
    """Select the core indicator columns, with ``time`` as the ``period`` date and ``value`` as ``indicator_value``."""
    return raw_indicators.selectExpr(*INDICATOR_COLUMNS)


def read_prices(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read core prices from ``data_dir``, optionally limited to ``start`` through ``end`` inclusive."""
    return core_prices(
        read_table(spark, data_dir, RAW_PRICES).filter(time_in_range(start, end))
    )


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read core indicators from ``data_dir``."""
    return core_indicators(read_table(spark, data_dir, RAW_INDICATORS))
