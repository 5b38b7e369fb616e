"""Monthly price mart: mean prices and market coverage per country, commodity, unit and currency.

The mart stores exact totals alongside the means, so new rows can be merged incrementally without
rereading old ones, and the means can be rounded exactly for serving.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from leanseason.functions.numbers import mean_from_totals
from leanseason.marts.core import core_prices, prices_in
from leanseason.operators.series import filter_latest_months
from leanseason.schemas import (
    COMMODITY,
    COUNTRY_CODE,
    CURRENCY,
    PERIOD,
    UNIT,
    Clustering,
    Field,
    Layout,
    Table,
)

GRAIN = ("period", "country_code", "commodity", "unit", "currency")

# Columns exposed to the read service and to analysts, respectively. All other columns are internal.
PUBLIC_COLUMNS = (
    *GRAIN,
    "avg_price_local",
    "avg_price_usd",
    "market_count",
    "null_price_count",
)
MART_COLUMNS = (*PUBLIC_COLUMNS, "last_ingested_at")

PRICES_MONTHLY = Table(
    "prices_monthly",
    (
        PERIOD,
        COUNTRY_CODE,
        COMMODITY,
        UNIT,
        CURRENCY,
        Field("avg_price_local", "double", nullable=True),
        Field("avg_price_usd", "double", nullable=True),
        Field("market_count", "bigint"),
        Field("null_price_count", "bigint"),
        Field("last_ingested_at", "timestamp"),
        Field("first_ingested_at", "timestamp"),
        Field("local_total", "decimal(22,4)", nullable=True),
        Field("usd_total", "decimal(22,4)", nullable=True),
        Field("usd_count", "bigint"),
    ),
    key=GRAIN,
    clustering=Clustering(
        ("country_code", "period", "commodity", "unit", "currency"),
        lookups=("commodity",),
    ),
)

# Partitioned by month so that incremental jobs rewrite only the months that changed.
RUNNING_PRICES_MONTHLY = replace(
    PRICES_MONTHLY,
    name="running_prices_monthly",
    layout=Layout("period", "month"),
    clustering=None,
)


def price_mart(prices: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Aggregate core prices into the mart. ``passthrough_cols`` are extra columns that are constant per mart row."""
    totals = prices.groupBy(*GRAIN, *passthrough_cols).agg(
        F.sum("price_local").alias("local_total"),
        F.sum("price_usd").alias("usd_total"),
        count("price_usd").alias("usd_count"),
        # Raw rows are unique per market, month and commodity, so the row count equals the distinct market count.
        count("*").alias("market_count"),
        count_if(col("price_local").isNull()).alias("null_price_count"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return _with_mean_prices(totals)


def recent_price_mart(raw_prices: DataFrame, lookback_months: int) -> DataFrame:
    """Build the mart for each country's latest months (see ``filter_latest_months``), reading only those months."""
    recent_prices = filter_latest_months(
        core_prices(raw_prices),
        ["country_code"],
        lookback_months,
        partial(prices_in, raw_prices),
    )
    return price_mart(recent_prices, "is_latest", "has_earlier")


def combine_marts(parts: DataFrame) -> DataFrame:
    """Merge partial marts, built from disjoint sets of raw rows, into a single mart."""
    additive_cols = (
        "local_total",
        "usd_total",
        "usd_count",
        "market_count",
        "null_price_count",
    )
    totals = parts.groupBy(*GRAIN).agg(
        *(F.sum(name).alias(name) for name in additive_cols),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return _with_mean_prices(totals)


def mean_price_columns(
    mean_fn: Callable[[Column, Column], Column],
) -> dict[str, Column]:
    """Return the local and USD mean price columns, computed with ``mean_fn(total, count)``."""
    return {
        "avg_price_local": mean_fn(
            col("local_total"), col("market_count") - col("null_price_count")
        ),
        "avg_price_usd": mean_fn(col("usd_total"), col("usd_count")),
    }


def _with_mean_prices(totals: DataFrame) -> DataFrame:
    return totals.withColumns(mean_price_columns(mean_from_totals))
