"""Time series and summary metrics for the charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    lower,
    max_by,
    when,
)

from leanseason.functions.dates import within
from leanseason.marts.indicators import INFLATION, SERIES
from leanseason.marts.prices import GRAIN
from leanseason.marts.risk import INFLATION_WEIGHT, TREND_WEIGHT
from leanseason.operators.execution import checkpoint_with_metric
from leanseason.operators.groups import join_groups
from leanseason.operators.series import MonthReader, filter_months


def commodity_series(
    price_mart: DataFrame, country: str, commodities: Sequence[str]
) -> DataFrame:
    """Return local prices for the given commodities, excluding any with only null prices (nothing to plot)."""
    filtered = price_mart.filter(
        (col("country_code") == country) & col("commodity").isin(*commodities)
    )
    has_price = count("avg_price_local").over(Window.partitionBy("commodity")) > 0
    return (
        filtered.withColumn("priced", has_price)
        .filter("priced")
        .select(*GRAIN, "avg_price_local")
    )


def price_level_series(price_mart: DataFrame) -> DataFrame:
    """Return the mean USD price per country and month, weighting all mart rows equally."""
    return price_mart.groupBy("period", "country_code").agg(
        avg("avg_price_usd").alias("mean_price_usd"),
        count("avg_price_usd").alias("priced_groups"),
    )


def market_coverage(
    prices: DataFrame, month_reader: MonthReader | None = None
) -> DataFrame:
    """Compute coverage per country from core prices. ``active_markets`` counts a market once per commodity."""
    summary = prices.groupBy("country_code").agg(
        F.max("period").alias("latest_period"),
        count_distinct("commodity").alias("commodity_count"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    summary, latest_periods = checkpoint_with_metric(
        summary, collect_set("latest_period")
    )
    recent = filter_months(prices, sorted(latest_periods), month_reader)
    latest = join_groups(recent, summary, ["country_code"]).filter(
        col("period") == col("latest_period")
    )
    return latest.groupBy("country_code", "latest_period").agg(
        count("*").alias("active_markets"),
        count_distinct("market_name").alias("distinct_markets"),
        *(F.max(name).alias(name) for name in ("commodity_count", "last_ingested_at")),
    )


def get_latest_indicators(indicator_mart: DataFrame) -> DataFrame:
    """Return each series' latest non-null value and year-over-year change, which may be from different years."""
    year = F.year("period")
    change_year = when(col("yoy_change_pct").isNotNull(), year)
    return (
        indicator_mart.filter(col("indicator_value").isNotNull())
        .groupBy(*SERIES)
        .agg(
            F.max(year).alias("value_year"),
            max_by("indicator_value", year).alias("latest_value"),
            F.max(change_year).alias("yoy_year"),
            max_by("yoy_change_pct", change_year).alias("latest_yoy_pct"),
        )
    )


def inflation_series(indicator_mart: DataFrame) -> DataFrame:
    """Return annual inflation per country, with the previous year's value and the year-over-year change."""
    return indicator_mart.filter(col("indicator_code") == INFLATION).select(
        "country_code",
        F.year("period").alias("year"),
        "indicator_value",
        "prev_year_value",
        "yoy_change_pct",
    )


def pivot_indicator_by_country(
    indicator_mart: DataFrame,
    indicator: str,
    country_codes: Sequence[str],
    start_year: int | None,
    end_year: int | None,
    label: str = "value",
) -> DataFrame:
    """Pivot to one row per year, latest first, with ``<code>_<label>`` and ``<code>_yoy_pct`` for each country."""
    country = col("country_code")
    filtered = indicator_mart.filter(
        (col("indicator_code") == indicator) & country.isin(*country_codes)
    )
    return (
        filtered.filter(within(F.year("period"), start_year, end_year))
        .select(F.year("period").alias("year"), lower(country).alias("code"), "*")
        .groupBy("year")
        .pivot("code", [code.lower() for code in country_codes])
        .agg(
            F.max(bround("indicator_value", 2).cast("decimal(15,2)")).alias(label),
            F.max("yoy_change_pct").alias("yoy_pct"),
        )
        .orderBy(desc("year"))
    )


def score_decomposition(
    risk_mart: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the weighted price and inflation contributions to the risk score, for a stacked chart."""
    return risk_mart.filter(within("period", start, end)).select(
        "period",
        "country_code",
        (col("price_trend_score") * float(TREND_WEIGHT)).alias("price_points"),
        (col("inflation_score") * float(INFLATION_WEIGHT)).alias("inflation_points"),
        "risk_score",
    )
