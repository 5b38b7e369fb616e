"""Commodity price changes: each country's latest local prices compared with the preceding months.

Both functions take the price mart after ``filter_latest_months`` per country, with ``BASELINE_MONTHS`` earlier months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from leanseason.functions.bands import price_movement
from leanseason.functions.numbers import float_mean, relative_change, settled
from leanseason.marts.prices import GRAIN
from leanseason.operators.keyed import first_per_key

BASELINE_MONTHS = 4

# Lookback window for headlines; older prices are ignored.
HEADLINE_DAYS = 180

_COMMODITY_KEY = ["country_code", "commodity"]


def commodity_status(recent_prices: DataFrame) -> DataFrame:
    """Classify the change in each non-null price of the latest month, for countries that have earlier months."""
    price = col("avg_price_local")
    # Each window partition holds up to five months, with one mart row per month, unit and currency.
    baseline = float_mean(
        when(~col("is_latest"), price), Window.partitionBy(*_COMMODITY_KEY)
    )
    with_baseline = recent_prices.filter("has_earlier").withColumn("baseline", baseline)
    changes = with_baseline.filter(col("is_latest") & price.isNotNull()).select(
        *GRAIN,
        price.alias("current_price"),
        "baseline",
        _change_pct(price, col("baseline")).alias("change_pct"),
    )
    status = price_movement(col("change_pct"), "strong_rise", "moderate_rise")
    return changes.withColumn("status", coalesce(status, lit("insufficient")))


def top_movers(recent_prices: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each tracked country's commodity with the largest absolute percentage change, or why there is none."""
    price = col("avg_price_local")
    is_latest = col("is_latest")
    change = col("change_pct")
    current = float_mean(when(is_latest, price))
    base = float_mean(when(~is_latest, price))
    changes = recent_prices.groupBy(*_COMMODITY_KEY, "has_earlier").agg(
        _change_pct(current, base).alias("change_pct")
    )
    largest_changes = first_per_key(
        changes,
        ["country_code"],
        [change.isNull(), settled(-F.abs(change)), "commodity"],
    )
    headline = (
        when(col("has_earlier").isNull(), "no_data")
        .when(~col("has_earlier"), "no_baseline")
        .when(change.isNull(), "not_computable")
        .otherwise(price_movement(change, "rise", "slight_rise"))
    )
    return countries.join(largest_changes, "country_code", "left").select(
        "country_code",
        when(change.isNotNull(), col("commodity")).alias("commodity"),
        change,
        headline.alias("headline"),
    )


def _change_pct(current: Column, base: Column) -> Column:
    return when(base > 0, relative_change(current, base) * 100)
