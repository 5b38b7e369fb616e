"""Normalize prices over time and across countries, and summarize their distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last,
    lead,
    lit,
    log,
    percentile_approx,
    product,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from leanseason.functions.dates import month_number
from leanseason.marts.core import PRICE_SERIES
from leanseason.marts.indicators import inflation_rates
from leanseason.marts.prices import GRAIN
from leanseason.operators.groups import join_groups
from leanseason.operators.ranking import find_median_bounds
from leanseason.operators.series import series_window

BASE_YEAR = 2019
FORWARD_FILL_MONTHS = 3

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def deflated_prices(
    price_mart: DataFrame, indicators: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Deflate mart prices to ``base_year``. Real prices are null from the first year with no inflation rate onward."""
    join_keys = ["country_code", "year"]
    rate = col("inflation_rate")
    year = col("year")
    cumulative_window = series_window(["country_code"], "year")
    is_contiguous = count("*").over(cumulative_window) == year - base_year
    compounded = when(
        is_contiguous,
        product((rate + 100).cast("double") / 100).over(cumulative_window),
    )
    valid_rates = inflation_rates(indicators).filter((year > base_year) & (rate > -100))
    deflators = valid_rates.select(*join_keys, compounded.alias("deflator"))
    deflator = when(year == base_year, 1.0).otherwise(col("deflator"))
    return (
        price_mart.withColumn("year", F.year("period"))
        .join(deflators, join_keys, "left")
        .select(*GRAIN, "avg_price_local", deflator.alias("deflator"))
        .withColumn("real_price", try_divide("avg_price_local", "deflator"))
    )


def implied_exchange_rates(raw_prices: DataFrame) -> DataFrame:
    """Return the exact median local/USD price ratio per currency and month, over rows where both are positive."""
    local = col("price_local")
    usd = col("price_usd")
    ratios = raw_prices.filter((local > 0) & (usd > 0)).withColumn(
        "ratio", local.cast("double") / usd.cast("double")
    )
    # Ratios lie between e ** -28 and e ** 28, giving under a million coarse buckets. Each holds about a million
    # fine buckets, and each fine bucket spans under a million distinct doubles.
    buckets = [floor(log("ratio") * 2**bits) for bits in (14, 34)]
    median_bounds = find_median_bounds(ratios, ["currency", "time"], "ratio", buckets)
    return median_bounds.select(
        "currency", "time", ((col("low") + col("high")) / 2).alias("rate")
    )


def estimated_usd_prices(raw_prices: DataFrame) -> DataFrame:
    """Return the rows that have only a local price, with a USD price estimated from the implied exchange rate."""
    missing_usd_df = raw_prices.filter(
        col("price_local").isNotNull() & col("price_usd").isNull()
    )
    estimate = (col("price_local").cast("double") / col("rate")).alias("estimated_usd")
    joined_df = join_groups(
        missing_usd_df, implied_exchange_rates(raw_prices), ["currency", "time"], "left"
    )
    return joined_df.select(
        "time", *PRICE_SERIES, "currency", "price_local", "rate", estimate
    )


def forward_fill_prices(
    prices: DataFrame, max_fill_months: int = FORWARD_FILL_MONTHS
) -> DataFrame:
    """Add the missing months within each series and forward-fill prices for up to ``max_fill_months``.

    Each row is exploded into the months up to the next row, which avoids joining a calendar table.
    """
    window = series_window(PRICE_SERIES)
    price = col("price_local")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    month = col("month")
    gaps_df = prices.withColumn("month", month_number("period")).select(
        *PRICE_SERIES,
        "period",
        last(price, ignorenulls=True).over(cumulative_window).alias("last_price"),
        (month - F.max(when(price.isNotNull(), month)).over(cumulative_window)).alias(
            "stored_age"
        ),
        coalesce(lead(month).over(window) - month - 1, lit(0)).alias("absent_months"),
    )
    age = col("stored_age") + col("step")
    return gaps_df.withColumn(
        "step", explode(sequence(lit(0), "absent_months"))
    ).select(
        *PRICE_SERIES,
        add_months("period", col("step")).alias("period"),
        when(age <= max_fill_months, col("last_price")).alias("price_local"),
        when(age == 0, "observed")
        .when(age <= max_fill_months, "carried")
        .otherwise("missing")
        .alias("origin"),
    )


def price_spread(prices: DataFrame) -> DataFrame:
    """Compute the approximate p10, p50 and p90 USD price per country, commodity, unit and year."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "price_usd", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        prices.filter(col("price_usd").isNotNull())
        .groupBy("country_code", "commodity", "unit", F.year("period").alias("year"))
        .agg(
            count("*").alias("n"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def market_coverage(prices: DataFrame) -> DataFrame:
    """Count the markets pricing each commodity: exact per month, HLL-estimated over the trailing 12 months."""
    market_hash = xxhash64("country_code", "market_name")
    monthly_df = (
        prices.filter(col("price_local").isNotNull())
        .groupBy("commodity", "period")
        .agg(
            count("*").alias("markets_month"),
            hll_sketch_agg(market_hash, _SKETCH_BITS).alias("sketch"),
        )
    )
    trailing_window = (
        Window.partitionBy("commodity")
        .orderBy(month_number("period"))
        .rangeBetween(-11, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return monthly_df.withColumn(
        "markets_12m", greatest(estimate, "markets_month")
    ).drop("sketch")
