"""Price forecasts from the last observed price, global drift, market seasonality and mean reversion.

A series has only a few observations per calendar month, so monthly fixed effects would mistake past
shocks for seasonality. Seasonality is therefore one annual harmonic, pooled over a market's commodities and
shrunk towards the country estimate. The constants below were chosen by backtests on earlier years.
"""

from __future__ import annotations

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    explode,
    lag,
    lit,
    log,
    median,
    sequence,
    when,
)

from leanseason.functions.dates import month_start, shift_months
from leanseason.marts.core import PRICE_SERIES
from leanseason.marts.risk import PER_MARKET
from leanseason.models.log_prices import clip_change, to_log_prices
from leanseason.operators.execution import checkpoint_with_metric
from leanseason.operators.groups import join_groups
from leanseason.operators.series import series_window

HORIZON_MONTHS = 6

# Weights of the shrinkage priors, as an equivalent number of observed monthly changes.
_MARKET_PRIOR_WEIGHT = 100
_COUNTRY_PRIOR_WEIGHT = 20

# Shocks are correlated across a country's markets, so its estimated seasonality is scaled by this factor.
_COUNTRY_SHRINKAGE_FACTOR = 0.5

# The fraction of a price's deviation from its past-year level that remains after one month.
_PERSISTENCE = 0.9

# On the log scale: clipping limits for changes and deviations, and the jump treated as a misplaced decimal point.
_MAX_MONTHLY_CHANGE = 0.15
_MAX_DEVIATION = 0.5
_OUTLIER_THRESHOLD = math.log(5)

# Sine and cosine terms for the annual cycle of monthly changes, starting in January.
_FOURIER_TERMS = {
    func.__name__: [func(math.tau * month / 12) for month in range(12)]
    for func in (math.sin, math.cos)
}


def forecasts(
    prices: DataFrame, first_month: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return ``forecast_usd`` for ``horizon`` months from ``first_month``, for series priced the month before.

    Only data before ``first_month`` is used.
    """
    month = col("month")
    last_month = first_month.year * 12 + first_month.month - 2
    history = to_log_prices(prices.filter(col("period") < first_month.replace(day=1)))
    mean_change = F.sum("total") / (F.sum("steps") + _COUNTRY_PRIOR_WEIGHT)
    market_changes, drift = checkpoint_with_metric(
        _aggregate_market_changes(history), coalesce(mean_change, lit(0.0))
    )
    seasonality = sum(
        col(name) * lit(list(accumulate(basis)))[month % 12]
        for name, basis in _FOURIER_TERMS.items()
    )
    seasonal_trend = seasonality + (month - last_month) * drift

    past_year = join_groups(
        history.filter(month > last_month - 12),
        _estimate_market_seasonality(market_changes),
        PER_MARKET,
    )
    level = col("log_price") - seasonal_trend
    # Each median is computed over at most twelve prices.
    series_levels = past_year.groupBy(*PRICE_SERIES, *_FOURIER_TERMS).agg(
        median(level).alias("typical"),
        F.max(when(month == last_month, level)).alias("last"),
    )
    deviation = coalesce(_null_if_outlier(col("last") - col("typical")), lit(0.0))
    reversion = clip_change(deviation, _MAX_DEVIATION) * (
        1 - F.pow(_PERSISTENCE, month - last_month)
    )
    forecast = exp(col("typical") + deviation - reversion + seasonal_trend)
    return (
        series_levels.filter(col("last").isNotNull())
        .withColumn(
            "month", explode(sequence(lit(last_month + 1), lit(last_month + horizon)))
        )
        .select(
            *PRICE_SERIES,
            month_start(month).alias("period"),
            forecast.alias("forecast_usd"),
        )
    )


def backtest(
    prices: DataFrame, first_month: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return the mean absolute log error of the model and a naive last-price forecast, per country and month."""
    series_keys = list(PRICE_SERIES)
    actuals = prices.filter(col("price_usd") > 0)
    last_prices = actuals.filter(
        col("period") == shift_months(first_month.replace(day=1), -1)
    )
    comparison = (
        forecasts(prices, first_month, horizon)
        .join(
            last_prices.select(*series_keys, col("price_usd").alias("last_usd")),
            series_keys,
        )
        .join(
            actuals.filter(col("period") >= first_month.replace(day=1)),
            [*series_keys, "period"],
        )
    )
    return comparison.groupBy("country_code", "period").agg(
        count("*").alias("forecasts"),
        avg(F.abs(log("forecast_usd") - log("price_usd"))).alias("error"),
        avg(F.abs(log("last_usd") - log("price_usd"))).alias("naive_error"),
    )


def _aggregate_market_changes(history: DataFrame) -> DataFrame:
    """Aggregate monthly log changes per market: count (``steps``), sum (``total``) and Fourier-weighted sums."""
    window = series_window(PRICE_SERIES, "month")
    month = col("month")
    change = when(
        month - lag(month).over(window) == 1,
        col("log_price") - lag("log_price").over(window),
    )
    clipped_change = clip_change(_null_if_outlier(col("change")), _MAX_MONTHLY_CHANGE)
    by_market = history.withColumn("change", change).groupBy(*PER_MARKET)
    products = (
        F.sum(clipped_change * lit(basis)[month % 12]).alias(name)
        for name, basis in _FOURIER_TERMS.items()
    )
    return by_market.agg(
        count(clipped_change).alias("steps"),
        F.sum(clipped_change).alias("total"),
        *products,
    ).fillna(0.0)


def _estimate_market_seasonality(market_changes: DataFrame) -> DataFrame:
    """Estimate each market's Fourier coefficients. A sinusoid's mean square is 1/2, hence the factor of 2."""
    smoothed_count = F.sum("steps") + _COUNTRY_PRIOR_WEIGHT
    country_priors = market_changes.groupBy("country_code").agg(
        *(
            (2 * F.sum(name) / smoothed_count * _COUNTRY_SHRINKAGE_FACTOR).alias(
                f"country_{name}"
            )
            for name in _FOURIER_TERMS
        )
    )

    def estimate_weight(name: str) -> Column:
        weighted_sum = 2 * col(name) + col(f"country_{name}") * _MARKET_PRIOR_WEIGHT
        return (weighted_sum / (col("steps") + _MARKET_PRIOR_WEIGHT)).alias(name)

    return join_groups(market_changes, country_priors, ["country_code"]).select(
        *PER_MARKET, *map(estimate_weight, _FOURIER_TERMS)
    )


def _null_if_outlier(change: Column) -> Column:
    return when(F.abs(change) < _OUTLIER_THRESHOLD, change)
