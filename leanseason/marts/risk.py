"""The food risk score, from 0 to 100: 60% price trend and 40% inflation.

This is the warehouse variant, which tracks one mean USD price per country or market. The direct
variant in :mod:`leanseason.marts.direct` uses the same weights but produces different scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    size,
    struct,
    transform,
    when,
)

from leanseason.functions.numbers import (
    clamp,
    mean_from_totals,
    relative_change,
    settled,
    sign_of_sum,
)
from leanseason.marts.core import read_indicators, read_prices
from leanseason.marts.indicators import with_inflation_rate
from leanseason.operators.series import preceding_window, trailing_mean
from leanseason.schemas import (
    COUNTRY_CODE,
    INDICATOR_VALUE,
    PERIOD,
    SCORE,
    Clustering,
    Field,
    Table,
)

# Scoring parameters. Each component reaches 100 at 20% (price increase over baseline, or inflation rate).
TREND_WEIGHT = Decimal("0.6")
INFLATION_WEIGHT = Decimal("0.4")
TREND_GAIN = 500
INFLATION_GAIN = 5
BASELINE_MONTHS = 3

# Half of the score's rounding increment, and the scale factor that converts prices and rates to integers.
_HALF_STEP = Decimal("0.005")
_UNITS = 10_000

PER_COUNTRY = ("country_code",)
PER_MARKET = ("country_code", "market_name")

RISK_SCORE_MONTHLY = Table(
    "risk_score_monthly",
    (
        PERIOD,
        COUNTRY_CODE,
        Field("avg_price_usd", "double"),
        Field("baseline_3m", "double"),
        Field("price_trend_score", "double"),
        Field("inflation_rate", INDICATOR_VALUE, nullable=True),
        Field("inflation_score", "double"),
        Field("risk_score", SCORE),
    ),
    key=("period", "country_code"),
    clustering=Clustering(("country_code", "period")),
)


def trend_score(price: Column, baseline: Column) -> Column:
    """Return the price trend score, which is 0 at or below the baseline or without a usable baseline."""
    return clamp(relative_change(price, baseline) * TREND_GAIN, 0, 100)


def inflation_score(rate: Column) -> Column:
    """Return the inflation score, which is 0 for a negative or null rate. Decimal input gives an exact decimal."""
    return clamp(rate * INFLATION_GAIN, 0, 100)


def month_measures(total: Column, count: Column) -> tuple[Column, Column, Column]:
    """Return the monthly measures used for scoring: ``usd_total``, ``usd_count`` and ``avg_price_usd``."""
    return (
        total.alias("usd_total"),
        count.alias("usd_count"),
        mean_from_totals(total, count).alias("avg_price_usd"),
    )


def monthly_prices(prices: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`month_measures` per series and month, omitting months with no USD price."""
    usd_prices = prices.filter(col("price_usd").isNotNull())
    return usd_prices.groupBy("period", *series_keys).agg(
        *month_measures(F.sum("price_usd"), F.count("price_usd"))
    )


def with_baseline(
    monthly: DataFrame, series_keys: Sequence[str], price_col: str = "avg_price_usd"
) -> DataFrame:
    """Add ``baseline_3m``, the mean of up to three previous months, and drop each series' first month."""
    baselines = monthly.withColumn(
        "baseline_3m", trailing_mean(price_col, series_keys, BASELINE_MONTHS)
    )
    return baselines.filter(col("baseline_3m").isNotNull())


def score_months(
    monthly: DataFrame, indicators: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Score the output of :func:`monthly_prices`. Only ``risk_score`` is rounded, half up to two places."""
    prior_months = collect_list(struct("usd_total", "usd_count")).over(
        preceding_window(series_keys, BASELINE_MONTHS)
    )
    baselines = with_baseline(monthly.withColumn("earlier", prior_months), series_keys)
    components = with_inflation_rate(
        baselines, indicators, tuple(series_keys) == PER_COUNTRY
    ).select(
        "*",
        trend_score(col("avg_price_usd"), col("baseline_3m")).alias(
            "price_trend_score"
        ),
        inflation_score(col("inflation_rate")).cast("double").alias("inflation_score"),
    )
    trend = col("price_trend_score")
    inflation = col("inflation_score")
    estimate = col("estimate")
    weighted_score = trend * float(TREND_WEIGHT) + inflation * float(INFLATION_WEIGHT)
    # Doubles cannot distinguish a rounding tie from a score just below it, so check the exact totals.
    is_below_tie = (estimate.cast(SCORE) - _HALF_STEP == estimate) & _is_below_score(
        estimate.cast("decimal(6,3)")
    )
    score = when(is_below_tie, estimate - _HALF_STEP).otherwise(estimate).cast(SCORE)
    output_cols = (
        "avg_price_usd",
        "baseline_3m",
        "price_trend_score",
        "inflation_rate",
        "inflation_score",
    )
    estimated = components.withColumn(
        "estimate", settled(weighted_score).cast("decimal(14,11)")
    )
    return estimated.select(
        "period", *series_keys, *output_cols, score.alias("risk_score")
    )


def _is_below_score(threshold: Column) -> Column:
    """Check exactly whether the weighted trend score is below ``threshold`` minus the weighted inflation score."""
    required_trend = (
        threshold - inflation_score(col("inflation_rate")) * INFLATION_WEIGHT
    ).cast("decimal(7,4)")
    gain = TREND_WEIGHT * TREND_GAIN

    def scale_mean(factor: Column, month: Column) -> Column:
        numerator = (factor * _UNITS).cast("decimal(8,0)") * (
            month.usd_total * _UNITS
        ).cast("decimal(29,0)")
        return struct(numerator.alias("top"), month.usd_count.alias("bottom"))

    # The terms add up to gain * (price / baseline - 1) - required_trend, multiplied by the sum of the prior means.
    current_term = scale_mean(size("earlier") * gain, struct("usd_total", "usd_count"))
    terms = array_append(
        transform("earlier", lambda month: scale_mean(-(required_trend + gain), month)),
        current_term,
    )
    return (required_trend > 0) & (sign_of_sum(terms) * col("baseline_3m") < 0)


def risk_mart(
    prices: DataFrame, indicators: DataFrame, series_keys: Sequence[str] = PER_COUNTRY
) -> DataFrame:
    """Compute monthly risk scores from the core views, grouped by ``series_keys`` (country by default)."""
    return score_months(monthly_prices(prices, series_keys), indicators, series_keys)


def risk_from_price_mart(price_mart: DataFrame, indicators: DataFrame) -> DataFrame:
    """Compute :func:`risk_mart` per country from the price mart's exact totals to avoid rescanning the prices."""
    measures = month_measures(F.sum("usd_total"), F.sum("usd_count"))
    monthly = (
        price_mart.filter(col("usd_count") > 0)
        .groupBy("period", *PER_COUNTRY)
        .agg(*measures)
    )
    return score_months(monthly, indicators, PER_COUNTRY)


def read_risk(
    spark: SparkSession, data_dir: str, series_keys: Sequence[str] = PER_COUNTRY
) -> DataFrame:
    """Compute the risk mart from the prices and indicators in ``data_dir``."""
    return risk_mart(
        read_prices(spark, data_dir), read_indicators(spark, data_dir), series_keys
    )
