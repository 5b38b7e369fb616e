"""Direct variant of the marts, computed from landed pages and files, bypassing the raw tables.

It intentionally differs from the warehouse variant: deduplication keeps the latest record instead of the first,
prices are in local currency and averaged across units, trends are scored per commodity and then averaged, a zero
baseline gives a null score instead of 0, and rounding is half-even. All calculations use exact decimal arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    year,
)

from leanseason.functions.dates import utc_date
from leanseason.functions.numbers import (
    clamp,
    exact_mean,
    mean_from_totals,
    percent_change_half_even,
)
from leanseason.marts.indicators import INFLATION, SERIES, with_inflation_rate
from leanseason.marts.risk import (
    BASELINE_MONTHS,
    INFLATION_WEIGHT,
    TREND_GAIN,
    TREND_WEIGHT,
    inflation_score,
)
from leanseason.operators.keyed import last_per_key
from leanseason.operators.series import preceding_window, previous
from leanseason.schemas import PRICE, SCORE, SERVED_PRICES
from leanseason.sources.pages import ARRIVAL_ORDER
from leanseason.sources.price_files import LINE_ORDER

FIRST_INDICATOR_YEAR = 2000


def latest_records(records: DataFrame, last_year: int) -> DataFrame:
    """Return the most recently landed record per year, country and indicator, from 2000 through ``last_year``."""
    with_period = records.select(
        *ARRIVAL_ORDER,
        utc_date("time").alias("period"),
        *SERIES,
        "requested_name",
        "value",
        "written_value",
    )
    records_in_range = with_period.filter(
        year("period").between(FIRST_INDICATOR_YEAR, last_year)
    )
    return last_per_key(records_in_range, ["period", *SERIES], ARRIVAL_ORDER)


def indicator_rows(deduped_records: DataFrame) -> DataFrame:
    """Build rows for the serving indicator table. The year-over-year change uses the original source values."""
    yoy_change = percent_change_half_even(
        col("written_value"), col("previous"), precision=10, places=4
    )
    return deduped_records.withColumn(
        "previous", previous("written_value", SERIES)
    ).select(
        "period",
        *SERIES,
        col("requested_name").alias("indicator_name"),
        col("value").alias("indicator_value"),
        yoy_change.alias("yoy_change_pct"),
    )


def inflation_only_scores(deduped_records: DataFrame) -> DataFrame:
    """Compute an inflation-only fallback score for each January, used until price scores are available."""
    rates = deduped_records.filter(
        (col("indicator_code") == INFLATION) & col("value").isNotNull()
    )
    inflation = inflation_score(col("written_value")).cast("decimal(27,24)")
    return rates.select(
        "period",
        "country_code",
        lit(0).cast(SCORE).alias("price_trend_score"),
        _score(inflation).alias("inflation_score"),
        _score(inflation * lit(INFLATION_WEIGHT)).alias("risk_score"),
    )


def commodity_prices(lines: DataFrame, file_ids: DataFrame | None = None) -> DataFrame:
    """Build rows for the serving price table. ``market_count`` counts lines; the unit comes from the first line.

    Lines are pre-aggregated per file on the map side, so only the aggregates are joined to ``file_ids``, if given.
    """
    file_totals = lines.groupBy("file_id", *SERVED_PRICES.key, "unit", "currency").agg(
        F.sum("price_local").alias("total"),
        count("*").alias("lines"),
        F.min("line_no").alias("line_no"),
    )
    if file_ids is not None:
        file_totals = file_totals.join(file_ids, "file_id")
    monthly_prices = file_totals.groupBy(*SERVED_PRICES.key).agg(
        min_by(struct("unit", "currency"), struct(*LINE_ORDER)).alias("first"),
        bround(exact_mean(F.sum("total"), F.sum("lines")), 4)
        .cast(PRICE)
        .alias("avg_price_local"),
        F.sum("lines").cast("int").alias("market_count"),
    )
    return monthly_prices.select(
        *SERVED_PRICES.key,
        "first.*",
        "avg_price_local",
        lit(None).cast(PRICE).alias("avg_price_usd"),
        "market_count",
        lit(0).alias("null_price_count"),
    )


def commodity_trends(prices: DataFrame) -> DataFrame:
    """Score each commodity's price against its trailing mean of up to three months; null without a baseline."""
    baseline_window = preceding_window(["country_code", "commodity"], BASELINE_MONTHS)
    rolling_totals = prices.select(
        *SERVED_PRICES.key,
        "avg_price_local",
        F.sum("avg_price_local")
        .over(baseline_window)
        .cast("decimal(13,4)")
        .alias("total"),
        count("avg_price_local")
        .over(baseline_window)
        .cast("decimal(1,0)")
        .alias("months"),
    )
    total = col("total")
    month_count = col("months")
    # Compute price / baseline - 1 in a single division to avoid rounding the baseline.
    trend = try_divide(
        (col("avg_price_local") * month_count - total) * TREND_GAIN, total
    )
    return rolling_totals.select(
        *SERVED_PRICES.key,
        "avg_price_local",
        mean_from_totals(total, month_count).alias("baseline_3m"),
        when(total != 0, _score(clamp(trend, 0, 100))).alias("price_trend_score"),
    )


def risk_scores(trends: DataFrame, indicators: DataFrame) -> DataFrame:
    """Build rows for the serving risk table by combining the mean commodity trend score with inflation."""
    monthly_totals = (
        trends.filter(col("price_trend_score").isNotNull())
        .groupBy("period", "country_code")
        .agg(
            F.sum("price_trend_score").alias("total"),
            count("*").cast("decimal(12,0)").alias("scored"),
        )
    )
    total = col("total")
    score_count = col("scored")
    inflation = inflation_score(col("inflation_rate")).cast("decimal(7,4)")
    weighted_total = (
        total * lit(TREND_WEIGHT) + inflation * lit(INFLATION_WEIGHT) * score_count
    )
    return with_inflation_rate(monthly_totals, indicators).select(
        "period",
        "country_code",
        _score(total / score_count).alias("price_trend_score"),
        _score(inflation).alias("inflation_score"),
        _score(weighted_total / score_count).alias("risk_score"),
    )


def _score(value: Column) -> Column:
    return bround(value, 2).cast(SCORE)
