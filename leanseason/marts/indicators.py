"""Annual indicator mart: each indicator value with its previous value and year-over-year change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, year

from leanseason.functions.numbers import percent_change_half_up
from leanseason.operators.groups import join_groups
from leanseason.operators.series import previous
from leanseason.schemas import (
    COUNTRY_CODE,
    INDICATOR_CODE,
    INDICATOR_NAME,
    INDICATOR_VALUE,
    INGESTED_AT,
    PERIOD,
    Clustering,
    Field,
    Table,
)

# Indicator code for consumer price inflation (annual %).
INFLATION = "FP.CPI.TOTL.ZG"

SERIES = ("country_code", "indicator_code")

MACRO_INDICATORS_ANNUAL = Table(
    "macro_indicators_annual",
    (
        PERIOD,
        COUNTRY_CODE,
        INDICATOR_CODE,
        INDICATOR_NAME,
        Field("indicator_value", INDICATOR_VALUE, nullable=True),
        Field("prev_year_value", INDICATOR_VALUE, nullable=True),
        Field("yoy_change_pct", "decimal(20,2)", nullable=True),
        INGESTED_AT,
    ),
    key=("period", *SERIES),
    clustering=Clustering(
        ("country_code", "period", "indicator_code"), lookups=("indicator_code",)
    ),
)


def indicator_mart(indicators: DataFrame) -> DataFrame:
    """Build the mart from core indicators. The previous value is from the nearest earlier stored year, even if null."""
    yoy_change = percent_change_half_up(
        col("indicator_value"), col("prev_year_value"), places=2
    )
    return (
        indicators.withColumn("prev_year_value", previous("indicator_value", SERIES))
        .withColumn("yoy_change_pct", yoy_change.cast("decimal(20,2)"))
        .select(*MACRO_INDICATORS_ANNUAL.columns)
    )


def year_differences(mart: DataFrame) -> DataFrame:
    """Compute the year-over-year change in points. For a rate, 2% to 4% is more meaningful as +2 than as +100%."""
    difference = col("indicator_value") - col("prev_year_value")
    return mart.select(
        "period", *SERIES, "indicator_value", difference.alias("difference")
    )


def inflation_rates(indicators: DataFrame) -> DataFrame:
    """Return the non-null ``inflation_rate`` per ``country_code`` and ``year`` from core, mart or serving rows."""
    non_null_rates = indicators.filter(
        (col("indicator_code") == INFLATION) & col("indicator_value").isNotNull()
    )
    return non_null_rates.select(
        "country_code",
        year("period").alias("year"),
        col("indicator_value").alias("inflation_rate"),
    )


def with_inflation_rate(
    monthly: DataFrame, indicators: DataFrame, is_country_grain: bool = True
) -> DataFrame:
    """Left join ``inflation_rate`` on country and the year of ``period``; null if there is no match.

    At country grain there are twelve rows per join key. Finer grains use ``join_groups`` to avoid shuffling all the
    rows of a large country.
    """
    join_fn = DataFrame.join if is_country_grain else join_groups
    with_year = monthly.withColumn("year", year("period"))
    with_rates = join_fn(
        with_year, inflation_rates(indicators), ["country_code", "year"], "left"
    )
    return with_rates.select(*monthly.columns, "inflation_rate")
