"""Named queries that build the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leanseason.defaults import LOGICAL_DATE
from leanseason.marts import direct
from leanseason.marts.core import read_indicators, read_prices
from leanseason.marts.indicators import (
    MACRO_INDICATORS_ANNUAL,
    indicator_mart,
    year_differences,
)
from leanseason.marts.prices import MART_COLUMNS, PRICES_MONTHLY, price_mart
from leanseason.marts.risk import RISK_SCORE_MONTHLY, read_risk
from leanseason.schemas import CATALOG_DATASETS, MACRO_PAGES, PRICE_FILES
from leanseason.sources.downloads import picked_lines
from leanseason.sources.macro_pages import parse_macro_records
from leanseason.sources.tables import read_landed, read_table
from leanseason.storage.store import open_store
from leanseason.storage.writes import materialize


def prices_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the monthly price mart: mean prices and coverage per country, commodity, unit and currency."""
    mart = price_mart(read_prices(spark, data_dir))
    return materialize(open_store(spark, output), PRICES_MONTHLY, mart).select(
        *MART_COLUMNS
    )


def macro_indicators_annual(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the annual indicator mart: current value, previous value and year-over-year change."""
    mart = indicator_mart(read_indicators(spark, data_dir))
    return materialize(open_store(spark, output), MACRO_INDICATORS_ANNUAL, mart)


def risk_score_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the risk mart: a score from 0 to 100 per country and month, from price trend and inflation."""
    return materialize(
        open_store(spark, output), RISK_SCORE_MONTHLY, read_risk(spark, data_dir)
    )


def macro_year_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's year-over-year change in points rather than percent."""
    return year_differences(indicator_mart(read_indicators(spark, data_dir)))


def prices_monthly_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct job's mean local price per country, commodity and month, across units."""
    files = read_landed(spark, data_dir, PRICE_FILES)
    return direct.commodity_prices(
        *picked_lines(files, read_table(spark, data_dir, CATALOG_DATASETS))
    )


def commodity_trend_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct job's price trend score per country, commodity and month."""
    return direct.commodity_trends(prices_monthly_direct(spark, data_dir))


def risk_score_direct(
    spark: SparkSession, data_dir: str, last_year: int = LOGICAL_DATE.year
) -> DataFrame:
    """Return the direct job's risk score: the mean commodity trend score combined with inflation."""
    indicators = direct.indicator_rows(_latest_records(spark, data_dir, last_year))
    return direct.risk_scores(commodity_trend_direct(spark, data_dir), indicators)


def risk_inflation_only(
    spark: SparkSession, data_dir: str, last_year: int = LOGICAL_DATE.year
) -> DataFrame:
    """Return the direct job's inflation-only fallback score per country and year."""
    return direct.inflation_only_scores(_latest_records(spark, data_dir, last_year))


def _latest_records(spark: SparkSession, data_dir: str, last_year: int) -> DataFrame:
    return direct.latest_records(
        parse_macro_records(read_landed(spark, data_dir, MACRO_PAGES)), last_year
    )
