"""Named serving queries: filtered reads, situation tables, charts and exports.

When ``warehouse`` is the root path of a built warehouse, queries read its materialized marts and need no raw tables.
Otherwise they compute the required subset of the marts from the data directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leanseason.defaults import COUNTRY, NOW, TODAY
from leanseason.functions.dates import or_now, shift_months
from leanseason.marts.core import core_prices, prices_in, read_indicators, read_prices
from leanseason.marts.indicators import INFLATION
from leanseason.marts.prices import PUBLIC_COLUMNS
from leanseason.operators.execution import checkpointed
from leanseason.schemas import COUNTRIES, MARKETS, RAW_PRICES
from leanseason.serving import charts, movers, reads, report, situation
from leanseason.serving.marts import open_marts
from leanseason.session import new_workspace_path
from leanseason.sources.tables import read_table
from leanseason.storage import exports

_TWO_YEARS_AGO = shift_months(TODAY, -24)


def read_food_prices(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    start: date | None = date(2022, 3, 15),
    end: date | None = date(2024, 6, 1),
    warehouse: str | None = None,
) -> DataFrame:
    """Return a country's monthly commodity prices in an optional date range, newest first."""
    mart = open_marts(spark, data_dir, warehouse).prices(start, end)
    return reads.food_prices(mart, read_table(spark, data_dir, COUNTRIES), country)


def read_macro_indicators(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    start_year: int | None = 2010,
    end_year: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return a country's annual indicators and year-over-year changes in an optional year range, newest first."""
    mart = open_marts(spark, data_dir, warehouse).indicators()
    return reads.macro_indicators(
        mart, read_table(spark, data_dir, COUNTRIES), country, start_year, end_year
    )


def read_risk_scores(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    start: date | None = _TWO_YEARS_AGO,
    end: date | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Return a country's risk scores with components and risk level in an optional date range, newest first."""
    marts = open_marts(spark, data_dir, warehouse)
    countries = read_table(spark, data_dir, COUNTRIES)
    return reads.risk_scores(marts.risk(), countries, country, start, end)


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked countries that have price or indicator data."""
    sources = [read_prices(spark, data_dir), read_indicators(spark, data_dir)]
    return reads.countries_with_data(read_table(spark, data_dir, COUNTRIES), sources)


def compare_risk(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2023, 1, 1),
    end: date | None = TODAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return one row per tracked country with an array of its risk scores in the date range."""
    marts = open_marts(spark, data_dir, warehouse)
    countries = read_table(spark, data_dir, COUNTRIES)
    return reads.scores_by_country(marts.risk(), countries, start, end)


def situation_cards(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each tracked country's latest score, risk level, score change, main driver and recommended action."""
    marts = open_marts(spark, data_dir, warehouse)
    return situation.build_country_cards(
        marts.risk(), read_table(spark, data_dir, COUNTRIES)
    )


def risk_alerts(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the tracked countries whose latest risk level is high or critical."""
    marts = open_marts(spark, data_dir, warehouse)
    return situation.get_risk_alerts(
        marts.risk(), read_table(spark, data_dir, COUNTRIES)
    )


def risk_history(
    spark: SparkSession, data_dir: str, months: int = 36, warehouse: str | None = None
) -> DataFrame:
    """Return each country's most recent risk scores with their month-over-month change."""
    marts = open_marts(spark, data_dir, warehouse)
    return situation.get_score_history(marts.risk(), months)


def risk_pivot_latest(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = (COUNTRY, "XBE", "XJM"),
    warehouse: str | None = None,
) -> DataFrame:
    """Pivot the given countries' scores into columns for the latest scored month across all countries."""
    marts = open_marts(spark, data_dir, warehouse)
    return situation.pivot_latest_scores(marts.risk(), countries)


def risk_decomposition(
    spark: SparkSession,
    data_dir: str,
    start: date | None = _TWO_YEARS_AGO,
    end: date | None = TODAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Break down each risk score into its price and inflation contributions, in points."""
    marts = open_marts(spark, data_dir, warehouse)
    return charts.score_decomposition(marts.risk(), start, end)


def map_features(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the situation map's markers: country centres sized by risk score, and market locations."""
    marts = open_marts(spark, data_dir, warehouse)
    countries = read_table(spark, data_dir, COUNTRIES)
    markets = read_table(spark, data_dir, MARKETS)
    return situation.build_map_markers(marts.risk(), countries, markets)


def price_status(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Each commodity's current price against the preceding months, as a traffic light."""
    marts = open_marts(spark, data_dir, warehouse)
    return movers.commodity_status(marts.recent_prices(movers.BASELINE_MONTHS))


def top_price_mover(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the commodity with the largest price change per tracked country, or the reason there is none."""
    marts = open_marts(spark, data_dir, warehouse)
    prices = marts.recent_prices(
        movers.BASELINE_MONTHS, start=today - timedelta(days=movers.HEADLINE_DAYS)
    )
    return movers.top_movers(prices, read_table(spark, data_dir, COUNTRIES))


def price_series(
    spark: SparkSession,
    data_dir: str,
    country: str = COUNTRY,
    commodities: Sequence[str] = ("Barley", "Lentils", "Yam", "Sugar, brown"),
    start: date | None = TODAY - timedelta(days=730),
    end: date | None = TODAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the local-currency price history of the given commodities in one country."""
    marts = open_marts(spark, data_dir, warehouse)
    return charts.commodity_series(marts.prices(start, end), country, commodities)


def average_price_series(
    spark: SparkSession,
    data_dir: str,
    start: date | None = _TWO_YEARS_AGO,
    end: date | None = TODAY,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the average USD price per country and month, computed as the mean of commodity means."""
    marts = open_marts(spark, data_dir, warehouse)
    return charts.price_level_series(marts.prices(start, end))


def market_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest month, active market count, commodity count and last ingestion time."""
    raw_prices = read_table(spark, data_dir, RAW_PRICES)
    return charts.market_coverage(
        core_prices(raw_prices), partial(prices_in, raw_prices)
    )


def latest_indicators(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the latest non-null value and latest non-null year-over-year change per country and indicator."""
    marts = open_marts(spark, data_dir, warehouse)
    return charts.get_latest_indicators(marts.indicators())


def inflation_history(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each country's annual inflation with the previous value and year-over-year change, newest first."""
    marts = open_marts(spark, data_dir, warehouse)
    return charts.inflation_series(marts.indicators()).orderBy(
        "country_code", "year", ascending=[True, False]
    )


def export_risk_comparison(
    spark: SparkSession,
    data_dir: str,
    start: date | None = date(2023, 1, 1),
    end: date | None = date(2024, 6, 30),
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export each tracked country's latest score in the date range as CSV, and read the export back."""
    marts = open_marts(spark, data_dir, warehouse)
    scores = situation.compare_latest_scores(
        marts.risk(), read_table(spark, data_dir, COUNTRIES), start, end
    )
    return _round_trip_csv(scores.orderBy("country_code"), output)


def export_inflation_comparison(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = (COUNTRY, "XBE"),
    start_year: int | None = 2010,
    end_year: int | None = TODAY.year,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export the given countries' annual inflation as CSV, pivoted by country, and read the export back."""
    mart = open_marts(spark, data_dir, warehouse).indicators()
    pivoted = charts.pivot_indicator_by_country(
        mart, INFLATION, countries, start_year, end_year, "inflation"
    )
    return _round_trip_csv(pivoted, output).orderBy("year", ascending=False)


def export_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Export prices for each country's latest month as CSV partitioned by country, and read the export back."""
    marts = open_marts(spark, data_dir, warehouse)
    latest_prices = marts.recent_prices(earlier_months=0).select(*PUBLIC_COLUMNS)
    path = output or new_workspace_path(spark, "export")
    exports.write_csv_per_country(
        latest_prices, path, order=["commodity", "unit", "currency"]
    )
    return exports.read_csv(spark, path, latest_prices.schema)


def situation_report_text(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = NOW,
    output: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Write the situation report to a single text file and return its lines in order."""
    marts = open_marts(spark, data_dir, warehouse)
    now = or_now(now)
    countries = read_table(spark, data_dir, COUNTRIES)
    prices = marts.recent_prices(
        movers.BASELINE_MONTHS, start=now.date() - timedelta(days=movers.HEADLINE_DAYS)
    )
    cards = situation.build_country_cards(marts.risk(), countries)
    headlines = movers.top_movers(prices, countries)
    lines = checkpointed(report.report_lines(cards, headlines, countries, now))
    # A single partition is safe: the report has at most ten lines per tracked country.
    sorted_lines = lines.coalesce(1).sortWithinPartitions(*report.ORDER)
    sorted_lines.select("text").write.text(
        output or new_workspace_path(spark, "report")
    )
    return sorted_lines


def _round_trip_csv(df: DataFrame, output: str | None) -> DataFrame:
    path = output or new_workspace_path(df.sparkSession, "export")
    exports.write_csv(df, path)
    return exports.read_csv(df.sparkSession, path, df.schema)
