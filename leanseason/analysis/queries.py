"""Named queries for analysts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from leanseason.analysis import prices, risk
from leanseason.analysis.corrections import corrected_indicators
from leanseason.marts.core import read_indicators, read_prices
from leanseason.marts.prices import price_mart
from leanseason.marts.risk import PER_MARKET, read_risk
from leanseason.operators.proximity import cluster_by_proximity
from leanseason.schemas import INDICATOR_EDITS, MARKETS, RAW_INDICATORS, RAW_PRICES
from leanseason.sources.tables import read_table


def real_prices(
    spark: SparkSession, data_dir: str, base_year: int = prices.BASE_YEAR
) -> DataFrame:
    """Deflate monthly commodity prices to separate food price changes from general inflation."""
    mart = price_mart(read_prices(spark, data_dir))
    return prices.deflated_prices(mart, read_indicators(spark, data_dir), base_year)


def fill_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing USD prices from the exchange rate implied by other markets."""
    return prices.estimated_usd_prices(read_table(spark, data_dir, RAW_PRICES))


def price_calendar_fill(
    spark: SparkSession, data_dir: str, carry_months: int = prices.FORWARD_FILL_MONTHS
) -> DataFrame:
    """Expand each market's price series to a complete monthly calendar and forward-fill short gaps."""
    return prices.forward_fill_prices(read_prices(spark, data_dir), carry_months)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate USD price quantiles across markets to show the spread behind the mart's averages."""
    return prices.price_spread(read_prices(spark, data_dir))


def approx_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct markets pricing each commodity, per month and (approximately) over the trailing year."""
    return prices.market_coverage(read_prices(spark, data_dir))


def market_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's risk score, ranked within its country and month."""
    return risk.rank_markets(read_risk(spark, data_dir, PER_MARKET))


def stressed_market_clusters(
    spark: SparkSession, data_dir: str, km: float = risk.ZONE_LINK_KM
) -> DataFrame:
    """Cluster neighbouring markets with rising prices into connected components."""
    stressed_df = risk.stressed_markets(
        read_prices(spark, data_dir), read_table(spark, data_dir, MARKETS)
    )
    return cluster_by_proximity(stressed_df, "market_id", km)


def risk_variant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the warehouse and direct trend formulas on the same prices."""
    return risk.compare_trend_variants(read_prices(spark, data_dir))


def risk_restatements(
    spark: SparkSession,
    data_dir: str,
    published_at: datetime = datetime(2024, 7, 2, tzinfo=UTC),
) -> DataFrame:
    """Show how late-arriving prices and inflation figures changed previously published scores."""
    return risk.compute_restatements(
        read_prices(spark, data_dir), read_indicators(spark, data_dir), published_at
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's episodes of high or critical risk, with their duration and peak."""
    return risk.find_alert_episodes(read_risk(spark, data_dir))


def indicators_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 1, 15, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of the indicator table, for auditing manual corrections."""
    raw_df = read_table(spark, data_dir, RAW_INDICATORS)
    edits = read_table(spark, data_dir, INDICATOR_EDITS)
    return corrected_indicators(raw_df, edits, instant)
