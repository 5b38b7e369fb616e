"""Named queries that fit a model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leanseason.marts.core import read_indicators, read_prices
from leanseason.marts.risk import PER_MARKET, read_risk
from leanseason.models import calibration, early_warning, forecast, price_index, seasons
from leanseason.operators.execution import checkpointed
from leanseason.schemas import CRISIS_REPORTS
from leanseason.session import new_workspace_path
from leanseason.sources.tables import read_table

_FIRST_FORECAST_MONTH = date(2024, 5, 1)


def balanced_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly food price index per country that is robust to changes in market coverage."""
    return price_index.compute_balanced_index(read_prices(spark, data_dir))


def seasonal_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit trend and annual seasonality per price series to distinguish seasonal increases from shocks."""
    return seasons.fit_seasonal_models(read_prices(spark, data_dir))


def price_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices well above the level predicted by their series' trend and seasonality."""
    return seasons.detect_shocks(read_prices(spark, data_dir))


def market_season_groups(
    spark: SparkSession, data_dir: str, groups: int = seasons.DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Cluster markets by seasonal price profile to find zones that share a lean season."""
    return seasons.cluster_seasonal_profiles(
        seasons.compute_seasonal_profiles(read_prices(spark, data_dir)), groups
    )


def forecast_prices(
    spark: SparkSession,
    data_dir: str,
    first_month: date = _FIRST_FORECAST_MONTH,
    horizon: int = forecast.HORIZON_MONTHS,
) -> DataFrame:
    """Forecast each market's USD prices for ``horizon`` months, using only data before ``first_month``."""
    return forecast.forecasts(
        read_prices(spark, data_dir, end=first_month), first_month, horizon
    )


def forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    first_month: date = _FIRST_FORECAST_MONTH,
    horizon: int = forecast.HORIZON_MONTHS,
) -> DataFrame:
    """Compare forecast error per country and month against a naive last-price baseline."""
    return forecast.backtest(read_prices(spark, data_dir), first_month, horizon)


def calibrate_risk_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price trend and inflation weights that best explain the recorded crises."""
    reports = read_table(spark, data_dir, CRISIS_REPORTS)
    return calibration.fit_risk_weights(read_risk(spark, data_dir, PER_MARKET), reports)


def crisis_early_warning(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    output: str | None = None,
) -> DataFrame:
    """Train on earlier field reports, save the model, and score the reports from ``first_month`` onwards."""
    reports = read_table(spark, data_dir, CRISIS_REPORTS)
    prices = read_prices(spark, data_dir)
    indicators = read_indicators(spark, data_dir)
    enriched_reports = checkpointed(
        early_warning.with_signals(reports, prices, indicators)
    )
    model_dir = output or new_workspace_path(spark, "early-warning")
    early_warning.train(enriched_reports, first_month, model_dir)
    return early_warning.predict(
        enriched_reports.filter(col("period") >= first_month), model_dir
    )
