"""Read access to the three marts, either stored in a warehouse or computed on demand from a data directory.

Both read from a single committed snapshot, which is pinned when the source is opened.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from leanseason.functions.dates import time_in_range, within
from leanseason.marts.core import core_indicators, core_prices
from leanseason.marts.indicators import (
    MACRO_INDICATORS_ANNUAL,
    indicator_mart,
    inflation_rates,
)
from leanseason.marts.prices import PRICES_MONTHLY, price_mart, recent_price_mart
from leanseason.marts.risk import RISK_SCORE_MONTHLY, risk_mart
from leanseason.operators.series import filter_latest_months
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES
from leanseason.serving.reads import InvalidReadError
from leanseason.serving.situation import get_latest_scores
from leanseason.sources.tables import read_tables
from leanseason.storage.store import Store


class StoredMarts:
    """Materialized marts from the latest warehouse build. No raw table is read."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self._built = Store(spark, f"{warehouse}/marts").snapshot()
        if not self._built.folders(RISK_SCORE_MONTHLY):
            raise InvalidReadError(f"No warehouse has been built in {warehouse}")

    def prices(self, start: date | None = None, end: date | None = None) -> DataFrame:
        return self._built.read(PRICES_MONTHLY).filter(within("period", start, end))

    def recent_prices(
        self, earlier_months: int, start: date | None = None
    ) -> DataFrame:
        return filter_latest_months(
            self.prices(start), ["country_code"], earlier_months
        )

    def indicators(self) -> DataFrame:
        return self._built.read(MACRO_INDICATORS_ANNUAL)

    def risk(self) -> DataFrame:
        return self._built.read(RISK_SCORE_MONTHLY)


class ComputedMarts:
    """Marts computed from the current raw tables. Filters are pushed down to the scans."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._prices, self._indicators = read_tables(
            spark, data_dir, RAW_PRICES, RAW_INDICATORS
        )

    def prices(self, start: date | None = None, end: date | None = None) -> DataFrame:
        return price_mart(core_prices(self._prices.filter(time_in_range(start, end))))

    def recent_prices(
        self, earlier_months: int, start: date | None = None
    ) -> DataFrame:
        return recent_price_mart(
            self._prices.filter(time_in_range(start, None)), earlier_months
        )

    def indicators(self) -> DataFrame:
        return indicator_mart(core_indicators(self._indicators))

    def risk(self) -> DataFrame:
        return risk_mart(core_prices(self._prices), core_indicators(self._indicators))


def open_marts(
    spark: SparkSession, data_dir: str, warehouse: str | None
) -> StoredMarts | ComputedMarts:
    return (
        StoredMarts(spark, warehouse) if warehouse else ComputedMarts(spark, data_dir)
    )


def compute_coverage(
    marts: StoredMarts, prices: DataFrame, indicators: DataFrame, countries: DataFrame
) -> DataFrame:
    """Summarize each tracked country's coverage in the stored marts and the current core views."""

    def summarize_by_country(df: DataFrame, prefix: str) -> DataFrame:
        aggregates = count("*").alias(f"{prefix}_rows"), F.max("period").alias(
            f"{prefix}_period"
        )
        return df.groupBy("country_code").agg(*aggregates)

    datasets = {
        "price": marts.prices(),
        "indicator": marts.indicators(),
        "risk": marts.risk(),
    }
    datasets |= {"core_price": prices, "core_indicator": indicators}
    latest_rate = max_by("inflation_rate", "year").alias("inflation_rate")
    summary = countries.select("country_code")
    for metrics in (
        *(summarize_by_country(df, name) for name, df in datasets.items()),
        get_latest_scores(marts.risk()).select(
            "country_code", "risk_score", "risk_level"
        ),
        inflation_rates(marts.indicators()).groupBy("country_code").agg(latest_rate),
    ):
        summary = summary.join(metrics, "country_code", "left")
    return summary.fillna(0, [f"{name}_rows" for name in datasets]).select(
        *("country_code", "price_rows", "indicator_rows", "risk_rows", "price_period"),
        *("risk_period", "risk_score", "risk_level", "inflation_rate"),
        *("core_price_rows", "core_indicator_rows", "core_price_period"),
    )
