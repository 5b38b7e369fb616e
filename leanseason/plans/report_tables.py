"""Dashboard report tables, stored with each row's display position."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number

from leanseason.functions.dates import time_in_range, utc_date
from leanseason.marts.core import core_indicators, core_prices
from leanseason.marts.indicators import INFLATION
from leanseason.marts.prices import price_mart
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES, Field, Table
from leanseason.storage.store import Commit, Store

REPORT_LINES = Table(
    "report_lines",
    (
        Field("report", "string"),
        Field("country_code", "string"),
        Field("position", "int"),
        Field("period", "date", nullable=True),
        Field("label", "string"),
        Field("unit", "string", nullable=True),
        Field("currency", "string", nullable=True),
        Field("value", "double", nullable=True),
    ),
    key=("report", "country_code", "position"),
)


def store_reports(
    store: Store,
    raw_prices: DataFrame,
    raw_indicators: DataFrame,
    start: date | None,
    end: date | None,
    base_commit: Commit | None = None,
) -> int:
    """Overwrite the ``inflation``, ``prices`` (from ``start`` to ``end``) and ``sources`` reports in one commit.

    Fails if another writer commits reports concurrently or has done so after ``base_commit``, the last commit before
    the raw rows were read.
    """
    rates = core_indicators(raw_indicators).filter(col("indicator_code") == INFLATION)
    inflation = rates.selectExpr(
        "country_code", "period", "indicator_code AS label", "indicator_value AS value"
    )
    prices = price_mart(
        core_prices(raw_prices.filter(time_in_range(start, end)))
    ).selectExpr(
        "country_code",
        "period",
        "commodity AS label",
        "unit",
        "currency",
        "avg_price_local AS value",
    )
    sources = _summarise_source(RAW_PRICES, raw_prices).union(
        _summarise_source(RAW_INDICATORS, raw_indicators)
    )
    lines = _number_lines("prices", prices, "period", "label", "unit", "currency")
    for df in (
        _number_lines("inflation", inflation, desc("period")),
        _number_lines("sources", sources, "label"),
    ):
        lines = lines.unionByName(df, allowMissingColumns=True)
    with store.transaction(base_commit) as transaction:
        return transaction.replace(REPORT_LINES, lines)


def read_report(
    store: Store, report: str | None = None, country: str | None = None
) -> DataFrame:
    """Read the report rows in display order, optionally filtered by report and country."""
    lines = store.read(REPORT_LINES)
    for column, filter_value in (("report", report), ("country_code", country)):
        if filter_value is not None:
            lines = lines.filter(col(column) == filter_value)
    return lines.orderBy(*REPORT_LINES.key)


def _summarise_source(table: Table, df: DataFrame) -> DataFrame:
    totals = df.agg(
        F.max(utc_date("ingested_at")).alias("period"), count("*").alias("value")
    )
    return totals.withColumns({"country_code": lit("all"), "label": lit(table.name)})


def _number_lines(report: str, lines: DataFrame, *order: Column | str) -> DataFrame:
    """Number the report rows per country. Window partitions grow with periods and commodities, not with markets."""
    position = row_number().over(Window.partitionBy("country_code").orderBy(*order))
    return lines.withColumns(
        {
            "report": lit(report),
            "position": position,
            "value": col("value").cast("double"),
        }
    )
