"""Named data quality queries."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leanseason.defaults import NOW, TODAY
from leanseason.marts.core import read_indicators, read_prices
from leanseason.marts.prices import price_mart
from leanseason.marts.risk import PER_COUNTRY, monthly_prices, with_baseline
from leanseason.operators.constraints import count_violations
from leanseason.quality import checks, load_audits, monitoring, price_audits
from leanseason.schemas import (
    COUNTRIES,
    MACRO_PAGES,
    PRICE_PAGES,
    RAW_INDICATORS,
    RAW_PRICES,
    SERVED_PRICES,
)
from leanseason.sources.macro_pages import parse_macro_records, validate_macro_records
from leanseason.sources.price_pages import parse_price_records, validate_price_records
from leanseason.sources.tables import read_landed, read_table


def source_freshness(
    spark: SparkSession, data_dir: str, now: datetime | None = NOW
) -> DataFrame:
    """Return each raw table's last load time, age, row count, alert status and next scheduled run."""
    return _evaluate_view(spark, data_dir, monitoring.freshness_view(now))


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null rate per source and period, to detect declining source quality."""
    return _evaluate_view(spark, data_dir, monitoring.null_rates_view())


def null_rates_latest(
    spark: SparkSession, data_dir: str, count: int = monitoring.LATEST_NULL_RATES_LIMIT
) -> DataFrame:
    """Return the latest null rates across both sources, with their alert colour."""
    return monitoring.newest_null_rates(null_rates(spark, data_dir), count)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per source, period and country, with each period's total."""
    return _evaluate_view(spark, data_dir, monitoring.row_counts_view())


def recent_score_coverage(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return countries scored in fewer than three of the last six months, including those never scored."""
    scored = with_baseline(
        monthly_prices(read_prices(spark, data_dir), PER_COUNTRY), PER_COUNTRY
    )
    return checks.find_low_coverage(
        scored, read_table(spark, data_dir, COUNTRIES), today
    )


def missing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and years in which a source has no rows for a tracked country."""
    countries = read_table(spark, data_dir, COUNTRIES)
    core_dfs = {
        "prices": read_prices(spark, data_dir),
        "indicators": read_indicators(spark, data_dir),
    }
    missing_dfs = (
        checks.find_missing_periods(core_dfs[s.name], countries, s.grain).select(
            lit(s.name).alias("source"), "*"
        )
        for s in monitoring.SOURCES
    )
    return reduce(DataFrame.union, missing_dfs)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored tables that violate each null, length, layout and key constraint."""
    tables = (RAW_PRICES, RAW_INDICATORS, SERVED_PRICES)
    return reduce(
        DataFrame.union,
        (count_violations(read_table(spark, data_dir, t), t) for t in tables),
    )


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap in price collection per market and commodity, with its length."""
    return price_audits.find_collection_gaps(read_prices(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price ingestion lag per country and month, to show when a month's score is stable."""
    return price_audits.compute_ingestion_lag(read_prices(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market price outliers that could distort means and risk scores."""
    return price_audits.find_price_outliers(read_table(spark, data_dir, RAW_PRICES))


def landing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected records per source, fetch date and reason, to detect format changes."""
    outcomes = []
    for source, table, validate in (
        ("prices", PRICE_PAGES, validate_price_records),
        ("indicators", MACRO_PAGES, validate_macro_records),
    ):
        validated = validate(read_landed(spark, data_dir, table))
        daily_counts = load_audits.count_daily_outcomes(
            validated, read_table(spark, data_dir, table)
        )
        outcomes.append(daily_counts.select(lit(source).alias("source"), "*"))
    return reduce(DataFrame.union, outcomes)


def price_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly keys that landed with conflicting prices. The load keeps only the first price."""
    return load_audits.find_conflicting_prices(
        parse_price_records(read_landed(spark, data_dir, PRICE_PAGES))
    )


def ignored_macro_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source revisions that the insert-only load never applies to the stored indicators."""
    records = parse_macro_records(read_landed(spark, data_dir, MACRO_PAGES))
    return load_audits.find_ignored_revisions(
        records, read_table(spark, data_dir, RAW_INDICATORS)
    )


def sync_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return serving keys with multiple units or currencies, for review before a sync."""
    return load_audits.find_key_collisions(price_mart(read_prices(spark, data_dir)))


def _evaluate_view(spark: SparkSession, data_dir: str, view_sql: str) -> DataFrame:
    return monitoring.evaluate(
        view_sql, read_prices(spark, data_dir), read_indicators(spark, data_dir)
    )
