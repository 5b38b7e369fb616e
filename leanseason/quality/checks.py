"""Data quality tests. Each returns its failing rows, so an empty result means the test passed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
)

from leanseason.functions.dates import shift_months

# Each country should have a score in at least MIN_SCORED_MONTHS of the last RECENT_MONTHS months.
MIN_SCORED_MONTHS, RECENT_MONTHS = 3, 6


def find_nulls(df: DataFrame, column: str) -> DataFrame:
    return df.filter(col(column).isNull())


def find_out_of_bounds(
    df: DataFrame, column: str, lower_bound: float, upper_bound: float
) -> DataFrame:
    """Return rows whose value is outside the inclusive bounds. Nulls are ignored."""
    return df.filter(~col(column).between(lower_bound, upper_bound))


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: DataFrame
) -> DataFrame:
    """Return the distinct non-null values of ``column`` that are missing from the same column in ``accepted``."""
    values = df.filter(col(column).isNotNull()).select(column).distinct()
    return values.join(accepted, column, "left_anti")


def find_sparse_scores(risk_mart: DataFrame, today: date) -> DataFrame:
    """Return countries with too few recent scores. Countries with no recent scores are not detected."""
    return _count_recent_scores(risk_mart, today).filter(
        col("months_with_score") < MIN_SCORED_MONTHS
    )


def find_low_coverage(
    risk_mart: DataFrame, countries: DataFrame, today: date
) -> DataFrame:
    """Return the countries from :func:`find_sparse_scores` plus tracked countries with no recent scores."""
    tracked = countries.select("country_code", lit(True).alias("listed"))
    joined = _count_recent_scores(risk_mart, today).join(
        tracked, "country_code", "full"
    )
    coverage = joined.fillna({"months_with_score": 0, "listed": False})
    return coverage.filter(col("months_with_score") < MIN_SCORED_MONTHS)


def _count_recent_scores(risk_mart: DataFrame, today: date) -> DataFrame:
    recent_scores = risk_mart.filter(
        col("period") >= shift_months(today, -RECENT_MONTHS)
    )
    return recent_scores.groupBy("country_code").agg(
        count("*").alias("months_with_score")
    )


def find_missing_periods(df: DataFrame, countries: DataFrame, grain: str) -> DataFrame:
    """Return the months or years within the source's date range for which a tracked country has no rows."""
    observed = df.select("period", "country_code").distinct()
    calendar = observed.agg(
        sequence(F.min("period"), F.max("period"), expr(f"INTERVAL 1 {grain}"))
    )
    country_periods = observed.groupBy("country_code").agg(
        collect_list("period").alias("periods")
    )
    missing = array_except(calendar.scalar(), coalesce("periods", array()))
    gaps = countries.join(country_periods, "country_code", "left").select(
        "country_code", missing.alias("absent")
    )
    return gaps.select(explode("absent").alias("period"), "country_code")


def run_mart_tests(
    price_mart: DataFrame,
    indicator_mart: DataFrame,
    risk_mart: DataFrame,
    countries: DataFrame,
    today: date,
) -> DataFrame:
    """Run the data quality tests that apply to every mart build."""
    return summarise(
        {
            "market_count_not_null": find_nulls(price_mart, "market_count"),
            "macro_country_not_null": find_nulls(indicator_mart, "country_code"),
            "macro_country_accepted": find_unaccepted_values(
                indicator_mart, "country_code", countries
            ),
            "risk_score_not_null": find_nulls(risk_mart, "risk_score"),
            "risk_score_in_bounds": find_out_of_bounds(risk_mart, "risk_score", 0, 100),
            "risk_recent_coverage": find_sparse_scores(risk_mart, today),
        }
    )


def summarise(failing_rows: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per test, in ``test_name`` order, with its number of ``failures`` and whether it ``passed``."""
    failure_counts = (
        df.agg(lit(name).alias("test_name"), count("*").alias("failures"))
        for name, df in sorted(failing_rows.items())
    )
    return reduce(DataFrame.union, failure_counts).withColumn(
        "passed", col("failures") == 0
    )
