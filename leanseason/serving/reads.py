"""Read queries exposed by the service. Each accepts either a warehouse mart or its serving table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import MAXYEAR, MINYEAR, date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    sort_array,
    struct,
)

from leanseason.functions.bands import risk_level
from leanseason.functions.dates import within
from leanseason.marts.prices import PUBLIC_COLUMNS
from leanseason.schemas import SERVED_INDICATORS, SERVED_RISK

# Allowed year range for indicator queries.
MIN_START_YEAR, MAX_END_YEAR = 2000, 2100


class InvalidReadError(ValueError):
    """Raised for an invalid query parameter, before any fact table is scanned."""


def require_tracked(countries: DataFrame, country: str) -> None:
    """Raise :class:`InvalidReadError` unless ``country`` exactly matches a code in ``countries``."""
    if countries.filter(col("country_code") == country).isEmpty():
        raise InvalidReadError(f"{country!r} is not a tracked country")


def food_prices(
    mart: DataFrame,
    countries: DataFrame,
    country: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a country's monthly prices in an optional, inclusive date range, newest first."""
    require_tracked(countries, country)
    filtered = mart.filter(
        (col("country_code") == country) & within("period", start, end)
    )
    return filtered.select(*PUBLIC_COLUMNS).orderBy(desc("period"), "commodity")


def macro_indicators(
    mart: DataFrame,
    countries: DataFrame,
    country: str,
    start_year: int | None = None,
    end_year: int | None = None,
) -> DataFrame:
    """Return a country's annual indicators in an optional, inclusive year range, newest first."""
    if start_year is not None and start_year < MIN_START_YEAR:
        raise InvalidReadError(f"start_year must be at least {MIN_START_YEAR}")
    if end_year is not None and end_year > MAX_END_YEAR:
        raise InvalidReadError(f"end_year must be at most {MAX_END_YEAR}")
    require_tracked(countries, country)
    # Filter on period directly for predicate pushdown; a filter on year(period) is not pushed down to the scan.
    pruned = mart.filter(
        within("period", _clamped_year_start(start_year), _clamped_year_start(end_year))
    )
    filtered = pruned.filter(
        (col("country_code") == country)
        & within(F.year("period"), start_year, end_year)
    )
    return filtered.select(*SERVED_INDICATORS.columns).orderBy(
        desc("period"), "indicator_code"
    )


def _clamped_year_start(year: int | None) -> date | None:
    return None if year is None else date(min(max(year, MINYEAR), MAXYEAR), 1, 1)


def risk_scores(
    mart: DataFrame,
    countries: DataFrame,
    country: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a country's risk scores with components and risk level in an optional date range, newest first."""
    require_tracked(countries, country)
    return (
        scores_with_risk_level(mart, start, end)
        .filter(col("country_code") == country)
        .orderBy(desc("period"))
    )


def scores_with_risk_level(
    mart: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the risk mart's public columns plus ``risk_level`` for an optional date range."""
    level_col = risk_level(col("risk_score")).alias("risk_level")
    return mart.filter(within("period", start, end)).select(
        *SERVED_RISK.columns, level_col
    )


def scores_by_country(
    mart: DataFrame,
    countries: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return each tracked country with an array of its monthly scores, newest first (empty if it has none)."""
    scores = scores_with_risk_level(mart, start, end)
    record = struct(*(name for name in scores.columns if name != "country_code"))
    score_arrays = scores.groupBy("country_code").agg(
        sort_array(collect_list(record), asc=False).alias("scores")
    )
    joined = countries.select("country_code").join(score_arrays, "country_code", "left")
    return joined.withColumn("scores", coalesce("scores", array()))


def countries_with_data(
    countries: DataFrame, sources: Sequence[DataFrame]
) -> DataFrame:
    """Return the tracked countries that appear in at least one source."""
    codes = reduce(
        DataFrame.union, (source.select("country_code") for source in sources)
    ).distinct()
    matched = countries.join(codes, "country_code")
    return matched.select("country_code", "country_name", "currency").orderBy(
        "country_code"
    )
