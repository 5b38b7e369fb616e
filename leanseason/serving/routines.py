"""Catalog SQL functions that expose the service's read queries and band classifications to SQL users.

    USE food_serving;  -- Spark resolves table functions only in the current database.
    SELECT * FROM food_prices('XAB', DATE '2024-01-01', NULL) ORDER BY period DESC;
    SELECT r.* FROM VALUES ('XAB'), ('XBE') AS c(code), LATERAL risk_scores(c.code) r;
    SELECT price_status(7.5);

Spark inlines these functions, so their filters are pushed down to the mart scans and no Python code runs. Bounds are
inclusive; a null or omitted bound leaves that end of the range unbounded. An unknown country returns no rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from leanseason.functions import bands
from leanseason.marts.indicators import MACRO_INDICATORS_ANNUAL
from leanseason.marts.prices import PRICES_MONTHLY, PUBLIC_COLUMNS
from leanseason.marts.risk import RISK_SCORE_MONTHLY
from leanseason.operators.execution import run_concurrently
from leanseason.quality.monitoring import age_band_sql
from leanseason.schemas import SERVED_INDICATORS, SERVED_RISK, Table
from leanseason.storage.catalog import Namespace

# Band function name -> (parameter name, SQL body).
_BANDS = {
    "risk_level": ("score", bands.band_sql("score", *bands.RISK_LEVELS)),
    "price_status": ("change_pct", bands.price_status_sql("change_pct")),
    "null_rate_band": (
        "null_rate_pct",
        bands.band_sql("null_rate_pct", *bands.NULL_RATE_COLOURS),
    ),
    "age_band": ("age_hours", age_band_sql("age_hours")),
}

# Bound type -> (SQL type, date conversion template). Years are clamped first so that make_date accepts them.
_BOUND_TYPES = {
    "date": ("DATE", "{}"),
    "year": ("INT", "make_date(least(greatest({}, 0), 10000), 1, 1)"),
}


def publish_routines(serving: Namespace, marts: Namespace) -> None:
    """Register four scalar band functions, and three table functions that query the tables in ``marts``."""
    for name, (parameter, body) in _BANDS.items():
        serving.publish_function(name, f"{parameter} DOUBLE", "STRING", body)

    def publish_table_function(
        name: str, mart: Table, columns: Sequence[str], bound_type: str
    ) -> None:
        (sql_type, date_template), start, end = (
            _BOUND_TYPES[bound_type],
            f"start_{bound_type}",
            f"end_{bound_type}",
        )
        body = f"""
            SELECT {", ".join(columns)} FROM {marts.qualified(mart.name)}
            WHERE country_code = country
                AND ({start} IS NULL OR period >= {date_template.format(start)})
                AND ({end} IS NULL OR period <= {date_template.format(end)})
        """
        parameters = f"country STRING, {start} {sql_type} DEFAULT NULL, {end} {sql_type} DEFAULT NULL"
        serving.publish_function(name, parameters, "TABLE", body)

    level_sql = f"{serving.qualified('risk_level')}(risk_score) AS risk_level"
    run_concurrently(
        serving.spark,
        partial(
            publish_table_function,
            "food_prices",
            PRICES_MONTHLY,
            PUBLIC_COLUMNS,
            "date",
        ),
        partial(
            publish_table_function,
            "macro_indicators",
            MACRO_INDICATORS_ANNUAL,
            SERVED_INDICATORS.columns,
            "year",
        ),
        partial(
            publish_table_function,
            "risk_scores",
            RISK_SCORE_MONTHLY,
            [*SERVED_RISK.columns, level_sql],
            "date",
        ),
    )


def read_all_countries(
    countries: DataFrame,
    price_start_date: date | None,
    start_year: int | None,
    end_date: date | None,
) -> DataFrame:
    """Union the results of the current database's three table functions for all countries, scanning each mart once."""
    statement = """
        SELECT 'prices' AS read_name, r.country_code, r.period, r.commodity AS label, r.unit, r.currency,
            r.avg_price_local AS value, r.avg_price_usd AS detail
        FROM {countries} c, LATERAL food_prices(c.country_code, :prices_from, :until) r
        UNION ALL
        SELECT 'indicators', r.country_code, r.period, r.indicator_code, '', '', r.indicator_value, r.yoy_change_pct
        FROM {countries} c, LATERAL macro_indicators(c.country_code, :first_year, NULL) r
        UNION ALL
        SELECT 'risk', r.country_code, r.period, r.risk_level, '', '', r.risk_score, r.price_trend_score
        FROM {countries} c, LATERAL risk_scores(c.country_code, NULL, :until) r
    """
    query_params = {
        "prices_from": price_start_date,
        "first_year": start_year,
        "until": end_date,
    }
    return countries.sparkSession.sql(statement, query_params, countries=countries)
