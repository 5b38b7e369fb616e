"""Plain-text rendering of the situation report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    posexplode,
    printf,
    stack,
    substring,
    upper,
    when,
)

from leanseason.functions.dates import (
    MONTHLY_RUN_HOUR,
    as_utc,
    timestamp_literal_sql,
    next_run_sql,
    utc_date_sql,
)

# Sort keys that put the report's rows in display order.
ORDER = ("section", "country_code", "line_no")

_RISK_DRIVER_LABELS = {
    "prices": "food prices",
    "inflation": "general inflation",
    "balanced": "food prices and inflation alike",
    "none": "nothing of concern",
}
_PRICE_CHANGE_TEMPLATES = {
    "rise": "%s is up %.0f%% on the preceding months",
    "slight_rise": "%s is slightly up, by %.0f%%, on the preceding months",
    "fall": "%s is down %.0f%% on the preceding months",
    "stable": "stable this month",
    "no_data": "no recent market data",
    "no_baseline": "too little history for a trend",
    "not_computable": "no commodity can be compared with earlier months",
}


def report_lines(
    cards: DataFrame, movers: DataFrame, countries: DataFrame, now: datetime
) -> DataFrame:
    """Build the report, one row per line: the title (section 1), each tracked country (2) and the next run time (3)."""
    country_cards = countries.select("country_code", "country_name").join(
        cards, "country_code"
    )
    body = country_cards.join(movers, "country_code").select(
        lit(2).alias("section"),
        "country_code",
        array_compact(array(*_country_lines())).alias("lines"),
    )
    header = array(
        lit(f"FOOD SECURITY SITUATION REPORT, {as_utc(now):%Y-%m-%d}"), lit("")
    )
    next_run_date = expr(utc_date_sql(next_run_sql(timestamp_literal_sql(now)))).cast(
        "string"
    )
    footer = array(
        format_string(f"Next data: %s at {MONTHLY_RUN_HOUR:02d}:00 UTC", next_run_date)
    )
    null_country = lit(None).cast("string")
    header_and_footer = cards.sparkSession.range(1, numPartitions=1).select(
        stack(lit(2), lit(1), null_country, header, lit(3), null_country, footer).alias(
            *body.columns
        )
    )
    return header_and_footer.union(body).select(
        "section", "country_code", posexplode("lines").alias("line_no", "text")
    )


def _country_lines() -> list[Column]:
    """Return one column expression per line of a country's summary; lines that do not apply are null."""
    has_score = col("risk_score").isNotNull()
    score = col("risk_score").cast("double")
    delta = col("delta").cast("double")
    components = [
        col(name).cast("double") for name in ("price_trend_score", "inflation_score")
    ]
    price_summary = printf(
        _map_to_text(_PRICE_CHANGE_TEMPLATES, "headline"),
        "commodity",
        F.abs("change_pct"),
    )
    return [
        format_string("%s (%s)", "country_name", "country_code"),
        _format_labeled_line(
            "Risk level", coalesce(upper("risk_level"), lit("not scored"))
        ),
        _format_labeled_line("Month", substring(col("period").cast("string"), 1, 7)),
        _format_labeled_line(
            "Score", when(has_score, format_string("%.2f of 100", score))
        ),
        _format_labeled_line(
            "Change", when(delta.isNotNull(), format_string("%+.2f points", delta))
        ),
        _format_labeled_line(
            "Components",
            when(
                has_score,
                format_string("price trend %.1f, inflation %.1f", *components),
            ),
        ),
        _format_labeled_line("Main cause", _map_to_text(_RISK_DRIVER_LABELS, "driver")),
        _format_labeled_line("Advice", col("advice")),
        _format_labeled_line("Prices", price_summary),
        lit(""),
    ]


def _format_labeled_line(label: str, text: Column) -> Column:
    return concat(lit(f"  {label + ':':<12}"), text)


def _map_to_text(mapping: dict[str, str], column: str) -> Column:
    return coalesce(
        *(when(col(column) == value, text) for value, text in mapping.items())
    )
