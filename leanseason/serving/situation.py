"""Per-country risk summaries: latest score, score change, main driver and recommended action."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    create_map,
    lit,
    max_by,
    struct,
    try_element_at,
    when,
)

from leanseason.functions.bands import HIGH_RISK, direction, risk_level
from leanseason.functions.dates import within
from leanseason.functions.numbers import clamp, settled
from leanseason.marts.risk import PER_COUNTRY
from leanseason.operators.series import previous, recency
from leanseason.schemas import SCORE

ADVICE = {
    "low": "Nothing stands out. Look again after the next monthly load.",
    "medium": "Find out which commodities and markets lift the score, and whether the season explains it.",
    "high": "Have field teams confirm the dearest markets, and estimate who can no longer afford staples.",
    "critical": "Brief decision makers today with the worst-hit zones, and rescore as each late price arrives.",
}

# A component is the driver if it exceeds the other by more than this many points.
# If neither does, a score below LOW_SCORE_THRESHOLD has no driver.
DOMINANCE_MARGIN = 5
LOW_SCORE_THRESHOLD = 10

# Map marker sizes, in pixels.
POINTS_PER_PIXEL = 1.5
MIN_COUNTRY_RADIUS = 28.0
MAX_COUNTRY_RADIUS = 55.0
UNSCORED_RADIUS = 30.0
MARKET_RADIUS = 5.0


def get_score_history(mart: DataFrame, months: int) -> DataFrame:
    """Return each country's latest ``months`` scores, ranked by ``recency``, with the change from the prior score."""
    score = col("risk_score")
    return mart.select(
        "country_code",
        "period",
        recency(PER_COUNTRY).alias("recency"),
        "price_trend_score",
        "inflation_score",
        score,
        (score - previous("risk_score", PER_COUNTRY)).cast(SCORE).alias("delta"),
    ).filter(col("recency") <= months)


def get_latest_scores(mart: DataFrame) -> DataFrame:
    """Return each country's latest score, regardless of age, with ``delta`` and ``risk_level``."""
    return (
        get_score_history(mart, 1)
        .drop("recency")
        .withColumn("risk_level", risk_level(col("risk_score")))
    )


def build_country_cards(mart: DataFrame, countries: DataFrame) -> DataFrame:
    """Build one summary card per tracked country; for unscored countries, all columns but ``country_code`` are null."""
    advice_map = create_map(*(lit(text) for entry in ADVICE.items() for text in entry))
    return countries.join(get_latest_scores(mart), "country_code", "left").select(
        "country_code",
        "period",
        "price_trend_score",
        "inflation_score",
        "risk_score",
        "risk_level",
        "delta",
        direction(col("delta")).alias("direction"),
        _dominant_component().alias("driver"),
        try_element_at(advice_map, col("risk_level")).alias("advice"),
    )


def _dominant_component() -> Column:
    component_diff = settled(col("price_trend_score") - col("inflation_score"))
    return (
        when(component_diff > DOMINANCE_MARGIN, "prices")
        .when(component_diff < -DOMINANCE_MARGIN, "inflation")
        .when(col("risk_score") < LOW_SCORE_THRESHOLD, "none")
        .when(col("risk_score").isNotNull(), "balanced")
    )


def get_risk_alerts(mart: DataFrame, countries: DataFrame) -> DataFrame:
    """Return tracked countries whose latest risk level is high or critical, with the highest level among them."""
    tracked_scores = get_latest_scores(mart).join(
        countries.select("country_code"), "country_code"
    )
    alerts = tracked_scores.filter(col("risk_score") >= HIGH_RISK)
    max_severity = alerts.agg(risk_level(F.max("risk_score"))).scalar()
    return alerts.select(
        "country_code",
        "period",
        "risk_score",
        "risk_level",
        coalesce("delta", lit(0).cast(SCORE)).alias("delta"),
        max_severity.alias("overall_severity"),
    )


def compare_latest_scores(
    mart: DataFrame, countries: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return each tracked country's latest score in the date range, with components rounded for display."""
    latest_scores = get_latest_scores(mart.filter(within("period", start, end)))
    components = (
        bround(settled(col(name)), 2).cast(SCORE).alias(name)
        for name in ("price_trend_score", "inflation_score")
    )
    return countries.join(latest_scores, "country_code").select(
        "country_code",
        "country_name",
        "period",
        *components,
        "risk_score",
        "risk_level",
    )


def pivot_latest_scores(mart: DataFrame, country_codes: Sequence[str]) -> DataFrame:
    """Pivot the given countries' scores into exactly one row for the latest scored month across all countries."""
    country = col("country_code")
    score = col("risk_score")
    pivoted = mart.groupBy("period").agg(
        *(
            F.max(when(country == code, score)).alias(f"{code.lower()}_score")
            for code in country_codes
        )
    )
    return pivoted.agg(
        max_by(struct(*pivoted.columns), "period").alias("latest")
    ).select("latest.*")


def build_map_markers(
    mart: DataFrame, countries: DataFrame, markets: DataFrame
) -> DataFrame:
    """Build markers for tracked countries' centres, sized by latest score, and their markets that have coordinates."""
    score = col("risk_score").cast("double")
    radius = clamp(score / POINTS_PER_PIXEL, MIN_COUNTRY_RADIUS, MAX_COUNTRY_RADIUS)
    country_markers = countries.join(
        get_latest_scores(mart), "country_code", "left"
    ).select(
        lit("country").alias("kind"),
        "country_code",
        col("country_name").alias("name"),
        "latitude",
        "longitude",
        "period",
        "risk_score",
        "risk_level",
        when(score.isNull(), UNSCORED_RADIUS).otherwise(radius).alias("radius"),
    )
    geocoded_markets = markets.filter(
        col("latitude").isNotNull() & col("longitude").isNotNull()
    )
    market_markers = geocoded_markets.join(
        countries, "country_code", "left_semi"
    ).select(
        lit("market").alias("kind"),
        "country_code",
        col("market_name").alias("name"),
        "latitude",
        "longitude",
        lit(MARKET_RADIUS).alias("radius"),
    )
    return country_markers.unionByName(market_markers, allowMissingColumns=True)
