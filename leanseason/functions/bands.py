"""Bucket numeric values into labels: risk levels, price movements and dashboard colours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from leanseason.functions.numbers import settled

# Minimum score for each risk level.
MEDIUM_RISK, HIGH_RISK, CRITICAL_RISK = 25, 50, 75

# (bounds, labels) pairs for risk scores and for null rates in percent.
RISK_LEVELS = (MEDIUM_RISK, HIGH_RISK, CRITICAL_RISK), (
    "low",
    "medium",
    "high",
    "critical",
)
NULL_RATE_COLOURS = (5, 15, 30), ("green", "yellow", "orange", "red")

# Price change thresholds, in percent, beyond which a commodity is no longer classified as stable.
STRONG_RISE_PCT = 10
MODERATE_RISE_PCT = 5
FALL_PCT = -5


def band(value: Column, bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the band containing a value. Lower bounds are inclusive; null input returns null."""
    case_expr = when(value >= bounds[-1], labels[-1])
    for bound, label in zip(bounds, labels[:-1], strict=True):
        case_expr = case_expr.when(value < bound, label)
    return case_expr


def band_sql(value: str, bounds: Sequence[float], labels: Sequence[str]) -> str:
    """Build the SQL equivalent of :func:`band`, for use in the catalog."""
    when_clauses = " ".join(
        f"WHEN {value} < {bound} THEN '{label}'" for bound, label in zip(bounds, labels)
    )
    return f"CASE {when_clauses} WHEN {value} >= {bounds[-1]} THEN '{labels[-1]}' END"


def risk_level(score: Column) -> Column:
    return band(score, *RISK_LEVELS)


def null_rate_band(null_pct: Column) -> Column:
    """Return the alert colour for a null rate given in percent."""
    return band(null_pct, *NULL_RATE_COLOURS)


def latency_band(latency_ms: Column) -> Column:
    """Return the alert colour for a latency."""
    return band(latency_ms, (200, 1000), ("green", "yellow", "red"))


def price_movement(
    change_pct: Column, strong_rise_label: str, moderate_rise_label: str
) -> Column:
    """Classify a price change as one of the two rise labels, ``fall`` or ``stable``; null if the change is null."""
    change = settled(change_pct)
    return (
        when(change > STRONG_RISE_PCT, strong_rise_label)
        .when(change > MODERATE_RISE_PCT, moderate_rise_label)
        .when(change < FALL_PCT, "fall")
        .when(change_pct.isNotNull(), "stable")
    )


def price_status_sql(change_pct: str) -> str:
    """Build SQL to classify a price change, or ``insufficient`` if null. Rounding removes floating-point noise."""
    change = f"round({change_pct}, 11)"
    return f"""CASE
        WHEN {change} > {STRONG_RISE_PCT} THEN 'strong_rise' WHEN {change} > {MODERATE_RISE_PCT} THEN 'moderate_rise'
        WHEN {change} < {FALL_PCT} THEN 'fall' WHEN {change} IS NOT NULL THEN 'stable' ELSE 'insufficient'
    END"""


def direction(delta: Column) -> Column:
    """Classify a delta as ``up``, ``down`` or ``flat``; null if the delta is null."""
    return when(delta > 0, "up").when(delta < 0, "down").when(delta == 0, "flat")
