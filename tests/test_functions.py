from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from leanseason.functions import bands, dates, numbers
from tests.build import at, create_df
from tests.compare import collect_rows


def evaluate(spark, data_type, values, column_fn):
    df = create_df(spark, f"x {data_type}", [{"x": value} for value in values])
    return [result for (result,) in collect_rows(df.select(column_fn(col("x"))))]


def test_risk_level_lower_bounds_are_inclusive(spark):
    scores = [None, 0, 24.995, 25, 49.99, 50, 74.99, 75, 100]
    levels = [
        None,
        "low",
        "low",
        "medium",
        "medium",
        "high",
        "high",
        "critical",
        "critical",
    ]
    assert evaluate(spark, "double", scores, bands.risk_level) == levels


def test_price_movement_thresholds_are_exclusive(spark):
    def classify_movement(price):
        return bands.price_movement(
            numbers.relative_change(price, lit(1.0)) * 100, "strong", "moderate"
        )

    prices = [1.1001, 1.1, 1.05, 0.95, 0.9499, None]
    assert evaluate(spark, "double", prices, classify_movement) == [
        "strong",
        "moderate",
        "stable",
        "stable",
        "fall",
        None,
    ]


def test_half_even_percent_change_matches_exact_arithmetic(spark):
    literals = "0 2 -2 2.000001 2.000003 1.999999 2.000001000000000000000001 3 20002 20001.999998 1e-24 9e10"
    pairs = list(product(map(Decimal, literals.split()), repeat=2))
    df = create_df(
        spark,
        "a decimal(35,24), b decimal(35,24)",
        [{"a": a, "b": b} for a, b in pairs],
    )
    actual = collect_rows(
        df.select(numbers.percent_change_half_even(col("a"), col("b"), 10, 4))
    )
    for (a, b), (change,) in zip(pairs, actual, strict=True):
        exact = round((Fraction(a) / Fraction(b) - 1) * 100, 4) if b else None
        assert change == (
            exact if exact is not None and abs(exact) < 10**6 else None
        ), (a, b)


def test_half_up_percent_change_rounds_ties_away_from_zero_and_does_not_overflow(spark):
    def change_from(previous):
        return lambda value: numbers.percent_change_half_up(
            value, lit(previous).cast("decimal(15,4)"), 2
        )

    ties = evaluate(
        spark, "decimal(15,4)", [Decimal("2.0001"), Decimal("1.9999")], change_from("2")
    )
    assert ties == [Decimal("0.01"), Decimal("-0.01")]
    max_change = evaluate(
        spark, "decimal(15,4)", [Decimal("99999999999.9999")], change_from("0.0001")
    )
    assert max_change == [Decimal("99999999999999800")]


def test_float_mean_is_exactly_zero_when_values_cancel(spark):
    assert evaluate(spark, "double", [0.1, 0.2, -0.3], numbers.float_mean) == [0.0]


def test_parse_iso_date_returns_null_for_invalid_or_malformed_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-1-05",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(
        spark, "string", ["2024-02-29", *invalid_dates], dates.parse_iso_date
    )
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [at("2024-01-01"), at("1969-12-31T23:59:59.5")]
    utc_dates = evaluate(spark, "timestamp", timestamps, lambda _: dates.utc_date("x"))
    assert utc_dates == [date(2024, 1, 1), date(1969, 12, 31)]


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        ("2024-12-01T05:59:59", "2024-12-01"),
        ("2024-12-01T06:00", "2025-01-01"),
        ("2024-01-31T23:00", "2024-02-01"),
    ],
)
def test_next_run_is_strictly_after_now(spark, now, expected):
    query = f"SELECT {dates.next_run_sql(dates.timestamp_literal_sql(at(now)))}"
    assert collect_rows(spark.sql(query)) == [
        (datetime.fromisoformat(f"{expected}T06:00"),)
    ]


def test_calendar_arithmetic():
    assert dates.shift_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert dates.rolling_window(date(2024, 6, 18)) == (
        date(2023, 1, 1),
        date(2024, 6, 1),
    )
