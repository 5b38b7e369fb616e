from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from leanseason.defaults import NOW, TODAY
from leanseason.operators.constraints import count_violations
from leanseason.quality import checks, monitoring, price_audits
from leanseason.schemas import RAW_PRICES
from tests import build
from tests.build import at, create_df, month, price, monthly_prices
from tests.compare import collect_rows, collect_sorted_rows


@pytest.mark.parametrize(
    ("age", "expected"),
    [
        (timedelta(hours=35, minutes=56), ("35.9", "pass", "green")),
        (timedelta(hours=35, minutes=57), ("36.0", "pass", "orange")),
        (timedelta(days=35), ("840.0", "pass", "red")),
        (timedelta(days=35, microseconds=1), ("840.0", "warn", "red")),
        (timedelta(days=40, microseconds=1), ("960.0", "error", "red")),
    ],
)
def test_freshness_status_uses_exact_age_and_reports_error_for_empty_table(
    spark, age, expected
):
    prices = build.prices(spark, [price("2024-01", 1, ingested_at=NOW - age)])
    view = monitoring.evaluate(
        monitoring.freshness_view(NOW), prices, build.indicators(spark)
    )
    hours, *labels = expected
    assert collect_sorted_rows(view, "age_hours", "status", "age_band") == [
        (None, "error", "red"),
        (Decimal(hours), *labels),
    ]


def test_every_mart_test_reports_its_own_failures(spark):
    prices = create_df(spark, "market_count bigint", [{}, {"market_count": 1}])
    indicators = create_df(
        spark,
        "country_code string",
        [{"country_code": c} for c in (None, "XAB", "XZZ", "XZZ")],
    )
    scores = [
        {"period": month("2024-10"), "country_code": "XAB", "risk_score": s}
        for s in (None, 100.01)
    ]
    risk = create_df(
        spark, "period date, country_code string, risk_score double", scores
    )
    results = checks.run_mart_tests(
        prices, indicators, risk, build.countries(spark, "XAB", "XBE"), TODAY
    )
    assert collect_rows(results, "failures", "passed") == [(1, False)] * 6


def test_coverage_check_flags_country_without_scores(spark):
    rows = [
        {"period": month(period), "country_code": "XZZ"}
        for period in ("2024-06", "2024-07", "2024-08")
    ]
    mart = create_df(spark, "period date, country_code string", rows)
    low_coverage = checks.find_low_coverage(mart, build.countries(spark, "XAB"), TODAY)
    assert collect_sorted_rows(low_coverage) == [("XAB", 0, True), ("XZZ", 2, False)]


def test_constraint_violations_are_counted_per_constraint(spark):
    rows = [
        *(price("2024-01", value) for value in (1, 2, None)),
        price("2024-02", 1, unit=None, currency="FRANC"),
        price("2024-03", 1, time=at("2024-03-15"), currency="FRANC"),
    ]
    violations = count_violations(
        create_df(spark, RAW_PRICES, rows), RAW_PRICES
    ).filter("failures > 0")
    expected = {
        "unique_key": 1,
        "unit_not_null": 1,
        "currency_length": 2,
        "time_starts_month": 1,
    }
    assert dict(collect_rows(violations, "constraint", "failures")) == expected


def test_collection_gaps_are_reported_only_between_non_null_prices(spark):
    rows = [
        *monthly_prices("2024-01", [None, 0, None]),
        *monthly_prices("2024-06", [1, None]),
    ]
    gaps = price_audits.find_collection_gaps(build.prices(spark, rows))
    assert collect_rows(gaps, "gap_start", "gap_end", "months", "null_rows") == [
        (month("2024-03"), month("2024-05"), 3, 1)
    ]


def test_outliers_require_enough_peers_and_more_than_fivefold_deviation_from_median(
    spark,
):
    peers = {
        "2024-01": [1.9999, 2, 9, 11, 50, 50.0001, 0, None],
        "2024-02": [0.01, 900],
        "2024-03": [-1],
    }
    rows = [
        price(period, v, market_name=str(v))
        for period, values in peers.items()
        for v in values
    ]
    outliers = price_audits.find_price_outliers(create_df(spark, RAW_PRICES, rows))
    assert collect_sorted_rows(outliers, "market_name", "peer_median", "reason") == [
        ("-1", None, "not_positive"),
        ("0", 10, "not_positive"),
        ("1.9999", 10, "too_low"),
        ("50.0001", 10, "too_high"),
    ]
