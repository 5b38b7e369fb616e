from __future__ import annotations

import csv
from datetime import date
from decimal import Decimal

import pytest

from leanseason.marts.indicators import indicator_mart
from leanseason.marts.prices import recent_price_mart
from leanseason.schemas import (
    COUNTRIES,
    RAW_INDICATORS,
    RAW_PRICES,
    SERVED_PRICES,
    SERVED_RISK,
)
from leanseason.serving import movers, queries, reads, situation
from tests import build
from tests.build import create_df, month, price, monthly_prices
from tests.compare import collect_rows, collect_sorted_rows


def served_risk(spark, *rows):
    """Create a SERVED_RISK DataFrame from (country, month, trend, inflation, score) tuples."""
    values = (
        (month(period), code, *map(Decimal, scores)) for code, period, *scores in rows
    )
    return create_df(
        spark,
        SERVED_RISK,
        (dict(zip(SERVED_RISK.columns, row, strict=True)) for row in values),
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, [3, 2, 1]),
        (date(2024, 1, 2), None, [3, 2]),
        (None, date(2024, 2, 1), [2, 1]),
    ],
)
def test_food_prices_filters_by_optional_bounds_and_sorts_newest_first(
    spark, start, end, expected
):
    prices_df = create_df(
        spark, SERVED_PRICES, map(build.served_price, build.months("2024-01", 3))
    )
    result_df = reads.food_prices(
        prices_df, build.countries(spark, "XAB"), "XAB", start, end
    )
    assert [period.month for (period,) in collect_rows(result_df, "period")] == expected


@pytest.mark.parametrize(
    "arguments", [("xab", None, None), ("XAB", 1999, None), ("XAB", None, 2101)]
)
def test_macro_indicators_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(reads.InvalidReadError):
        reads.macro_indicators(
            indicator_mart(build.indicators(spark)),
            build.countries(spark, "XAB"),
            *arguments,
        )


def test_scores_by_country_returns_exactly_the_tracked_countries(spark):
    risk_df = served_risk(
        spark,
        ("XAB", "2024-01", 0, 0, 10),
        ("XAB", "2024-02", 0, 0, 60),
        ("XZZ", "2024-01", 0, 0, 0),
    )
    assert collect_sorted_rows(
        reads.scores_by_country(risk_df, build.countries(spark, "XAB", "XBE"))
    ) == [
        (
            "XAB",
            ((month("2024-02"), 0, 0, 60, "high"), (month("2024-01"), 0, 0, 10, "low")),
        ),
        ("XBE", ()),
    ]


def test_risk_driver_requires_lead_of_more_than_five_points(spark):
    cases = {"A": (6, 0, 4), "B": (0, 6, 2), "C": (5, 0, 3), "D": (20, 25, 22)}
    risk_df = served_risk(
        spark, *((code, "2024-01", *scores) for code, scores in cases.items())
    )
    cards = collect_sorted_rows(
        situation.build_country_cards(risk_df, build.countries(spark, *"ABCDE")),
        "country_code",
        "driver",
    )
    assert [driver for _, driver in cards] == [
        "prices",
        "inflation",
        "none",
        "balanced",
        None,
    ]


def test_alerts_use_latest_score_per_tracked_country(spark):
    scores = [
        ("A", "2020-01", 90),
        ("A", "2020-02", 60),
        ("B", "2024-01", 50),
        ("Z", "2024-01", 99),
    ]
    risk_df = served_risk(
        spark, *((code, period, 0, 0, score) for code, period, score in scores)
    )
    alerts_df = situation.get_risk_alerts(risk_df, build.countries(spark, "A", "B"))
    assert collect_sorted_rows(
        alerts_df, "country_code", "delta", "overall_severity"
    ) == [("A", -30, "high"), ("B", 0, "high")]


def test_movers_use_four_calendar_month_lookback_and_report_reason_when_missing(spark):
    rows = [
        *(
            price(period, value)
            for period, value in (("2024-01", 99), ("2024-02", 4), ("2024-06", 3))
        ),
        *monthly_prices("2024-05", [4, 5], commodity="Yam"),
        price("2024-01", 1, country_code="XBE"),
        price("2024-06", 1, country_code="XBE"),
        *monthly_prices("2024-05", [0, 1], country_code="XCL"),
    ]
    recent_df = recent_price_mart(
        build.create_df(spark, RAW_PRICES, rows), movers.BASELINE_MONTHS
    )
    assert collect_sorted_rows(
        movers.top_movers(recent_df, build.countries(spark, "XAB", "XBE", "XCL", "XDO"))
    ) == [
        ("XAB", "Barley", -25, "fall"),
        ("XBE", None, None, "no_baseline"),
        ("XCL", None, None, "not_computable"),
        ("XDO", None, None, "no_data"),
    ]
    statuses = collect_sorted_rows(
        movers.commodity_status(recent_df), "country_code", "status"
    )
    assert statuses == [
        ("XAB", "fall"),
        ("XAB", "strong_rise"),
        ("XCL", "insufficient"),
    ]


def test_price_export_writes_standard_csv_sorted_by_commodity(spark, tmp_path):
    commodities = [" Yam ", "Barley", 'Sugar, "raw"', "Épi"]
    rows = [price("2024-01", 1, commodity=name) for name in reversed(commodities)]
    data_dir = build.create_data_dir(tmp_path / "data", {RAW_PRICES: rows})
    queries.export_latest_prices(spark, str(data_dir), output=str(tmp_path / "export"))
    (path,) = (tmp_path / "export" / "country=XAB").glob("*.csv")
    assert [
        row["commodity"] for row in csv.DictReader(path.read_text("utf-8").splitlines())
    ] == commodities


def test_situation_report_returns_and_writes_expected_text(spark, tmp_path):
    tables = {
        RAW_PRICES: monthly_prices("2024-08", [1, 1, 1.12]),
        RAW_INDICATORS: [build.indicator(2024, 8)],
        COUNTRIES: map(build.country, ("XBE", "XAB")),
    }
    data_dir = build.create_data_dir(tmp_path / "data", tables)
    report_df = queries.situation_report_text(
        spark, str(data_dir), output=str(tmp_path / "report")
    )
    (path,) = (tmp_path / "report").glob("*.txt")
    assert [
        text for (text,) in collect_rows(report_df, "text")
    ] == path.read_text().splitlines()
    assert path.read_text().splitlines() == [
        "FOOD SECURITY SITUATION REPORT, 2024-12-08",
        "",
        "Land XAB (XAB)",
        "  Risk level: HIGH",
        "  Month:      2024-10",
        "  Score:      52.00 of 100",
        "  Change:     +36.00 points",
        "  Components: price trend 60.0, inflation 40.0",
        "  Main cause: food prices",
        f"  Advice:     {situation.ADVICE['high']}",
        "  Prices:     Barley is up 12% on the preceding months",
        "",
        "Land XBE (XBE)",
        "  Risk level: not scored",
        "  Prices:     no recent market data",
        "",
        "Next data: 2025-01-01 at 06:00 UTC",
    ]
