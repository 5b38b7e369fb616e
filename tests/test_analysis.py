from __future__ import annotations

import pytest

from leanseason.analysis import prices, risk
from leanseason.analysis.corrections import corrected_indicators
from leanseason.marts.prices import price_mart
from leanseason.schemas import INDICATOR_EDITS, RAW_INDICATORS, RAW_PRICES
from tests import build
from tests.build import at, to_decimal, edit, create_df, indicator, month, price
from tests.compare import collect_rows, collect_sorted_rows


def test_deflated_prices_compound_inflation_until_a_rate_is_missing(spark):
    mart = price_mart(
        build.prices(spark, [price(f"{year}-06", 3) for year in range(2018, 2024)])
    )
    rates = [
        indicator(year, rate)
        for year, rate in {2019: 70, 2020: 50, 2021: 100, 2023: 5}.items()
    ]
    deflated = collect_sorted_rows(
        prices.deflated_prices(mart, build.indicators(spark, rates)),
        "period",
        "real_price",
    )
    assert [value for _, value in deflated] == [None, 3, 2, 1, None, None]


def test_missing_usd_price_uses_median_exchange_rate_across_countries(spark):
    quotes = [
        (100, 1, "XAB"),
        (200, 1, "XBE"),
        (300, 1, "XCL"),
        (9000, 1, "XDO"),
        (5, 0, "XEA"),
        (500, None, "XFA"),
    ]
    rows = [
        price("2024-01", local, price_usd=to_decimal(usd), country_code=code)
        for local, usd, code in quotes
    ]
    rows.append(price("2024-02", 500, price_usd=None))
    estimates = prices.estimated_usd_prices(create_df(spark, RAW_PRICES, rows))
    assert collect_sorted_rows(estimates, "rate", "estimated_usd") == [
        (None, None),
        (250, 2),
    ]


def test_forward_fill_is_limited_to_three_months(spark):
    rows = [*build.monthly_prices("2023-12", [None, 7, None]), price("2024-06", 8)]
    filled = collect_rows(
        prices.forward_fill_prices(build.prices(spark, rows)).orderBy("period"),
        "price_local",
        "origin",
    )
    assert filled == [
        (None, "missing"),
        (7, "observed"),
        *[(7, "carried")] * 3,
        (None, "missing"),
        (8, "observed"),
    ]


def test_low_or_missing_score_ends_alert_episode(spark):
    scores = {
        "2023-12": 80,
        "2024-01": 80,
        "2024-02": 50,
        "2024-03": 49.99,
        "2024-04": 60,
        "2024-06": 60,
    }
    rows = [
        {"period": month(period), "country_code": "XAB", "risk_score": score}
        for period, score in scores.items()
    ]
    episodes = risk.find_alert_episodes(
        create_df(spark, "period date, country_code string, risk_score double", rows)
    )
    assert collect_sorted_rows(
        episodes, "peak_period", "months", "critical_months"
    ) == [
        (month("2023-12"), 3, 2),
        (month("2024-04"), 1, 0),
        (month("2024-06"), 1, 0),
    ]


@pytest.mark.parametrize(
    ("instant", "expected"),
    [("2024-12-31", [(5, None)]), ("2025-01-01", []), ("2025-02-01", [(None, 2)])],
)
def test_corrections_apply_latest_edit_as_of_timestamp(spark, instant, expected):
    edits = [
        edit(3, "2025-01-01", 6, deleted=True),
        edit(1, "2025-02-01", 7),
        edit(2, "2025-02-01", None),
    ]
    raw_df = create_df(spark, RAW_INDICATORS, [indicator(2023, 5)])
    corrected_df = corrected_indicators(
        raw_df, create_df(spark, INDICATOR_EDITS, edits), at(instant)
    )
    assert collect_rows(corrected_df, "value", "edit_id") == expected
