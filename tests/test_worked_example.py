"""Test named queries on a small synthetic dataset against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from leanseason import schemas
from leanseason.marts.indicators import INFLATION
from leanseason.quality.monitoring import newest_null_rates
from leanseason.registry import named_queries
from leanseason.serving.reads import InvalidReadError
from tests import build
from tests.build import at, indicator, macro_record, month, price, price_record
from tests.compare import assert_same_rows, collect_rows, collect_sorted_rows

QUERIES = named_queries()
JAN, FEB, MAR = map(month, ("2024-01", "2024-02", "2024-03"))

# XAB's monthly mean USD prices are 1, 1.1 and 1.26, with baselines of 1 and 1.05 and 5% inflation. XBE stays at 2.
TABLES = {
    schemas.RAW_PRICES: [
        *build.monthly_prices("2024-01", [1, 1.1, 1.05]),
        price(
            "2024-03",
            1.47,
            market_name="Hill",
            unit="Sack",
            ingested_at=at("2024-08-15"),
        ),
        price("2024-03", None, commodity="Yam"),
        *build.monthly_prices("2024-01", [2, 2], country_code="XBE"),
        price("2024-01", None, country_code="ZZZ"),
    ],
    schemas.RAW_INDICATORS: [
        *(
            indicator(year, value)
            for year, value in {2009: 2, 2010: 4.125, 2023: None, 2024: 5}.items()
        ),
        indicator(2024, 1, indicator_code="A.B"),
        indicator(2023, 3, country_code="XBE"),
        indicator(2024, None, country_code="XJM"),
    ],
    schemas.COUNTRIES: [build.country(code) for code in ("XJM", "XBE", "XCL", "XAB")],
    schemas.MARKETS: [
        build.market(1, 3, 4),
        build.market(2, None, 4),
        build.market(3, 3, 4, country_code="ZZZ"),
    ],
    schemas.API_REQUESTS: [
        build.request(number, "13:00:00", handler=route)
        for number, route in ((1, "/b"), (1, "/b"), (2, None), (3, None), (4, "/a"))
    ],
    schemas.PRICE_PAGES: [
        build.price_page(
            1, price_record(price=None), price_record(price=2), price_record(date="?")
        )
    ],
    schemas.MACRO_PAGES: [
        build.macro_page(
            1,
            *(macro_record(date=year, value=6) for year in ("2023", "2010", "1999")),
            macro_record(),
        )
    ],
}

EXPECTED_ORDERED = {
    "read_macro_indicators": (
        "period indicator_code yoy_change_pct",
        [
            (JAN, "A.B", None),
            (JAN, INFLATION, None),
            (date(2023, 1, 1), INFLATION, None),
        ]
        + [(date(2010, 1, 1), INFLATION, 106.25)],
    ),
    "read_risk_scores": (
        "period risk_score risk_level",
        [(MAR, 70, "high"), (FEB, 40, "medium")],
    ),
    "list_countries": ("country_name", [("Land XAB",), ("Land XBE",), ("Land XJM",)]),
    "export_inflation_comparison": (
        "year xab_inflation xab_yoy_pct xbe_inflation",
        [
            (2024, 5, None, None),
            (2023, None, None, 3),
            (2010, Decimal("4.12"), 106.25, None),
        ],
    ),
    "inflation_history": (
        "country_code year prev_year_value",
        [
            ("XAB", 2024, None),
            ("XAB", 2023, 4.125),
            ("XAB", 2010, 2),
            ("XAB", 2009, None),
        ]
        + [("XBE", 2023, None), ("XJM", 2024, None)],
    ),
    "ordered_report_tables": (
        "position value",
        [(1, 5), (2, None), (3, 4.125), (4, 2), (1, 3), (1, None)]
        + [
            (1, 1),
            (2, 1.1),
            (3, 1.05),
            (4, 1.47),
            (5, None),
            (1, 2),
            (2, 2),
            (1, None),
            (1, 7),
            (2, 8),
        ],
    ),
}

EXPECTED_UNORDERED = {
    "price_series": (
        "unit avg_price_local",
        [("KG", 1.0), ("KG", 1.1), ("KG", 1.05), ("Sack", 1.47)],
    ),
    "average_price_series": (
        "country_code mean_price_usd priced_groups",
        [
            ("XAB", 1.0, 1),
            ("XAB", 1.1, 1),
            ("XAB", 1.26, 2),
            ("XBE", 2.0, 1),
            ("XBE", 2.0, 1),
            ("ZZZ", None, 0),
        ],
    ),
    "market_activity": (
        "latest_period active_markets distinct_markets commodity_count last_ingested_at",
        [(MAR, 3, 2, 2, datetime(2024, 8, 15)), (FEB, 1, 1, 1, datetime(2024, 2, 28))]
        + [(JAN, 1, 1, 1, datetime(2024, 1, 28))],
    ),
    "latest_indicators": (
        "value_year latest_value yoy_year latest_yoy_pct",
        [(2024, 5, 2010, 106.25), (2024, 1, None, None), (2023, 3, None, None)],
    ),
    "risk_history": (
        "period recency risk_score delta",
        [(MAR, 1, 70, 30), (FEB, 2, 40, None), (FEB, 1, 0, None)],
    ),
    "risk_pivot_latest": (
        "period xab_score xbe_score xjm_score",
        [(MAR, 70, None, None)],
    ),
    "risk_decomposition": (
        "price_points inflation_points",
        [(30.0, 10.0), (60.0, 10.0), (0.0, 0.0)],
    ),
    "situation_cards": (
        "country_code direction",
        [("XAB", "up"), ("XBE", None), ("XCL", None), ("XJM", None)],
    ),
    "price_status": (
        "country_code change_pct",
        [("XAB", 0.0), ("XAB", 40.0), ("XBE", 0.0)],
    ),
    "map_features": (
        "name radius",
        [
            ("Land XAB", 70 / 1.5),
            ("Land XBE", 28.0),
            ("Land XCL", 30.0),
            ("Land XJM", 30.0),
            ("Market 1", 5.0),
        ],
    ),
    "null_rates_latest": (
        "position source null_rate_pct band",
        [
            (1, "prices", Decimal("33.33"), "red"),
            (2, "prices", 0, "green"),
            (3, "indicators", Decimal("33.33"), "red"),
        ]
        + [(4, "prices", Decimal("33.33"), "red"), (5, "indicators", 50, "red")]
        + [(6, "indicators", 0, "green"), (7, "indicators", 0, "green")],
    ),
    "row_counts": (
        "row_count source_total",
        [(1, 3)] * 4 + [(1, 2)] * 4 + [(3, 3), (2, 3), (1, 1), (1, 1)],
    ),
    "missing_periods": (
        "source country_code",
        [("prices", code) for code in ["XBE"] + ["XCL", "XJM"] * 3]
        + [
            ("indicators", code)
            for code in ["XAB"] * 12 + ["XBE", "XJM"] * 15 + ["XCL"] * 16
        ],
    ),
    "request_totals": (
        "handler requests position",
        [("none", 2, 1), ("/a", 1, 2), ("/b", 1, 3)],
    ),
    "ingestion_lag": (
        "total_rows late_rows max_lag settled_lag",
        [(1, 0, 0, 0)] * 5 + [(3, 1, 5, 5)],
    ),
    "landing_outcomes": (
        "outcome records",
        [("accepted", 2), ("bad_date", 1), ("accepted", 4)],
    ),
    "price_key_conflicts": (
        "record_count kept_price min_price max_price",
        [(2, None, 2, 2)],
    ),
    "ignored_macro_revisions": (
        "landed_value kind",
        [(Decimal("5.9"), "filled"), (6, "revised")],
    ),
    "sync_key_collisions": (
        "period variants",
        [(MAR, (("KG", "QAB", 1), ("Sack", "QAB", 1)))],
    ),
    "risk_variant_gap": (
        "warehouse_trend direct_trend score_gap",
        [(50.0, 50.0, 0.0), (100.0, 100.0, 0.0), (0, 0, 0)],
    ),
    "risk_restatements": (
        "score_then change level_changed",
        [(30, 10, False), (0, 70, True), (0, 0, False)],
    ),
}

SERVING_QUERIES = (
    *(
        "read_food_prices",
        "read_macro_indicators",
        "read_risk_scores",
        "compare_risk",
        "situation_cards",
    ),
    *(
        "risk_alerts",
        "price_status",
        "export_risk_comparison",
        "export_inflation_comparison",
        "export_latest_prices",
    ),
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return str(build.create_data_dir(tmp_path_factory.mktemp("example"), TABLES))


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_query_returns_expected_rows_in_order(spark, folder, name):
    columns, expected = EXPECTED_ORDERED[name]
    assert collect_rows(QUERIES[name](spark, folder), *columns.split()) == expected


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_query_returns_expected_rows_in_any_order(spark, folder, name):
    columns, expected = EXPECTED_UNORDERED[name]
    assert_same_rows(
        collect_rows(QUERIES[name](spark, folder), *columns.split()), expected
    )


def test_null_rate_at_threshold_falls_in_more_severe_band(spark):
    rates = [
        {"period": JAN, "source": "prices", "null_rate_pct": rate}
        for rate in (4.99, 5, 14.99, 15, 29.99, 30)
    ]
    banded_df = newest_null_rates(
        build.create_df(
            spark, "period date, source string, null_rate_pct double", rates
        )
    )
    bands = [
        band for _, band in collect_sorted_rows(banded_df, "null_rate_pct", "band")
    ]
    assert bands == ["green", "yellow", "yellow", "orange", "orange", "red"]


def test_missing_warehouse_raises_invalid_read_error(spark, folder, tmp_path):
    with pytest.raises(InvalidReadError, match="No warehouse"):
        QUERIES["situation_cards"](spark, folder, warehouse=str(tmp_path))


def test_long_chain_of_stressed_markets_forms_single_cluster(spark, tmp_path):
    markets = [build.market(n * 37 % 60, 0.0, n * 0.2) for n in range(60)]
    prices = [
        row
        for market in markets
        for row in build.monthly_prices(
            "2024-01", [1, 2], market_name=market["market_name"]
        )
    ]
    data_dir = str(
        build.create_data_dir(
            tmp_path, {schemas.MARKETS: markets, schemas.RAW_PRICES: prices}
        )
    )
    assert collect_sorted_rows(
        QUERIES["stressed_market_clusters"](spark, data_dir)
    ) == [(n, 0, 60) for n in range(60)]
