"""Tests for the mart formulas against hand-computed cases, especially where the two pipeline variants differ."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from leanseason.marts import direct
from leanseason.marts.indicators import indicator_mart, year_differences
from leanseason.marts.prices import price_mart
from leanseason.marts.risk import PER_MARKET, month_measures, risk_mart, score_months
from leanseason.schemas import MACRO_PAGES, PRICE_FILES
from leanseason.sources.macro_pages import parse_macro_records
from leanseason.sources.price_files import parse_price_lines
from tests import build
from tests.build import (
    create_df,
    indicator,
    macro_page,
    macro_record,
    month,
    price,
    monthly_prices,
)
from tests.compare import collect_rows, collect_sorted_rows


def scores(spark, prices, indicators=()):
    return risk_mart(
        build.prices(spark, prices), build.indicators(spark, indicators)
    ).orderBy("period")


def compute_direct_prices(spark, *lines):
    content = "\n".join(
        ["date,cm_name,mp_price,um_name,mkt_name", *(f"{line},Port" for line in lines)]
    )
    return direct.commodity_prices(
        parse_price_lines(create_df(spark, PRICE_FILES, [build.price_file(1, content)]))
    )


def test_scoring_starts_at_second_month_and_baseline_skips_unpriced_months(spark):
    prices = [price("2020-01", 1), *monthly_prices("2024-01", [2, None, 3, 4, 9])]
    assert collect_rows(scores(spark, prices), "period", "baseline_3m") == [
        (month("2024-01"), 1),
        (month("2024-03"), 1.5),
        (month("2024-04"), 2),
        (month("2024-05"), 3),
    ]


@pytest.mark.parametrize(
    ("prices", "rate", "expected"),
    [
        ([1, 1.16], 8.5, "65.00"),
        ([1, 9], 80, "100.00"),
        ([2, 1], -3, "0.00"),
        ([1, 1.1], None, "30.00"),
        ([0, 5], 1, "2.00"),
        ([0.1, 0.2, -0.3, 5], 1, "2.00"),
        ([-2, -2.2], 0, "30.00"),
        ([1, 1], 0.5025, "1.01"),
        ([2, 2.3333], 0, "50.00"),
        ([300004.3333, 349990.0553], 0, "49.98"),
    ],
    ids="plain capped floored no-inflation zero-baseline cancelling negative inflation-tie trend-tie near-tie".split(),
)
def test_risk_score_for_latest_month(spark, prices, rate, expected):
    mart = scores(
        spark,
        monthly_prices("2024-01", prices),
        [indicator(2023, 15), indicator(2024, rate)],
    )
    assert collect_rows(mart, "risk_score")[-1] == (Decimal(expected),)


def test_scores_at_and_near_rounding_ties_are_exact_up_to_a_billion_prices_per_month(
    spark,
):
    rng, rows, expected = random.Random(1), [], {}
    for market in map(str, range(300)):
        sign, counts = rng.choice((1, -1)), [
            rng.randint(10**8, 10**9) for _ in range(rng.randint(1, 3))
        ]
        spread = rng.choice((0, 10**9))
        totals = [
            sign * (count * 180_000_000 + rng.randint(0, spread)) for count in counts
        ]
        baseline = sum(map(Fraction, totals, counts)) / len(counts)
        tie = Fraction(rng.randrange(4005, 60_000, 10), 1000)
        counts.append(rng.randint(10**8, 10**9))
        totals.append(
            round(baseline * (1 + (tie - 3) / 300) * counts[-1])
            + rng.choice((-1, 0, 1))
        )
        exact = 300 * (Fraction(totals[-1], counts[-1]) / baseline - 1) + 3
        expected[market] = Decimal(math.floor(100 * exact + Fraction(1, 2))).scaleb(-2)
        for lag, (total, count) in enumerate(zip(reversed(totals), reversed(counts))):
            rows.append(
                (
                    month(f"2024-0{4 - lag}"),
                    "XAB",
                    market,
                    Decimal(total).scaleb(-4),
                    count,
                )
            )
    input_df = spark.createDataFrame(
        rows,
        "period date, country_code string, market_name string, t decimal(22,4), n long",
    )
    monthly_df = input_df.select(
        "period", *PER_MARKET, *month_measures(col("t"), col("n"))
    )
    scored_df = score_months(
        monthly_df, build.indicators(spark, [indicator(2024, 1.5)]), PER_MARKET
    )
    assert (
        dict(
            collect_rows(
                scored_df.filter("month(period) = 4"), "market_name", "risk_score"
            )
        )
        == expected
    )


def test_price_mart_groups_by_unit_and_counts_markets_with_null_prices(spark):
    rows = [
        price("2024-01", 1, market_name="A"),
        price("2024-01", 2, market_name="B"),
        price("2024-01", None, market_name="C"),
        price("2024-01", None, market_name="D", unit="kg"),
    ]
    mart = price_mart(build.prices(spark, rows))
    measures = collect_sorted_rows(
        mart, "unit", "avg_price_local", "market_count", "null_price_count"
    )
    assert measures == [("KG", 1.5, 3, 1), ("kg", None, 1, 1)]


def test_previous_value_skips_missing_years_but_not_nulls(spark):
    values = {2015: 2, 2018: 3, 2019: None, 2020: 0, 2021: 4}
    mart = indicator_mart(
        build.indicators(spark, [indicator(*item) for item in values.items()])
    )
    assert [c for _, c in collect_sorted_rows(mart, "period", "yoy_change_pct")] == [
        None,
        50,
        None,
        None,
        None,
    ]
    assert [
        d
        for _, d in collect_sorted_rows(year_differences(mart), "period", "difference")
    ] == [None, 1, None, None, 4]


def test_direct_prices_aggregate_across_units_count_lines_and_round_half_to_even(spark):
    prices = compute_direct_prices(
        spark, "2024-01,Yam,1.0002,Sack", "2024-01,Yam,1.0003,KG"
    )
    assert collect_rows(prices, "unit", "avg_price_local", "market_count") == [
        ("Sack", Decimal("1.0002"), 2)
    ]


def test_direct_score_averages_commodities_and_excludes_zero_baselines(spark):
    price_series = {"Yam": (1, 1.1), "Rice": (100, 100), "Salt": (0, 5)}
    lines = [
        f"2024-0{n + 1},{name},{value},KG"
        for name, pair in price_series.items()
        for n, value in enumerate(pair)
    ]
    trends = direct.commodity_trends(compute_direct_prices(spark, *lines))
    risk = direct.risk_scores(
        trends, build.indicators(spark, [indicator(2024, 0.5025)])
    )
    assert collect_rows(risk) == [
        (month("2024-02"), "XAB", 25, Decimal("2.51"), Decimal("16.00"))
    ]


def test_direct_variant_keeps_latest_record_even_if_value_is_null(spark):
    first_page = macro_page(
        1,
        macro_record(date="2021", value=2),
        macro_record(date="2022", value=9),
        macro_record(),
    )
    second_page = macro_page(
        2, macro_record(date="2022", value=2.000001), macro_record(value=None)
    )
    latest_df = direct.latest_records(
        parse_macro_records(create_df(spark, MACRO_PAGES, [second_page, first_page])),
        2024,
    )
    rows = collect_rows(
        direct.indicator_rows(latest_df).orderBy("period"),
        "indicator_value",
        "yoy_change_pct",
    )
    assert rows == [(2, None), (2, 0), (None, None)]
    assert collect_sorted_rows(direct.inflation_only_scores(latest_df)) == [
        (month("2021-01"), "XAB", 0, 10, 4),
        (month("2022-01"), "XAB", 0, 10, 4),
    ]
