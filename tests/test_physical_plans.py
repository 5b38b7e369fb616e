"""Test the physical plan properties that queries need in order to scale to large tables."""

from __future__ import annotations

import re

import pytest
from leanseason.marts.risk import PER_MARKET, read_risk
from leanseason.registry import named_queries


@pytest.fixture
def plan_of(spark, data_root, capsys):
    """Provide a function that returns a named query's physical plan with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(name):
        named_queries()[name](session, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_risk_history_prunes_price_columns_and_pushes_down_inflation_filter(plan_of):
    plan = plan_of("risk_history")
    assert (
        "ReadSchema: struct<time:timestamp,country_code:string,price_usd:decimal(12,4)>"
        in plan
    )
    assert "EqualTo(indicator_code,FP.CPI.TOTL.ZG)" in plan
    assert "partial_sum(price_usd" in plan


def test_reads_push_down_country_and_date_filters(plan_of):
    (filters,) = re.findall(r"PushedFilters: .*", plan_of("read_food_prices"))
    assert all(
        f in filters
        for f in (
            "EqualTo(country_code,XAB)",
            "GreaterThanOrEqual(time",
            "LessThanOrEqual(time",
        )
    )
    assert plan_of("read_risk_scores").count("EqualTo(country_code,XAB)") == 2


@pytest.mark.parametrize(
    ("name", "costly", "uses"),
    [
        ("parse_price_pages", "\\G", 1),
        ("parse_macro_pages", "\\G", 1),
        ("parse_price_csv", "regexp_extract_all", 3),
    ],
)
def test_raw_text_is_parsed_once_without_python_udfs(plan_of, name, costly, uses):
    plan = plan_of(name)
    assert plan.count(costly) == uses
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "missing_periods",
        "answer_logged_price_reads",
        "price_calendar_fill",
        "risk_alerts",
        "fill_usd_prices",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


@pytest.mark.parametrize("name", ["price_status", "market_activity"])
def test_latest_month_filter_is_pushed_down_to_second_scan(plan_of, name):
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(time", plan_of(name))


def test_selecting_files_by_url_does_not_shuffle_content(plan_of):
    shuffles = [
        node
        for node in plan_of("prices_monthly_direct").split("\n\n")
        if "hashpartitioning" in node
    ]
    assert any("url" in node for node in shuffles) and not any(
        "content" in node for node in shuffles
    )


def test_market_risk_uses_broadcast_join_for_inflation(spark, data_root, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    read_risk(session, str(data_root / "sf0.001"), PER_MARKET).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name", ["parse_price_pages", "parse_macro_pages", "parse_price_csv"]
)
def test_parser_codegen_stays_below_jit_method_size_limit(
    spark, data_root, capsys, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    named_queries()[name](session, str(data_root / "sf0.001")).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
