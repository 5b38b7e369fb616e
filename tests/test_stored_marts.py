"""Tests that Python and SQL reads of the materialized marts scan few rows beyond those they return."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr, input_file_name
from leanseason.marts.indicators import MACRO_INDICATORS_ANNUAL
from leanseason.plans import sql
from leanseason.serving import queries as serving
from leanseason.storage import clustering
from leanseason.storage.writes import materialize
from tests import build
from tests.compare import collect_sorted_rows
from tests.metrics import collect_plan_metric

START, END = date(2022, 12, 8), date(2024, 12, 8)

# (mart name, Python reader, SQL query name, bounds equivalent to the date range above)
READS = [
    ("prices_monthly", serving.read_food_prices, "food_prices", (START, END)),
    (
        "macro_indicators_annual",
        serving.read_macro_indicators,
        "macro_indicators",
        (2023, 2024),
    ),
    ("risk_score_monthly", serving.read_risk_scores, "risk_scores", (START, END)),
]


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("warehouse"))


def test_skewed_country_is_split_across_files_preserving_sort_order(
    spark, store, monkeypatch
):
    monkeypatch.setattr(clustering, "FILE_ROWS", 8000)
    base_df = build.create_df(spark, MACRO_INDICATORS_ANNUAL, [{}]).withColumn(
        "n", expr("explode(sequence(1, 30000))")
    )
    key_exprs = {
        "country_code": "if(n % 10 < 7, 'XAB', string(n % 10))",
        "indicator_code": "n",
    }
    key_exprs["period"] = "make_date(2000 + n % 23, 1, 1)"
    stored_df = materialize(
        store,
        MACRO_INDICATORS_ANNUAL,
        base_df.withColumns({k: expr(v) for k, v in key_exprs.items()}),
    )
    blocks = collect_sorted_rows(
        clustering.blocks(stored_df, ["country_code"]),
        "min_country_code",
        "max_country_code",
        "rows",
    )
    assert (
        stored_df.filter("country_code = 'XAB'")
        .select(input_file_name())
        .distinct()
        .count()
        >= 3
    )
    assert all(
        block[1] <= next_block[0] and block[2] <= 1000
        for block, next_block in zip(blocks, blocks[1:])
    )
    assert (
        collect_plan_metric(
            stored_df.filter("indicator_code = '1234'"), "Scan parquet", "numOutputRows"
        )
        <= 2000
    )
