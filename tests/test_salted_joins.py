"""Test that queries return the same results with the salted join used when there are too many groups to broadcast."""

from __future__ import annotations

import pytest

from leanseason.operators import groups
from leanseason.registry import named_queries
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name",
    [
        "price_outliers",
        "fill_usd_prices",
        "market_risk_scores",
        "price_status",
        "forecast_prices",
    ],
)
def test_salted_join_matches_broadcast_join(spark, data_root, monkeypatch, name):
    query = named_queries()[name]
    data_dir = str(data_root / "sf0.001")
    broadcast_rows = collect_rows(query(spark, data_dir))
    monkeypatch.setitem(groups.join_groups.__kwdefaults__, "broadcast_groups", 0)
    monkeypatch.setitem(groups.join_groups.__kwdefaults__, "share_rows", 2)
    assert broadcast_rows
    assert_same_rows(collect_rows(query(spark, data_dir)), broadcast_rows)
