"""Test that corpus query results are unchanged by the salted joins used for high-cardinality or skewed keys."""

from __future__ import annotations

import pytest

from leanseason.llm import language_id, queries
from leanseason.operators import groups
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name",
    ["page_languages", "source_mix", "nearest_neighbours", "near_duplicate_groups"],
)
def test_salted_results_match_unsalted_results(spark, data_root, monkeypatch, name):
    query = getattr(queries, name)
    data_dir = str(data_root / "sf0.001")
    unsalted_rows = collect_rows(query(spark, data_dir))
    monkeypatch.setattr(language_id, "BROADCAST_GROUPS", 0)
    monkeypatch.setitem(groups.join_groups.__kwdefaults__, "broadcast_groups", 0)
    for join_fn in (groups.join_groups, groups.join_salted):
        monkeypatch.setitem(join_fn.__kwdefaults__, "share_rows", 1)
    assert unsalted_rows
    assert_same_rows(collect_rows(query(spark, data_dir)), unsalted_rows)
