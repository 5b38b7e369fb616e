"""Run every query on sample, edge-case and empty tables, and compare it with its reference SQL if it has any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest
from leanseason.registry import named_queries
from leanseason.serving.reads import InvalidReadError
from leanseason.sources import sql as sources_sql
from tests import awkward, build
from tests.compare import assert_matches_sql, collect_rows

QUERIES = named_queries()

# Reference SQL for all columns except ``raw_text``, whose format is unspecified.
QUARANTINE_SQL = {
    "rejected_price_records": sources_sql.PRICE_REJECTION_REASONS,
    "rejected_macro_records": sources_sql.MACRO_REJECTION_REASONS,
}

EMPTY_TABLE_ERRORS = {
    "read_food_prices": InvalidReadError,
    "read_macro_indicators": InvalidReadError,
    "read_risk_scores": InvalidReadError,
}


def get_reference_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


def check(spark, name, data_dir):
    result = QUERIES[name](spark, str(data_dir))
    if name in QUARANTINE_SQL:
        assert_matches_sql(result.drop("raw_text"), QUARANTINE_SQL[name], data_dir)
    elif sql := get_reference_sql(name):
        assert_matches_sql(result, sql, data_dir)
    else:
        collect_rows(result)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected cases, run on a thread pool because one small query leaves most cores idle."""
    data_dirs = {
        "sample": data_root / "sf0.001",
        "awkward": build.create_data_dir(
            tmp_path_factory.mktemp("awkward"), awkward.tables()
        ),
        "empty": build.create_data_dir(tmp_path_factory.mktemp("empty"), {}),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (p["name"], p["tables"]): pool.submit(
            check, spark, p["name"], data_dirs[p["tables"]]
        )
        for p in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query(outcomes, name, tables):
    expected_error = EMPTY_TABLE_ERRORS.get(name) if tables == "empty" else None
    with pytest.raises(expected_error) if expected_error else nullcontext():
        outcomes[name, tables].result()
