"""Tests for batch job idempotency, recovery from partial failures and no-op runs."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from leanseason.defaults import LOADED_AT, LOGICAL_DATE, NOW
from leanseason.marts.prices import RUNNING_PRICES_MONTHLY
from leanseason.marts.risk import RISK_SCORE_MONTHLY
from leanseason.plans import (
    backfill,
    dashboards,
    direct,
    ingest,
    refresh,
    revisions,
    snapshots,
    sync,
)
from leanseason.plans.ingest import INDICATORS, PRICES
from leanseason.registry import named_queries
from leanseason.schemas import (
    API_REQUESTS,
    CATALOG_DATASETS,
    MACRO_PAGES,
    PRICE_FILES,
    PRICE_PAGES,
    RAW_INDICATORS,
    RAW_PRICES,
    SERVED_PRICES,
    SERVED_RISK,
)
from leanseason.storage.writes import replace_table
from tests import build
from tests.build import (
    at,
    create_df,
    indicator,
    macro_page,
    macro_record,
    month,
    price,
    price_page,
    price_record,
)
from tests.compare import collect_rows, collect_sorted_rows
from tests.failures import Stopped, stopping_at_commit, writes


@pytest.fixture
def pages(spark):
    records = price_record(date="2024-10-01", usdprice=1), price_record(
        date="2024-11-01", usdprice=1.1
    )
    return {
        PRICES: create_df(spark, PRICE_PAGES, [price_page(1, *records)]),
        INDICATORS: create_df(
            spark, MACRO_PAGES, [macro_page(1, macro_record(date="2024", value=5))]
        ),
    }


def test_load_is_first_write_wins_and_idempotent(spark, store):
    replace_table(
        store, RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-01", None)])
    )
    landed_pages = [
        price_page(2, price_record(date="2024-03-01", price=2)),
        price_page(
            1,
            price_record(date="2024-03-20", price=None),
            price_record(date="2024-01-05"),
        ),
        price_page(
            3,
            price_record(date="2022-12-31"),
            price_record(date="2025-01-01"),
            price_record(date=""),
        ),
    ]
    loads = [
        ingest.load_month(
            store,
            PRICES,
            create_df(spark, PRICE_PAGES, landed_pages),
            LOGICAL_DATE,
            LOADED_AT,
        )
        for _ in range(2)
    ]
    assert [(load.submitted, load.inserted, load.skipped) for load in loads] == [
        (3, 1, 2),
        (3, 0, 3),
    ]
    assert loads[0].rejected == {"missing_field": 1}
    assert collect_sorted_rows(
        store.read(RAW_PRICES), "time", "price_local", "ingested_at"
    ) == [
        (datetime(2024, 1, 1), None, datetime(2024, 1, 28)),
        (datetime(2024, 3, 1), None, datetime(2024, 12, 4)),
    ]
    assert collect_rows(store.read(PRICES.quarantine).drop("raw_text")) == [
        (3, 2, "missing_field")
    ]
    assert collect_rows(store.read(PRICES.fetched)) == [("XAB", 3)]


def test_failed_load_is_retried_twice(store, pages):
    failures = [True, True]
    with stopping_at_commit(
        lambda transaction: writes(RAW_PRICES)(transaction)
        and failures
        and failures.pop()
    ):
        gate_results = ingest.ingest_month(store, pages, LOGICAL_DATE)
    assert [(result.load.inserted, result.rows_since) for result in gate_results] == [
        (2, 2),
        (1, 1),
    ]
    assert store.snapshot().mark(ingest.RELEASED) == "2024-12-01"


def test_failed_feed_blocks_release_but_not_the_other_feed(store, pages):
    with stopping_at_commit(writes(RAW_PRICES)), pytest.raises(Stopped):
        ingest.ingest_month(store, pages, LOGICAL_DATE)
    assert (store.read(RAW_PRICES).count(), store.read(RAW_INDICATORS).count()) == (
        0,
        1,
    )
    assert store.snapshot().mark(ingest.RELEASED) is None


def test_backfill_resumes_from_first_uncommitted_day(spark, store):
    landed_pages = [
        price_page(9, price_record(price=1), fetched_at=at("2024-12-01T23:59:59")),
        price_page(8, payload=None, fetched_at=at("2024-12-02")),
        price_page(
            7,
            price_record(price=2),
            price_record(date="2010-01-01"),
            fetched_at=at("2024-12-03"),
        ),
    ]
    pages = create_df(spark, PRICE_PAGES, landed_pages)
    with stopping_at_commit(
        lambda txn: txn.read(backfill.BACKFILL_BATCHES).count() == 3
    ), pytest.raises(Stopped):
        backfill.backfill_prices(store, pages)
    assert collect_rows(store.read(RAW_PRICES), "price_local") == [(1,)]
    assert collect_sorted_rows(backfill.backfill_prices(store, pages)) == [
        (date(2024, 12, 1), 1, 1, 0),
        (date(2024, 12, 2), 0, 0, 0),
        (date(2024, 12, 3), 2, 1, 1),
    ]
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_local") == [(1,), (350,)]


def test_revision_merge_updates_prices_preserves_unit_and_is_idempotent(spark, store):
    replace_table(
        store,
        RAW_PRICES,
        create_df(spark, RAW_PRICES, build.monthly_prices("2024-02", [1, 1])),
    )
    pages = create_df(
        spark,
        PRICE_PAGES,
        [price_page(1, price_record(), price_record(price=None, umName="Sack"))],
    )
    assert revisions.merge_price_revisions(store, pages, LOADED_AT) == 1
    merged_rows = collect_sorted_rows(
        revisions.read_prices_with_outcome(store), "outcome", "unit", "price_local"
    )
    assert merged_rows == [("unchanged", "KG", 1), ("updated", "KG", None)]
    rows_before = collect_sorted_rows(store.read(RAW_PRICES))
    assert revisions.merge_price_revisions(store, pages, NOW) == 0
    assert collect_sorted_rows(store.read(RAW_PRICES)) == rows_before


def test_snapshots_version_changes_keep_missing_keys_open_and_are_idempotent(
    spark, store
):
    states = {
        "2025-01-01": [5],
        "2025-02-01": [],
        "2025-03-01": [5],
        "2025-04-01": [None],
        "2025-05-01": [None],
    }
    new_version_counts = [
        snapshots.take_snapshot(
            store,
            build.indicators(spark, [indicator(2023, v) for v in states[day]]),
            at(day),
        )
        for day in [*states, "2025-01-01"]
    ]
    assert new_version_counts == [1, 0, 0, 1, 0, 0]
    assert collect_sorted_rows(
        snapshots.read_history(store), "valid_from", "valid_to", "indicator_value"
    ) == [
        (datetime(2025, 1, 1), datetime(2025, 4, 1), 5),
        (datetime(2025, 4, 1), None, None),
    ]


def test_direct_run_interrupted_between_jobs_resumes_at_price_job(spark, store):
    rates = macro_record(date="2023", value=10), macro_record(date="2024", value=5)
    content = (
        "date,cm_name,mkt_name,mp_price\n2023-12,Barley,Port,1\n2024-01,Barley,Port,1.1"
    )
    inputs = (
        create_df(spark, MACRO_PAGES, [macro_page(1, *rates)]),
        create_df(
            spark,
            CATALOG_DATASETS,
            [build.dataset(1, ("CSV", "file-1")), build.dataset(2)],
        ),
        create_df(spark, PRICE_FILES, [build.price_file(1, content)]),
        LOGICAL_DATE,
    )
    with stopping_at_commit(writes(SERVED_PRICES)), pytest.raises(Stopped):
        direct.run_month(store, *inputs)
    assert store.read(SERVED_PRICES).isEmpty()
    assert collect_sorted_rows(store.read(SERVED_RISK), "risk_score") == [(10,), (20,)]

    expected_risk = [
        (month("2023-01"), "XAB", 0, 50, 20),
        (month("2024-01"), "XAB", 50, 25, 40),
    ]
    assert direct.run_month(store, *inputs) == {"served_prices": 2, "served_risk": 1}
    assert collect_sorted_rows(store.read(SERVED_RISK)) == expected_risk
    assert direct.run_month(store, *inputs) == {
        "served_indicators": 2,
        "served_prices": 2,
        "served_risk": 3,
    }
    assert collect_sorted_rows(store.read(SERVED_RISK)) == expected_risk
    assert collect_rows(store.read(direct.DATASETS_WITHOUT_CSV)) == [(2, "XAB")]
    assert collect_rows(store.read(direct.KEPT_LINES)) == [("XAB", 2)]


def test_refresh_counts_late_rows_once_and_rewrites_only_affected_partitions(
    spark, store
):
    initial_rows = build.monthly_prices("2024-01", [1, 1])
    all_prices = create_df(
        spark,
        RAW_PRICES,
        [*initial_rows, price("2024-01", 3, market_name="Hill", ingested_at=LOADED_AT)],
    )
    refresh.refresh_price_mart(store, create_df(spark, RAW_PRICES, initial_rows))
    partitions_before = set(store.snapshot().folders(RUNNING_PRICES_MONTHLY))
    with stopping_at_commit(writes(RUNNING_PRICES_MONTHLY)), pytest.raises(Stopped):
        refresh.refresh_price_mart(store, all_prices)
    assert [refresh.refresh_price_mart(store, all_prices) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(
        store.read(RUNNING_PRICES_MONTHLY), "market_count", "avg_price_usd"
    ) == [(1, 1), (2, 2)]
    unchanged_partitions = partitions_before & set(
        store.snapshot().folders(RUNNING_PRICES_MONTHLY)
    )
    assert [Path(path).name for path in unchanged_partitions] == ["month=2024-02-01"]


def test_refresh_does_not_double_count_revised_price(spark, store):
    replace_table(
        store, RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-03", 1)])
    )
    refresh.refresh_price_mart(store, store.read(RAW_PRICES))
    revisions.merge_price_revisions(
        store, create_df(spark, PRICE_PAGES, [price_page(1, price_record(price=2))])
    )
    refresh.refresh_price_mart(store, store.read(RAW_PRICES))
    assert collect_rows(
        store.read(RUNNING_PRICES_MONTHLY), "market_count", "avg_price_local"
    ) == [(1, 2)]


def test_all_dashboard_panels_refresh_in_one_commit(spark, store):
    row_counts = dashboards.refresh_dashboards(
        store,
        build.prices(spark, build.monthly_prices("2024-09", [1, 1.1])),
        build.indicators(spark, [indicator(2023, 4), indicator(2024, 5)]),
        build.countries(spark, "XAB"),
        create_df(spark, API_REQUESTS, [build.request(1, "13:00:00", status_code=500)]),
        NOW,
    )
    assert store.latest().number == 1
    assert {name.split(".")[0] for name in row_counts} == {
        "prices",
        "inflation",
        "risk",
        "freshness",
        "service",
    }
    assert all(
        0 < row_count == dashboards.read_panel(store, name).count()
        for name, row_count in row_counts.items()
    )
    assert collect_rows(
        dashboards.read_panel(store, "risk.current"), "risk_score", "risk_level"
    ) == [(40, "medium")]
    assert collect_rows(dashboards.read_panel(store, "prices.last_load")) == [
        (datetime(2024, 10, 28),)
    ]
    assert collect_rows(dashboards.read_panel(store, "inflation.history"), "year") == [
        (2024,),
        (2023,),
    ]
    last_load_times = collect_rows(
        dashboards.read_panel(store, "freshness.sources"), "last_load"
    )
    assert last_load_times == [("2024-09-01 00:00",), ("2024-10-28 00:00",)]
