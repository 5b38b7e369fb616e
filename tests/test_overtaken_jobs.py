"""Test that jobs finish after a concurrent commit without losing its rows or overwriting them with stale data."""

from __future__ import annotations

from contextlib import contextmanager
from unittest import mock

import pytest

from leanseason.defaults import LOGICAL_DATE
from leanseason.marts.prices import PRICES_MONTHLY, RUNNING_PRICES_MONTHLY, price_mart
from leanseason.plans import direct, queries, report_tables, snapshots, spellings, sync
from leanseason.schemas import (
    CATALOG_DATASETS,
    MACRO_PAGES,
    PRICE_FILES,
    RAW_INDICATORS,
    RAW_PRICES,
    SERVED_INDICATORS,
    SERVED_PRICES,
)
from leanseason.storage.store import Store
from leanseason.storage.writes import replace_table, upsert
from tests import build
from tests.build import create_df, month, price
from tests.compare import collect_sorted_rows
from tests.failures import overtaken_once, writes


def upsert_served_prices(store, period):
    df = create_df(store.spark, SERVED_PRICES, [build.served_price(period)])
    Store(store.spark, store.folder.uri).run(
        lambda transaction: upsert(transaction, SERVED_PRICES, df)
    )


def read_served_prices(store):
    return collect_sorted_rows(store.read(SERVED_PRICES), "period", "avg_price_local")


def build_price_mart(marts, value):
    replace_table(
        marts,
        PRICES_MONTHLY,
        price_mart(build.prices(marts.spark, [price("2024-01", value)])),
    )


def test_direct_jobs_retry_merge_on_conflict_without_reparsing(spark, store):
    def create_pages(year, value):
        return create_df(
            spark,
            MACRO_PAGES,
            [build.macro_page(1, build.macro_record(date=year, value=value))],
        )

    files = create_df(
        spark,
        PRICE_FILES,
        [build.price_file(1, "date,cm_name,mkt_name,mp_price\n2024-01,Barley,Port,5")],
    )
    datasets = create_df(spark, CATALOG_DATASETS, [build.dataset(1, ("CSV", "file-1"))])
    with (
        overtaken_once(
            lambda: direct.run_indicator_job(store, create_pages("2022", 2), 2024),
            writes(SERVED_INDICATORS),
        ),
        overtaken_once(
            lambda: upsert_served_prices(store, "2024-02"), writes(SERVED_PRICES)
        ),
        mock.patch.object(
            direct, "picked_lines", wraps=direct.picked_lines
        ) as parse_spy,
    ):
        upserted = direct.run_month(
            store, create_pages("2023", 3), datasets, files, LOGICAL_DATE
        )
    assert collect_sorted_rows(store.read(SERVED_INDICATORS), "indicator_value") == [
        (2,),
        (3,),
    ]
    assert read_served_prices(store) == [(month("2024-01"), 5), (month("2024-02"), 1)]
    assert (
        upserted[SERVED_INDICATORS.name],
        upserted[SERVED_PRICES.name],
        parse_spy.call_count,
    ) == (1, 1, 1)


def test_sync_preserves_concurrently_upserted_rows(spark, store, tmp_path):
    marts = Store(spark, str(tmp_path / "marts"))
    build_price_mart(marts, 5)
    with overtaken_once(lambda: upsert_served_prices(store, "2024-02")):
        assert sync.sync(marts, store)[0].synced == 1
    assert read_served_prices(store) == [(month("2024-01"), 5), (month("2024-02"), 1)]


def test_stale_sync_does_not_overwrite_newer_build(spark, store, tmp_path):
    marts = Store(spark, str(tmp_path / "marts"))
    build_price_mart(marts, 5)

    def rebuild_and_sync():
        build_price_mart(marts, 7)
        sync.sync(marts, store)

    with overtaken_once(rebuild_and_sync):
        assert sync.sync(marts, store)[0].synced == 0
    assert read_served_prices(store) == [(month("2024-01"), 7)]


@contextmanager
def overtaken_before_it_writes(rival):
    """Run the concurrent writer ``rival`` after a job has read its inputs, just before its first transaction opens."""
    original_transaction = Store.transaction
    pending_writers = [rival]

    def patched_transaction(*args):
        if pending_writers:
            pending_writers.pop()()
        return original_transaction(*args)

    with mock.patch.object(Store, "transaction", patched_transaction):
        yield


@pytest.mark.parametrize(
    ("job", "written", "overtaken"),
    [
        (
            queries.refresh_price_mart_incrementally,
            RUNNING_PRICES_MONTHLY.name,
            overtaken_once,
        ),
        (
            queries.harmonise_price_names,
            spellings.HARMONISED_PRICES.name,
            overtaken_before_it_writes,
        ),
        (
            queries.ordered_report_tables,
            report_tables.REPORT_LINES.name,
            overtaken_once,
        ),
        (
            queries.dashboard_refresh,
            "prices.commodity_prices",
            overtaken_before_it_writes,
        ),
    ],
)
def test_stale_rebuild_does_not_overwrite_rebuild_from_newer_data(
    spark, store, tmp_path, job, written, overtaken
):
    data_dir = str(
        build.create_data_dir(tmp_path / "data", {RAW_PRICES: [price("2024-01", 5)]})
    )

    def reload_and_rebuild():
        replace_table(
            Store(spark, data_dir),
            RAW_PRICES,
            create_df(spark, RAW_PRICES, [price("2024-01", 777)]),
        )
        job(spark, data_dir, output=store.folder.uri)

    with overtaken(reload_and_rebuild):
        job(spark, data_dir, output=store.folder.uri)
    df = spark.read.parquet(
        *(
            f"{store.folder.uri}/{written}/{name}"
            for name in store.latest().folders[written]
        )
    )
    values = {value for row in df.collect() for value in row}
    assert 777 in values and 5 not in values


def test_concurrent_snapshots_of_same_day_finish_without_duplicate_versions(
    spark, store, tmp_path
):
    data_dir = str(
        build.create_data_dir(
            tmp_path / "data", {RAW_INDICATORS: [build.indicator(2023, 4)]}
        )
    )

    def take_snapshot():
        queries.indicator_history_snapshot(
            spark, data_dir, [LOGICAL_DATE], store.folder.uri
        )

    with overtaken_once(take_snapshot):
        take_snapshot()
    assert collect_sorted_rows(snapshots.read_history(store), "indicator_value") == [
        (4,)
    ]
