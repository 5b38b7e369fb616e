"""Tests for repeated job runs: timestamp-independent progress tracking, compaction, staged batches and saved files."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from leanseason import schemas
from leanseason.plans import (
    backfill,
    compaction,
    dashboards,
    ingest,
    queries,
    spellings,
    staged,
)
from leanseason.schemas import PRICE_PAGES, RAW_INDICATORS, RAW_PRICES
from leanseason.storage import layout
from leanseason.storage.store import Snapshot, Store
from leanseason.storage.writes import replace_table
from tests import build
from tests.build import at, create_df, indicator, price, price_page, price_record
from tests.compare import collect_rows, collect_sorted_rows
from tests.failures import Stopped, stopping_at_commit


def test_incremental_refresh_detects_revision_with_same_timestamp_as_previous_load(
    spark, tmp_path
):
    pages = [
        price_page(1, price_record(date="2024-02-01", price=9), price_record(price=2))
    ]
    data_dir = str(
        build.create_data_dir(
            tmp_path / "raw",
            {RAW_PRICES: build.monthly_prices("2024-01", [1, 1]), PRICE_PAGES: pages},
        )
    )
    mart_store = Store(spark, str(tmp_path / "marts"))
    january_files = set()
    for job, expected_means in (
        (queries.ingest_prices_monthly, [1, 1, 2]),
        (queries.upsert_price_revisions, [1, 9, 2]),
    ):
        job(spark, data_dir, output=data_dir)
        mart_df = queries.refresh_price_mart_incrementally(
            spark, data_dir, output=mart_store.folder.uri
        )
        assert [
            mean
            for _, mean in collect_sorted_rows(mart_df, "period", "avg_price_local")
        ] == expected_means
        january_files |= {path for path in mart_df.inputFiles() if "2024-01-01" in path}
    assert len(january_files) == 1


def test_backfill_loads_late_page_for_already_loaded_day(spark, store):
    all_pages = [
        price_page(1, price_record()),
        price_page(2, price_record(), price_record(cmName="Yam")),
    ]
    for pages in (all_pages[:1], all_pages, all_pages):
        batches_df = backfill.backfill_prices(
            store, create_df(spark, PRICE_PAGES, pages)
        )
    assert collect_rows(batches_df) == [(date(2024, 12, 1), 3, 2, 1)]
    assert (store.read(RAW_PRICES).count(), store.latest().number) == (2, 2)


def test_monthly_load_does_not_cache_valid_records_outside_window(spark, store):
    pages_df = create_df(
        spark,
        PRICE_PAGES,
        [price_page(1, price_record(date="2010-01-01"), price_record(), None)],
    )
    with mock.patch.object(ingest, "cached", wraps=ingest.cached) as cache_spy:
        ingest.load_month(store, ingest.PRICES, pages_df, date(2024, 12, 1))
    assert collect_sorted_rows(cache_spy.call_args.args[0], "position") == [(1,), (2,)]


def test_dashboard_refresh_reads_consistent_snapshot_during_concurrent_commit(
    spark, tmp_path
):
    store = Store(spark, str(build.create_data_dir(tmp_path, {})))
    original_read = Snapshot.read

    def replace_raw_tables(value):
        with store.transaction() as transaction:
            transaction.replace(
                RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-01", value)])
            )
            transaction.replace(
                RAW_INDICATORS,
                create_df(spark, RAW_INDICATORS, [indicator(2024, value)]),
            )

    def read_with_concurrent_commit(snapshot, table):
        replace_raw_tables(2)
        return original_read(snapshot, table)

    replace_raw_tables(1)
    mock_refresh = mock.Mock(return_value={"prices.panel": 1})
    with mock.patch.object(Snapshot, "read", read_with_concurrent_commit):
        with mock.patch.object(dashboards, "refresh_dashboards", mock_refresh):
            queries.dashboard_refresh(spark, str(tmp_path))
    _, prices_df, indicators_df, *_ = mock_refresh.call_args.args
    assert (
        collect_rows(prices_df, "price_usd")
        == collect_rows(indicators_df, "indicator_value")
        == [(1,)]
    )


def test_compaction_recovers_from_failure_sorts_within_files_and_is_idempotent(
    spark, tmp_path
):
    keys = [("XBE", "Barley"), ("XAB", "yam"), ("XAB", "Yam"), ("XAB", "Barley")]
    ingest_times = [at(f"2024-0{2 + n // 2}-15") for n in range(4)]
    rows = [
        price("2024-01", 1, country_code=code, commodity=commodity, ingested_at=ts)
        for (code, commodity), ts in zip(keys, ingest_times)
    ]
    data_dir = str(build.create_data_dir(tmp_path / "data", {RAW_PRICES: rows}))
    output_dir = str(tmp_path / "store")
    with stopping_at_commit(
        lambda transaction: len(transaction.new_folders.get(RAW_PRICES.name, ())) == 1
    ), pytest.raises(Stopped):
        queries.compact_raw_tables(spark, data_dir, output=output_dir)
    report_df = queries.compact_raw_tables(spark, data_dir, output=output_dir)
    assert collect_rows(report_df) == [("prices", date(2024, 1, 1), 2, 4, 2, 4, 2, 1)]
    (file_uri,) = Store(spark, output_dir).read(RAW_PRICES).inputFiles()
    stored_rows = pq.ParquetFile(file_uri.removeprefix("file://")).read().to_pylist()
    assert [(row["country_code"], row["commodity"]) for row in stored_rows] == sorted(
        keys
    )
    queries.compact_raw_tables(spark, data_dir, output=output_dir)
    assert Store(spark, output_dir).read(RAW_PRICES).inputFiles() == [file_uri]


def test_compaction_counts_files_not_folders(spark, store, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_ROWS", 100)
    rows_per_month = {"2024-01": 90, "2024-02": 150, "2024-03": 400}
    prices_df = create_df(
        spark,
        RAW_PRICES,
        [
            price(m, 1, market_name=str(n))
            for m in rows_per_month
            for n in range(rows_per_month[m])
        ],
    )
    original_arrange = layout.arrange
    with mock.patch.object(
        layout,
        "arrange",
        lambda *args: original_arrange(*args).repartition(3, "market_name"),
    ):
        replace_table(store, RAW_PRICES, prices_df)
    report_df = compaction.compact_raw_table(store, RAW_PRICES, "price_local")
    small, medium, large = collect_sorted_rows(
        report_df, "row_count", "files_before", "files_after"
    )
    assert (small, large) == ((90, 3, 1), (400, 3, 3)) and medium in (
        (150, 3, 1),
        (150, 3, 2),
    )
    compaction.compact_raw_table(store, RAW_PRICES, "price_local")
    assert store.latest().number == 2 and collect_sorted_rows(
        store.read(RAW_PRICES)
    ) == collect_sorted_rows(prices_df)


def test_invalid_row_rejects_only_its_own_batch(spark, store):
    replace_table(
        store, RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-01", 1)])
    )
    batches = {
        1: [
            price("2024-02", 2),
            price("2024-01", 1e8, unit=None),
            price("2024-03", 1, time=at("2024-03-02")),
        ],
        3: [price("2024-02", 4), price("2024-02", 5, market_name="é" * 100)],
        2: [price("2024-02", None), price("2024-02", 3), price("2024-01", 3)],
    }
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch_rows in batches.items()
        for row in batch_rows
    ]
    staged_df = create_df(
        spark,
        schemas.STAGED_PRICES,
        [row | {"row_id": n} for n, row in enumerate(rows)],
    )
    expected = [
        (1, "refused", 3, 2, 0, 0),
        (2, "committed", 3, 0, 1, 2),
        (3, "committed", 2, 0, 1, 1),
    ]
    assert collect_sorted_rows(staged.load_batches(store, staged_df)) == expected
    assert collect_sorted_rows(
        store.read(staged.INVALID_ROWS), "row_id", "constraints"
    ) == [
        (1, ("unit_not_null", "price_local_range", "price_usd_range")),
        (2, ("time_starts_month",)),
    ]
    assert collect_rows(staged.load_batches(store, staged_df), "inserted") == [(0,)] * 3
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_local") == [
        (None,),
        (1,),
        (5,),
    ]
    staged.load_batches(
        store, create_df(spark, schemas.STAGED_PRICES, [{"row_id": 20, "batch_id": 4}])
    )
    assert collect_sorted_rows(store.read(staged.INVALID_ROWS), "row_id") == [
        (1,),
        (2,),
        (20,),
    ]


def test_harmonise_standardises_spellings_reports_counts_and_is_idempotent(
    spark, store
):
    rows = [
        price(
            "2024-01",
            1,
            market_name="épi ",
            commodity="yam",
            ingested_at=at("2024-01-02"),
        )
    ]
    rows += build.monthly_prices("2024-01", [2, 3], market_name="Épi", commodity="Yam")
    rows += [price("2024-01", 4, market_name="Epi")]
    markets_df = create_df(
        spark,
        schemas.MARKETS,
        [
            build.market(n, 0, 0, market_name=name)
            for n, name in ((1, "Épi"), (2, "ÉPI"))
        ],
    )
    assert list(
        spellings.harmonise(
            store, create_df(spark, RAW_PRICES, rows), markets_df
        ).values()
    ) == [3, 2, 1, 1]
    harmonised_df = store.read(spellings.HARMONISED_PRICES)
    assert collect_sorted_rows(
        harmonised_df, "price_local", "market_name", "commodity", "market_id", "renamed"
    ) == [
        (1, "Épi", "Yam", 1, True),
        (3, "Épi", "Yam", 1, False),
        (4, "Epi", "Barley", None, False),
    ]
    assert list(
        spellings.harmonise(
            store, harmonised_df.select(*RAW_PRICES.columns), markets_df
        ).values()
    ) == [3, 0, 1, 0]


def test_monthly_loads_from_saved_files_are_idempotent(spark, tmp_path):
    page = price_page(1, price_record(), price_record(), None)
    csv_content = "﻿date,cm_name,mkt_name,price\n2024-01,É,P,1"
    tables = {
        PRICE_PAGES: [page, price_page(2, payload=""), price_page(3, payload=None)],
        schemas.PRICE_FILES: [
            build.price_file(4, csv_content),
            build.price_file(5, csv_content),
        ],
        schemas.CATALOG_DATASETS: [build.dataset(1, ("CSV", "file-4"))],
    }
    data_dir = str(build.create_data_dir(tmp_path / "data", tables))
    output_dir = tmp_path / "out"
    load_summary = collect_sorted_rows(
        queries.load_saved_files(spark, data_dir, output=str(output_dir)).drop("source")
    )
    assert load_summary == [
        (1, len(page["payload"]), 2, 1),
        (2, 0, 0, 0),
        (4, 45, 1, 1),
        (5, 45, 1, 0),
    ]
    (saved_dir,) = output_dir.glob("saved-*")
    assert Path(saved_dir, "price_files/4.csv").read_bytes() == csv_content.encode()

    empty_data_dir = str(build.create_data_dir(tmp_path / "bare", {}))
    rerun_df = queries.load_saved_files(
        spark, empty_data_dir, saved=str(saved_dir), output=str(output_dir)
    )
    assert collect_sorted_rows(rerun_df, "source_id", "kept", "loaded") == [
        (1, 2, 0),
        (2, 0, 0),
        (4, 1, 0),
        (5, 1, 0),
    ]
    store = Store(spark, str(output_dir))
    assert (
        store.read(RAW_PRICES).count(),
        store.read(schemas.SERVED_PRICES).count(),
    ) == (1, 1)
    assert collect_sorted_rows(store.read(ingest.PRICES.quarantine), "page_id") == [
        (1,),
        (2,),
    ]
