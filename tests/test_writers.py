"""Test concurrent writes to one store. Each writer has its own Store instance, so they share only the files."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from leanseason import schemas
from leanseason.defaults import LOADED_AT, LOGICAL_DATE
from leanseason.plans import sql as plans_sql
from leanseason.plans import staged
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES, SERVED_PRICES
from leanseason.sources import price_pages
from leanseason.sources.tables import read_tables
from leanseason.storage.catalog import Namespace
from leanseason.storage.store import ConcurrentWriteError, Store
from leanseason.storage.writes import compact, insert_new, seed_table, upsert
from leanseason.streaming import queries, runner, shared_store, sql
from tests.build import (
    create_data_dir,
    create_df,
    price,
    price_page,
    price_record,
    served_price,
)
from tests.compare import assert_matches_sql, connect, collect_rows, collect_sorted_rows
from tests.failures import Stopped, overtaken_once, stopping_at_commit, writes
from tests.metrics import collect_plan_metric


def insert(store, table, *rows):
    writer_store = Store(store.spark, store.folder.uri)
    return writer_store.run(
        lambda transaction: insert_new(
            transaction, table, create_df(store.spark, table, rows)
        )
    )


def test_concurrent_commits_lose_no_updates(spark, store):
    def increment_counter(_):
        writer_store = Store(spark, store.folder.uri)
        for _ in range(10):
            writer_store.run(
                lambda transaction: transaction.set_mark(
                    "count", str(int(transaction.mark("count") or 0) + 1)
                )
            )

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(increment_counter, range(6)))
    assert (store.snapshot().mark("count"), store.latest().number) == ("60", 60)


def test_concurrent_inserts_skip_duplicate_keys_and_commit_disjoint_keys_without_retry(
    spark, store
):
    insert(store, RAW_PRICES, price("2024-01", 1))
    with overtaken_once(lambda: insert(store, RAW_PRICES, price("2024-02", 2))):
        assert insert(store, RAW_PRICES, price("2024-02", 9), price("2024-03", 3)) == 1
    with store.transaction() as pending_transaction:
        insert_new(
            pending_transaction,
            RAW_PRICES,
            create_df(spark, RAW_PRICES, [price("2024-03", 4, market_name="Hill")]),
        )
        insert(
            store,
            RAW_PRICES,
            price("2024-03", 5, market_name="Lake"),
            price("2024-06", 6),
        )
        compact(Store(spark, store.folder.uri), RAW_PRICES, max_folders=1)
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_usd") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_upsert_preserves_concurrent_insert_into_same_month(spark, store):
    insert(store, RAW_PRICES, price("2024-01", 1))
    updates_df = create_df(spark, RAW_PRICES, [price("2024-01", 3)])
    with overtaken_once(
        lambda: insert(store, RAW_PRICES, price("2024-01", 2, market_name="Hill"))
    ):
        store.run(lambda transaction: upsert(transaction, RAW_PRICES, updates_df))
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_usd") == [(2,), (3,)]


def test_existing_view_reflects_concurrent_writes_from_two_applications(
    spark, store, tmp_path
):
    staged_row = price("2024-02", 2) | {"row_id": 1, "batch_id": 1}
    data_dir = create_data_dir(tmp_path / "data", {schemas.STAGED_PRICES: [staged_row]})
    options = "--data", data_dir, "--output", store.folder.uri, "--cores", "2"
    command = [sys.executable, "-m", "leanseason", "load_staged_prices", *options]
    project_root = Path(__file__).parents[1]
    views = Namespace(spark, "two_applications", str(tmp_path))
    views.publish_stored(RAW_PRICES, store)
    insert(store, RAW_PRICES, price("2024-01", 1))
    with overtaken_once(
        lambda: subprocess.run(
            command, cwd=project_root, check=True, capture_output=True, timeout=600
        )
    ):
        assert insert(store, RAW_PRICES, price("2024-02", 9), price("2024-03", 3)) == 1
    assert collect_sorted_rows(views.read("raw_prices"), "price_usd") == [
        (1,),
        (2,),
        (3,),
    ]


def test_concurrent_initial_inserts_into_unpartitioned_table_conflict(spark, store):
    with (
        pytest.raises(ConcurrentWriteError),
        store.transaction() as pending_transaction,
    ):
        insert_new(
            pending_transaction,
            SERVED_PRICES,
            create_df(spark, SERVED_PRICES, [served_price("2024-01")]),
        )
        insert(store, SERVED_PRICES, served_price("2024-01"))


def test_seed_table_does_not_overwrite_concurrent_insert(spark, store):
    with overtaken_once(lambda: insert(store, RAW_PRICES, price("2024-02", 2))):
        seed_table(
            store, RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-01", 1)])
        )
    assert collect_sorted_rows(store.read(RAW_PRICES), "price_usd") == [(2,)]


def test_concurrent_load_recovers_from_writer_failure_without_data_loss_or_duplicates(
    spark, store, data_root
):
    data_dir = data_root / "sf0.001"
    inputs = read_tables(
        spark,
        str(data_dir),
        schemas.PRICE_PAGES,
        schemas.STAGED_PRICES,
        schemas.MACRO_PAGES,
    )
    prices, indicators = read_tables(spark, str(data_dir), RAW_PRICES, RAW_INDICATORS)
    seed_table(store, RAW_PRICES, prices)
    seed_table(store, RAW_INDICATORS, indicators)

    def run_writers():
        reports = shared_store.load_concurrently(
            store.folder.uri, *inputs, LOGICAL_DATE, LOADED_AT
        )
        return {report.writer: report for report in reports}

    with stopping_at_commit(writes(staged.INVALID_ROWS)), pytest.raises(Stopped):
        run_writers()
    _, streamed_count = shared_store.get_ingest_totals(store.snapshot())
    assert store.read(RAW_PRICES).count() == prices.count() + streamed_count
    reports = run_writers()
    assert (
        reports["stream"].inserted
        == reports["indicators"].inserted
        == 0
        < min(streamed_count, reports["staged"].inserted)
    )

    actual_rows = collect_sorted_rows(
        shared_store.with_origin(
            store.read(RAW_PRICES).drop("ingested_at"), prices, *inputs[:2]
        )
    )
    possible_rows = set(connect(data_dir).sql(sql.POSSIBLE_SHARED_PRICES).fetchall())
    assert set(actual_rows) <= possible_rows and [
        row[:4] for row in actual_rows
    ] == sorted({row[:4] for row in possible_rows})
    assert (
        len(actual_rows) == prices.count() + streamed_count + reports["staged"].inserted
    )
    assert_matches_sql(
        store.read(RAW_INDICATORS), plans_sql.INGEST_MACRO_MONTHLY, data_dir
    )


def test_origin_tagging_shuffles_only_inserted_rows(spark, tmp_path):
    existing_rows = [price("2024-03", 1, market_name=str(n)) for n in range(2000)]
    staged_rows = [
        price("2024-03", 2, market_name=name) | {"row_id": n, "batch_id": 1}
        for n, name in enumerate("1BC")
    ]
    page = price_page(1, *(price_record(mktName=name) for name in "1AB"))
    tables = {
        RAW_PRICES: existing_rows,
        schemas.STAGED_PRICES: staged_rows,
        schemas.PRICE_PAGES: [page],
    }
    result_df = queries.load_with_concurrent_writers(
        spark, str(create_data_dir(tmp_path, tables))
    )
    assert collect_plan_metric(result_df, "Exchange", "shuffleRecordsWritten") < 50
    expected = {str(n): "stored" for n in range(2000)} | {
        "A": "stream",
        "B": "both",
        "C": "staged",
    }
    assert collect_sorted_rows(result_df, "market_name", "origin") == sorted(
        expected.items()
    )


def build_edge_case_inputs(data_dir):
    """Write duplicate rows and IDs, null keys, an empty page and a rejected batch; return the path and expected origin counts."""
    existing_rows = [
        price("2024-03", 1, market_name=name) for name in ("Old", "Old", None)
    ]
    batch_ids = {"Old": 1, "Both": 1, "Staged": 1, "Stream": 2, None: 2}
    staged_rows = [
        price("2024-03", 2, market_name=name, row_id=1, batch_id=batch_id)
        for name, batch_id in batch_ids.items()
    ]
    pages = [
        price_page(
            1, *(price_record(mktName=name) for name in ("Old", "Both", "Both", None))
        ),
        price_page(1, payload=None),
        price_page(2, price_record(mktName="Stream")),
        price_page(2, price_record(mktName="Nowhere"), country_code=None),
    ]
    origins = [("Old", "stored")] * 2 + [
        ("Both", "both"),
        ("Staged", "staged"),
        ("Stream", "stream"),
    ]
    tables = {
        RAW_PRICES: existing_rows,
        schemas.STAGED_PRICES: staged_rows,
        schemas.PRICE_PAGES: pages,
    }
    return str(create_data_dir(data_dir, tables)), Counter(
        [*origins, (None, None), ("Nowhere", None)]
    )


def test_origin_tagging_does_not_rescan_inputs_or_recount_batches(spark, tmp_path):
    data_dir, expected = build_edge_case_inputs(tmp_path)
    with mock.patch.object(
        shared_store, "tally_batches", wraps=staged.tally_batches
    ) as tally_spy:
        result_df = queries.load_with_concurrent_writers(spark, data_dir)
    assert Counter(collect_rows(result_df, "market_name", "origin")) == expected
    assert not {"raw_prices.parquet", "price_pages.parquet"} & {
        Path(file).name for file in result_df.inputFiles()
    }
    assert not tally_spy.called


def test_compaction_preserves_origin_of_existing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 1)
    data_dir, expected = build_edge_case_inputs(tmp_path)
    assert (
        Counter(
            collect_rows(
                queries.load_with_concurrent_writers(spark, data_dir),
                "market_name",
                "origin",
            )
        )
        == expected
    )


def test_resumed_run_tags_origins_of_earlier_batches(spark, store, tmp_path):
    data_dir, expected = build_edge_case_inputs(tmp_path / "data")
    with stopping_at_commit(
        lambda transaction: transaction.new_marks.get("price_ingest") == "1"
    ):
        with pytest.raises(StreamingQueryException):
            queries.load_with_concurrent_writers(
                spark, data_dir, output=store.folder.uri
            )
    result_df = queries.load_with_concurrent_writers(
        spark, data_dir, output=store.folder.uri
    )
    assert Counter(collect_rows(result_df, "market_name", "origin")) == expected


def test_price_micro_batch_is_parsed_once_despite_write_conflict(
    spark, store, tmp_path
):
    page = price_page(1, price_record(), price_record(mktName="Hill"))
    data_dir = create_data_dir(tmp_path / "data", {schemas.PRICE_PAGES: [page]})
    with (
        mock.patch.object(
            price_pages, "explode_records", wraps=price_pages.explode_records
        ) as explode_spy,
        overtaken_once(
            lambda: insert(store, RAW_PRICES, price("2024-03", 2)),
            lambda transaction: RAW_PRICES in transaction.appended,
        ),
    ):
        queries.stream_price_ingest(spark, str(data_dir), output=store.folder.uri)
    assert explode_spy.call_count == 1
    assert collect_sorted_rows(
        store.read(RAW_PRICES), "market_name", "price_local"
    ) == [("Hill", 350), ("Port", 2)]
