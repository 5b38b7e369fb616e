"""Test streaming and batch ingestion of the page files saved by a fetcher."""

from __future__ import annotations

import json
import os
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from leanseason.operators.merge import unseen
from leanseason.plans.ingest import PRICES
from leanseason.plans.saved_files import load_pages
from leanseason.schemas import MACRO_PAGES, PRICE_PAGES, RAW_PRICES
from leanseason.sources.landing import read_saved_files, save_with_metadata
from leanseason.sources.saved_stream import SavedFilesReader
from leanseason.storage.store import Store
from leanseason.streaming.runner import run_available_now, start
from leanseason.streaming.saved_pages import file_registry_table, saved_page_ingest
from tests.build import at, create_df, macro_page, price_page, price_record
from tests.compare import collect_sorted_rows
from tests.failures import stopping_at_commit, writes


def fetch(landing_dir: Path, page_id: int, payload: str) -> None:
    """Write a page file atomically, as a fetcher does. Higher page IDs get older modification times."""
    path = (
        landing_dir
        / f"country_code=X%2F+/fetch_id={page_id // 2}/page_no=1/{page_id}.json"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.with_suffix(".json.part").write_text(payload)
    os.utime(path.with_suffix(".json.part").rename(path), (0, 1e9 - page_id * 1e7))


def test_restarted_stream_matches_batch_load(spark, store, tmp_path):
    landing_dir = tmp_path / "saved pages"
    job = saved_page_ingest(PRICES, at("2024-12-04"))
    first, second = (
        price_page(0, price_record(price=n), price_record(cmName=str(n)), None)[
            "payload"
        ]
        for n in (1, 2)
    )
    query = start(job, store, str(landing_dir), every="100 milliseconds")
    fetch(landing_dir, 1, first)
    fetch(landing_dir, 2, "")
    query.processAllAvailable()
    with stopping_at_commit(writes(RAW_PRICES)), pytest.raises(StreamingQueryException):
        fetch(landing_dir, 10, second)
        query.awaitTermination(300)
    # Add a file with duplicate content and a synthetic error page that arrives out of order.
    fetch(landing_dir, 11, second)
    fetch(landing_dir, 5, "<html>")
    run_available_now(job, store, str(landing_dir))

    registry = collect_sorted_rows(store.read(file_registry_table(PRICES)))
    size = len(first)
    assert registry == [
        (1, size, 2, 1, 2),
        (2, 0, 0, 1, 0),
        (5, 6, 0, 1, 0),
        (10, size, 2, 1, 1),
        (11, size, 2, 1, 0),
    ]
    batch_store = Store(spark, str(tmp_path / "at once"))
    pages = read_saved_files(spark, str(landing_dir), PRICE_PAGES)
    assert (
        collect_sorted_rows(
            batch_store.run(
                lambda transaction: load_pages(
                    transaction, PRICES, pages, at("2024-12-04")
                )
            )
        )
        == registry
    )
    for table in (RAW_PRICES, PRICES.quarantine):
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            batch_store.read(table)
        )
    assert {
        (row[0].date(), row[1]) for row in collect_sorted_rows(store.read(RAW_PRICES))
    } == {(date(2024, 3, 1), "X/+")}


def load_batch(store: Store, *pages: dict) -> None:
    batch = create_df(store.spark, PRICE_PAGES, pages)
    store.run(lambda transaction: saved_page_ingest(PRICES).apply(transaction, batch))


def test_new_files_are_appended_to_quarantine_and_registry_without_a_join(store):
    load_batch(store, price_page(1, price_record(), None))
    with mock.patch("leanseason.storage.writes.unseen", wraps=unseen) as anti_join_spy:
        load_batch(
            store, price_page(2, price_record(), None), price_page(3, payload="")
        )
    assert [call.args[2] for call in anti_join_spy.call_args_list] == [RAW_PRICES.key]
    assert collect_sorted_rows(
        store.read(PRICES.quarantine), "page_id", "position"
    ) == [(1, 1), (2, 1), (3, -1)]
    assert collect_sorted_rows(
        store.read(file_registry_table(PRICES)).drop("size_bytes")
    ) == [(1, 1, 1, 1), (2, 1, 1, 0), (3, 0, 1, 0)]


def test_redelivered_page_is_recorded_once_across_empty_and_malformed_batches(store):
    redelivered_page = price_page(5, price_record(date="never"))
    load_batch(store, redelivered_page)
    load_batch(store)
    load_batch(store, price_page(None, payload=None))
    load_batch(
        store,
        price_page(4, None),
        redelivered_page,
        *[price_page(6, payload=None)] * 2,
        price_page(7),
    )
    quarantined = collect_sorted_rows(
        store.read(PRICES.quarantine).fillna(0), "page_id", "position"
    )
    assert quarantined == [(0, -1), (4, 0), (5, 0), (6, -1), (6, -1)]
    registered = collect_sorted_rows(
        store.read(file_registry_table(PRICES)), "page_id", "rejected"
    )
    assert registered == [(0, 1), (4, 1), (5, 1), (6, 2), (7, 0)]


def test_files_saved_with_metadata_round_trip(spark, tmp_path):
    rows = [
        macro_page(
            -1, indicator_name='é/="' * 200, fetched_at=at("2024-12-01T01:02:03.456789")
        )
    ]
    rows += [
        macro_page(2, payload="", indicator_code=""),
        macro_page(2**62, payload="\N{BYTE ORDER MARK}a\r\n"),
    ]
    pages = create_df(spark, MACRO_PAGES, rows)
    save_with_metadata(pages, str(tmp_path), MACRO_PAGES)
    assert collect_sorted_rows(
        read_saved_files(spark, str(tmp_path), MACRO_PAGES)
    ) == collect_sorted_rows(pages)


def test_offset_stores_id_ranges_that_allow_replanning_a_batch(tmp_path):
    for page_id in [*range(1000), *range(1001, 1100)]:
        (tmp_path / f"{page_id}.json").touch()
    end_offset = SavedFilesReader(f"file:{tmp_path}", tasks=4).latestOffset()
    assert end_offset == {"edges": [0, 1000, 1001, 1100]}
    (tmp_path / "1000.json").touch()
    partitions = SavedFilesReader(f"file:{tmp_path}", tasks=4).partitions(
        {"edges": [0, 990]}, end_offset
    )
    planned_ids = [
        int(Path(path).stem) for partition in partitions for path in partition.value
    ]
    assert len(partitions) == 4 and planned_ids == [
        *range(990, 1000),
        *range(1001, 1100),
    ]
    with pytest.raises(FileNotFoundError, match="File 1100"):
        SavedFilesReader(f"file:{tmp_path}", tasks=4).partitions(
            end_offset, {"edges": [0, 1101]}
        )
    fetch(tmp_path, 7, "")
    with pytest.raises(ValueError, match="same number"):
        SavedFilesReader(f"file:{tmp_path}", tasks=4).latestOffset()


def test_sparse_page_ids_share_directories_and_keep_offset_compact(spark, tmp_path):
    page_ids = [10**11 + n * 400_000 for n in range(1500)]
    save_with_metadata(
        create_df(spark, PRICE_PAGES, map(price_page, page_ids)),
        str(tmp_path),
        PRICE_PAGES,
    )
    assert len(os.listdir(tmp_path)) < 300
    fetch(tmp_path / "_archive", 1, "")
    reader = SavedFilesReader(f"file:{tmp_path}", tasks=4)
    offsets = [reader.initialOffset(), reader.latestOffset()]
    assert (
        len(json.dumps(offsets[1])) < 4 * len(page_ids)
        and reader.latestOffset() == offsets[1]
    )
    fetch(tmp_path, 7, "")
    offsets.append(reader.latestOffset())
    for start_offset, end_offset, expected in zip(
        offsets, offsets[1:], (page_ids, [7])
    ):
        partitions = SavedFilesReader(f"file:{tmp_path}", tasks=4).partitions(
            start_offset, end_offset
        )
        assert [
            int(Path(path).stem) for partition in partitions for path in partition.value
        ] == expected
