"""Tests for the streaming jobs, covering restarts, reprocessed batches and out-of-order data."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from leanseason.marts.prices import RUNNING_PRICES_MONTHLY
from leanseason.plans.ingest import PRICES
from leanseason.registry import named_queries
from leanseason.schemas import (
    API_REQUESTS,
    INDICATOR_EDITS,
    MACRO_PAGES,
    PRICE_PAGES,
    RAW_INDICATORS,
    RAW_PRICES,
)
from leanseason.storage.store import Store
from leanseason.streaming import indicators, prices, requests, runner, sql
from leanseason.streaming.replay import replay
from leanseason.streaming.runner import StreamJob, run_available_now
from tests import build
from tests.build import (
    edit,
    create_df,
    macro_page,
    macro_record,
    month,
    price,
    price_page,
    price_record,
    request,
)
from tests.compare import assert_matches_sql, collect_rows, collect_sorted_rows
from tests.failures import stopping_at_commit, writes


@pytest.fixture
def feed(store, tmp_path):
    """Return a function that writes each batch to a landing file and runs the job to completion after each write."""
    file_ids = count()

    def run_batches(job, *batches):
        for rows in batches:
            build.write_rows(
                tmp_path / "landing" / f"{next(file_ids)}.parquet", job.source, rows
            )
            run_available_now(job, store, str(tmp_path / "landing"))

    return run_batches


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_is_applied_exactly_once_after_failure(store, feed, after_commit):
    job = prices.price_mart_upkeep()
    feed(job, [price("2024-01", 1)])
    with stopping_at_commit(
        writes(RUNNING_PRICES_MONTHLY), after_commit
    ), pytest.raises(StreamingQueryException):
        feed(job, [price("2024-01", 2, market_name="Hill")])
    feed(job, [price("2024-01", 6, market_name="Lake")])
    assert collect_rows(
        store.read(RUNNING_PRICES_MONTHLY), "market_count", "avg_price_usd"
    ) == [(3, 3)]


def test_batches_run_with_aqe_enabled_to_split_large_partitions(feed):
    aqe_settings = []

    def record_aqe_setting(transaction, batch_df):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    feed(StreamJob("probe", RAW_PRICES, record_aqe_setting), [price("2024-01", 1)])
    assert aqe_settings == ["true"]


def test_price_ingest_inserts_new_keys_and_quarantines_invalid_pages(store, feed):
    second_batch = [
        price_page(2, price_record(price=2), price_record(price=3, cmName="Yam")),
        price_page(3, payload=""),
    ]
    feed(prices.price_ingest(), [price_page(1, price_record(price=1))], second_batch)
    assert collect_sorted_rows(store.read(RAW_PRICES), "commodity", "price_local") == [
        ("Barley", 1),
        ("Yam", 3),
    ]
    assert collect_rows(store.read(PRICES.quarantine), "page_id", "reason") == [
        (3, "unreadable_page")
    ]


def test_late_price_withdraws_alert_without_duplicate_notifications(spark, store, feed):
    job = prices.critical_alerts(build.indicators(spark, [build.indicator(2024, 10)]))
    with stopping_at_commit(writes(prices.NOTIFICATIONS), after_it=True), pytest.raises(
        StreamingQueryException
    ):
        feed(job, build.monthly_prices("2024-01", [1, 2]))
    assert collect_rows(store.read(prices.CRITICAL_ALERTS)) == [
        (month("2024-02"), "XAB", 80)
    ]
    feed(job, [price("2024-03", 1)], [price("2024-01", 3, market_name="Hill")])
    assert store.read(prices.CRITICAL_ALERTS).isEmpty()
    events = collect_sorted_rows(
        store.read(prices.NOTIFICATIONS), "batch", "event", "period"
    )
    assert events == [
        (0, "raised", month("2024-02")),
        (2, "withdrawn", month("2024-02")),
    ]


def test_out_of_order_page_does_not_overwrite_newer_values(store, feed):
    older_page = macro_page(
        1, macro_record(value=1), macro_record(date="2022", value=2)
    )
    feed(
        indicators.indicator_upsert(),
        [macro_page(2, macro_record(value=None))],
        [older_page],
    )
    assert collect_sorted_rows(
        store.read(indicators.PUBLISHED_INDICATORS), "page_id", "value"
    ) == [(1, 2), (2, None)]


def test_late_edit_turns_noop_edit_into_new_version(spark, store, feed):
    job = indicators.edit_history(
        create_df(spark, RAW_INDICATORS, [build.indicator(2023, 5)])
    )
    other_country_edit = edit(4, "2025-01-01", 1, country_code="XBE")
    feed(
        job,
        [edit(1, "2025-03-01", 5), other_country_edit],
        [edit(2, "2025-04-01", 9, deleted=True)],
    )
    assert collect_sorted_rows(
        store.read(indicators.EDIT_HISTORY), "value", "version"
    ) == [(1, 1), (5, 1)]
    snapshot_before = store.snapshot()
    feed(job, [edit(3, "2025-02-01", 7)])
    appended_df = store.snapshot().read_appended(
        indicators.EDIT_HISTORY, since=snapshot_before
    )
    assert collect_rows(appended_df, "country_code") == [("XAB",)] * 3
    history_df = indicators.current_versions(store.read(indicators.EDIT_HISTORY))
    assert collect_sorted_rows(history_df.drop("time", "indicator_code", "batch")) == [
        ("XAB", 1, 5, None, datetime(2025, 2, 1)),
        ("XAB", 2, 7, datetime(2025, 2, 1), datetime(2025, 3, 1)),
        ("XAB", 3, 5, datetime(2025, 3, 1), None),
        ("XBE", 1, 1, datetime(2025, 1, 1), None),
    ]


def test_request_rates_include_late_requests_and_deduplicate_across_batches(
    store, feed
):
    first_request = request(1, "12:59:50")
    feed(
        requests.request_rates(),
        [first_request, request(2, "20:00:00")],
        [first_request, request(3, "12:59:59", status_code=503)],
    )
    windows = collect_sorted_rows(
        store.read(requests.REQUEST_WINDOWS), "requests", "errors"
    )
    assert windows == [(1, 0)] * 20 + [(2, 1)] * 20


def test_replay_runs_multiple_batches_and_is_idempotent(spark, store):
    job = prices.price_mart_upkeep()
    prices_df = create_df(spark, RAW_PRICES, build.monthly_prices("2024-01", range(9)))
    for _ in range(2):
        replay(job, store, prices_df, "ingested_at")
        assert (store.snapshot().mark(job.name), store.latest().number) == ("2", 4)
        assert (
            collect_rows(store.read(RUNNING_PRICES_MONTHLY), "market_count")
            == [(1,)] * 9
        )


def test_all_stream_queries_recover_from_failures_before_and_after_midstream_commit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 2)
    tables = {
        RAW_PRICES: build.monthly_prices("2024-01", [1, 2, 4, 8, 16, 32]),
        RAW_INDICATORS: [build.indicator(2023, 5), build.indicator(2024, 10)],
        PRICE_PAGES: [
            price_page(n, price_record(mktName=f"Market {n}")) for n in range(6)
        ],
        MACRO_PAGES: [macro_page(n, macro_record(value=n)) for n in range(6)],
        INDICATOR_EDITS: [edit(n, f"2025-0{6 - n}-01", n) for n in range(6)],
        API_REQUESTS: [request(n, f"13:0{n}:00") for n in range(6)],
    }
    data_dir = build.create_data_dir(tmp_path / "data", tables)
    query_names = [name for name in named_queries() if name.startswith("stream_")]

    def run_query(name):
        return named_queries()[name](spark, str(data_dir), output=str(tmp_path / name))

    def assert_query_fails(name):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_query(name)

    def assert_query_recovers(name):
        assert_matches_sql(run_query(name), getattr(sql, name.upper()), data_dir)
        final_commit = Store(spark, str(tmp_path / name)).latest()
        assert_matches_sql(run_query(name), getattr(sql, name.upper()), data_dir)
        assert Store(spark, str(tmp_path / name)).latest() == final_commit
        for folders in final_commit.folders.values():
            assert (
                max(Counter(folder.partition("/")[2] for folder in folders).values())
                <= 2
            )

    with ThreadPoolExecutor(len(query_names)) as pool:
        for after_commit in (False, True):
            with stopping_at_commit(
                lambda transaction: "1" in transaction.new_marks.values(), after_commit
            ):
                list(pool.map(assert_query_fails, query_names))
        assert len(list(pool.map(assert_query_recovers, query_names))) == 8
