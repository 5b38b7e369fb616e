"""Tests for load costs: how often each page is parsed and how many existing rows are shuffled."""

from __future__ import annotations

from pyspark.sql.functions import udf

from leanseason.defaults import LOGICAL_DATE
from leanseason.plans import queries
from leanseason.plans.ingest import PRICES, load_month
from leanseason.schemas import MACRO_PAGES, PRICE_PAGES, RAW_PRICES
from leanseason.storage.store import Transaction
from tests.build import (
    create_data_dir,
    create_df,
    macro_page,
    macro_record,
    price,
    price_page,
    price_record,
)
from tests.compare import collect_sorted_rows
from tests.metrics import collect_plan_metric


def test_gated_load_and_replay_read_each_page_once(spark, tmp_path, monkeypatch):
    tables = {
        PRICE_PAGES: [price_page(1, price_record())],
        MACRO_PAGES: [macro_page(1, macro_record())],
    }
    read_count = spark.sparkContext.accumulator(0)
    read_landed = queries.read_landed
    tracked_id = udf(
        lambda page_id: read_count.add(1) or page_id, "long", useArrow=False
    )("page_id")
    monkeypatch.setattr(
        queries,
        "read_landed",
        lambda *args: read_landed(*args).withColumn("page_id", tracked_id),
    )
    gate_results = queries.ingest_monthly_with_gate(
        spark, str(create_data_dir(tmp_path, tables))
    )
    assert collect_sorted_rows(gate_results, "inserted", "replay_inserted") == [
        (1, 0),
        (1, 0),
    ]
    assert read_count.value == 2


def test_monthly_load_counts_fetched_records_only_after_parsing_pages(
    spark, store, monkeypatch
):
    pages = [
        price_page(1, price_record(), price_record(), None),
        price_page(1, payload=None),
        price_page(2),
    ]
    pages.append(price_page(3, price_record(), country_code=None))
    read_count = spark.sparkContext.accumulator(0)
    reads_before_write = {}
    original_replace = Transaction.replace

    def replace_spy(transaction, table, rows):
        reads_before_write[table] = read_count.value
        return original_replace(transaction, table, rows)

    monkeypatch.setattr(Transaction, "replace", replace_spy)
    tracked_id = udf(
        lambda page_id: read_count.add(1) or page_id, "long", useArrow=False
    )("page_id")
    load = load_month(
        store,
        PRICES,
        create_df(spark, PRICE_PAGES, pages).withColumn("page_id", tracked_id),
        LOGICAL_DATE,
    )
    assert (load.submitted, load.inserted, sum(load.rejected.values())) == (3, 2, 2)
    assert dict(store.read(PRICES.fetched).collect()) == {"XAB": 2, None: 1}
    assert reads_before_write[PRICES.fetched] == read_count.value == len(pages)


def test_labeling_upsert_outcomes_does_not_shuffle_unchanged_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    existing_rows = [price("2024-03", 1, market_name=str(n)) for n in range(2000)]
    tables = {
        RAW_PRICES: existing_rows,
        PRICE_PAGES: [price_page(1, price_record(mktName="7"), price_record())],
    }
    merged_df = queries.upsert_price_revisions(
        session, str(create_data_dir(tmp_path, tables))
    )
    assert collect_plan_metric(merged_df, "Exchange", "shuffleRecordsWritten") < 50
    expected = {str(n): (1, "unchanged") for n in range(2000)} | {
        "7": (350, "updated"),
        "Port": (350, "inserted"),
    }
    assert collect_sorted_rows(
        merged_df, "market_name", "price_local", "outcome"
    ) == sorted((k, *v) for k, v in expected.items())
