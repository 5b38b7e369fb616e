"""Tests that the cost of inserting new keys scales with the batch size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, count_if, explode, lit, nullif, sequence

from leanseason.operators import sieve
from leanseason.schemas import RAW_PRICES
from leanseason.storage import writes
from leanseason.storage.writes import filter_new_rows, replace_table
from tests.build import create_df, price
from tests.compare import collect_sorted_rows
from tests.metrics import collect_plan_metric


def markets(spark, market_count, *templates):
    """Replicate each template row for markets 1 to ``market_count``."""
    names = explode(sequence(lit(1), lit(market_count)).cast("array<string>"))
    return create_df(spark, RAW_PRICES, templates).withColumn("market_name", names)


def test_small_batch_shuffle_does_not_grow_with_table_size(spark, store):
    batch_df = create_df(
        spark,
        RAW_PRICES,
        [price("2024-01", 2, market_name=str(n)) for n in range(-4, 6)],
    )
    shuffled_counts = []
    for table_size in (100, 200_000):
        replace_table(
            store, RAW_PRICES, markets(spark, table_size, price("2024-01", 1))
        )
        new_df = filter_new_rows(store.snapshot(), RAW_PRICES, batch_df)
        shuffled_counts.append(
            collect_plan_metric(new_df, "Exchange", "shuffleRecordsWritten")
        )
        assert sorted(int(row.market_name) for row in new_df.collect()) == [
            -4,
            -3,
            -2,
            -1,
            0,
        ]
    assert shuffled_counts[0] == shuffled_counts[1] <= 3 * batch_df.count()


def test_scan_is_pruned_to_months_and_countries_in_batch(spark, store):
    for country in ("XAB", "XBE"):
        df = markets(
            spark,
            50,
            price("2024-01", 1, country_code=country),
            price("2024-02", 1, country_code=country),
        )
        with store.transaction() as transaction:
            transaction.append(RAW_PRICES, df)
    new_df = filter_new_rows(
        store.snapshot(), RAW_PRICES, markets(spark, 51, price("2024-02", 2))
    )
    assert collect_plan_metric(new_df, "Scan parquet", "numOutputRows") == 50


@pytest.mark.parametrize(("module", "limit"), [(sieve, "WORDS"), (writes, "MOST_KEYS")])
def test_saturated_or_skipped_bloom_filter_does_not_change_result(
    spark, store, monkeypatch, module, limit
):
    monkeypatch.setattr(module, limit, 2)
    replace_table(store, RAW_PRICES, markets(spark, 300, price("2024-01", 1)))
    batch_df = markets(spark, 302, price("2024-01", 3), price("2024-01", 2))
    new_df = filter_new_rows(
        store.snapshot(), RAW_PRICES, batch_df, arrival=["price_usd"]
    )
    assert collect_sorted_rows(new_df, "market_name", "price_usd") == [
        ("301", 2),
        ("302", 2),
    ]


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    keys_per_word = sieve.MOST_KEYS // sieve.WORDS
    monkeypatch.setattr(sieve, "WORDS", 1000)
    keys_df = spark.range(keys_per_word * 1000).select(col("id").cast("int"))
    filtered_df = sieve.prefilter_by_keys(
        spark.range(-100_000, keys_per_word * 1000), keys_df, ["id"]
    )
    true_positives, false_positives = filtered_df.agg(
        count_if(col("id") >= 0), count_if(col("id") < 0)
    ).first()
    assert true_positives == keys_df.count() and false_positives < 5_000


def test_bloom_filter_split_returns_each_row_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 8)
    df = spark.range(1000).select(nullif("id", lit(0)).alias("id"))
    splits = sieve.divided(df, df.filter("id IS NULL OR id < 6"), ["id"])
    candidate_ids, unmatched_ids = (
        [row.id or 0 for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(range(6)) <= set(candidate_ids) and len(unmatched_ids) > 900
