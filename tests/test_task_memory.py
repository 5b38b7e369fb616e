"""Tests that task size stays bounded as tables grow, for operations over many small groups."""

from __future__ import annotations

from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, spark_partition_id

from leanseason.models import seasons
from leanseason.operators import execution, keyed
from leanseason.schemas import RAW_PRICES
from leanseason.storage import layout
from leanseason.storage.writes import import_rows, seed_table
from tests.build import create_df, price, prices, monthly_prices
from tests.compare import collect_rows
from tests.metrics import collect_plan_metric


def create_market_prices(spark, num_markets: int):
    """Create a single-partition DataFrame with 24 monthly prices per market, ending in a price shock."""
    rows = [
        row
        for n in range(num_markets)
        for row in monthly_prices("2022-01", [1] * 23 + [9], market_name=str(n))
    ]
    return prices(spark, rows).coalesce(1)


def max_rows_per_partition(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, monkeypatch, size):
    monkeypatch.setattr(execution, "TASK_ROWS", 1000)
    assert (
        max_rows_per_partition(
            execution.dealt_out(spark.range(size, numPartitions=1), ["id"], size)
        )
        < 1200
    )


def test_find_duplicate_keys_aggregates_only_keys_with_duplicate_hashes(spark):
    duplicates_df = keyed.find_duplicate_keys(
        spark.range(5000).selectExpr("string(id % 4999) AS k"), ["k"]
    )
    assert collect_plan_metric(duplicates_df, "HashAggregate", "numOutputRows") <= 3
    assert collect_rows(duplicates_df) == [("0", 2)]


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_find_duplicate_keys_handles_hash_collisions(
    spark, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(keyed, "BROADCAST_GROUPS", broadcast_groups)
    # Spark's hash skips nulls, so the first two keys collide.
    keys = [
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        *[("x", "y")] * 3,
        ("y", "x"),
    ]
    keys_df = create_df(
        spark, "a string, b string", [{"a": a, "b": b} for a, b in keys]
    )
    assert sorted(
        collect_rows(keyed.find_duplicate_keys(keys_df, ["a", "b"])), key=str
    ) == [("x", "y", 3), (None, None, 2)]


def test_shock_detection_limits_series_per_partition(spark, monkeypatch):
    monkeypatch.setattr(execution, "TASK_ROWS", 240)
    shocks_df = seasons.detect_shocks(create_market_prices(spark, 200))
    assert shocks_df.count() == 200 and max_rows_per_partition(shocks_df) <= 25


def test_seasonal_fit_limits_series_per_partition(spark, monkeypatch):
    monkeypatch.setattr(execution, "TASK_ROWS", 240)
    models_df = seasons.fit_seasonal_models(create_market_prices(spark, 200))
    assert models_df.count() == 200 and max_rows_per_partition(models_df) <= 25


def test_seasonal_fit_repartitions_before_aggregating(spark, capsys):
    seasons.fit_seasonal_models(create_market_prices(spark, 2)).explain()
    post_shuffle_plan, _, pre_shuffle_plan = capsys.readouterr().out.rpartition(
        "Exchange hashpartitioning"
    )
    assert (
        "HashAggregate" in post_shuffle_plan and "HashAggregate" not in pre_shuffle_plan
    )


def test_import_counts_hashes_in_bounded_partitions_and_rejects_duplicate_key(
    spark, store, monkeypatch
):
    monkeypatch.setattr(execution, "TASK_ROWS", 100)
    prices_df = create_df(
        spark,
        RAW_PRICES,
        [price("2024-01", n, market_name=str(n % 1999)) for n in range(2000)],
    )
    with mock.patch.object(
        keyed, "dealt_out", wraps=execution.dealt_out
    ) as repartition_spy:
        with pytest.raises(
            ValueError, match="Repeated key in raw_prices.*'market_name': '0'"
        ):
            import_rows(store, RAW_PRICES, prices_df)
    hashes_df = execution.dealt_out(*repartition_spy.call_args.args)
    assert len(hashes_df.columns) == 1 and max_rows_per_partition(hashes_df) < 150
    assert store.read(RAW_PRICES).isEmpty()


@pytest.mark.parametrize("trusted", [True, False])
def test_seed_table_splits_only_large_month_partitions_across_tasks(
    spark, store, monkeypatch, trusted
):
    monkeypatch.setattr(layout, "TASK_ROWS", 100, raising=False)
    months = ["2024-01"] * 2000 + ["2024-02"] * 100
    rows = [price(month, n, market_name=str(n)) for n, month in enumerate(months)]
    prices_df = create_df(spark, RAW_PRICES, rows).coalesce(1)
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    # AQE would otherwise coalesce these small shuffle partitions back together.
    spark.conf.set(coalesce_conf_key, "false")
    try:
        seed_table(store, RAW_PRICES, prices_df, trusted)
    finally:
        spark.conf.unset(coalesce_conf_key)
    rows_per_file_df = (
        spark.read.parquet(store.path(RAW_PRICES))
        .groupBy("month", input_file_name())
        .count()
    )
    assert collect_rows(
        rows_per_file_df.filter(col("month") == date(2024, 2, 1)), "count"
    ) == [(100,)]
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 500
    assert sorted(store.read(RAW_PRICES).collect()) == sorted(prices_df.collect())
