"""Tests that views reflect later commits without being republished."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES, STAGED_PRICES
from leanseason.sources.tables import publish_table
from leanseason.storage.catalog import Namespace, committed_rows_sql
from leanseason.storage.store import Store
from leanseason.storage.writes import compact, replace_table, upsert
from tests import build
from tests.build import create_df, price, monthly_prices
from tests.compare import collect_rows, collect_sorted_rows
from tests.metrics import collect_plan_metric


@pytest.mark.parametrize(
    "table",
    [RAW_PRICES, replace(RAW_PRICES, layout=None)],
    ids=["by month", "no layout"],
)
def test_view_returns_exactly_the_rows_committed_by_other_writers(
    spark, tmp_path, table
):
    root = str(tmp_path / "o'clock `store")
    namespace = Namespace(spark, "live_view_test", str(tmp_path))
    namespace.publish_stored(table, Store(spark, root))
    writer = Store(spark.newSession(), root)

    def read_view_prices():
        return [
            value
            for (value,) in collect_sorted_rows(namespace.read(table.name), "price_usd")
        ]

    assert read_view_prices() == []
    replace_table(
        writer, table, create_df(writer.spark, table, monthly_prices("2024-01", [1, 2]))
    )
    with writer.transaction() as transaction:
        transaction.append(
            table,
            create_df(writer.spark, table, [price("2024-01", 3, market_name="Hill")]),
        )
        assert read_view_prices() == [1, 2]
    compact(writer, table, max_folders=1)
    assert read_view_prices() == [1, 2, 3]
    writer.run(
        lambda transaction: upsert(
            transaction, table, create_df(writer.spark, table, [price("2024-02", 5)])
        )
    )
    assert collect_sorted_rows(namespace.read(table.name)) == collect_sorted_rows(
        writer.read(table)
    )
    assert not any("blank" in folder for folder in writer.unused_folders(table))


def test_view_reads_one_commit_file_and_only_live_files_of_queried_partitions(
    spark, store, tmp_path
):
    namespace = Namespace(spark, "pruned_view_test", str(tmp_path))
    namespace.publish_stored(RAW_PRICES, store)
    for value in (1, 2):
        replace_table(
            store,
            RAW_PRICES,
            create_df(spark, RAW_PRICES, monthly_prices("2024-01", [value] * 6)),
        )
    march_df = namespace.read("raw_prices").filter(
        "time = TIMESTAMP '2024-03-01 00:00:00Z'"
    )
    assert collect_plan_metric(march_df, "Scan parquet", "numFiles") == 1
    # Three commit files are listed by name, but only one has its content read.
    assert collect_plan_metric(march_df, "Scan binaryFile", "numOutputRows") == 3 + 1


def test_commit_log_is_listed_before_data_directories(spark, store):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND.*_commits"):
        spark.sql(committed_rows_sql(RAW_PRICES, store))


@pytest.mark.parametrize(
    "table",
    [RAW_PRICES, replace(RAW_PRICES, layout=None)],
    ids=["by month", "no layout"],
)
def test_plain_parquet_view_switches_to_first_commit_and_reflects_later_commits(
    spark, tmp_path, table
):
    data_dir = build.create_data_dir(
        tmp_path / "o'clock, `data", {RAW_PRICES: monthly_prices("2024-01", [9])}
    )
    namespace = Namespace(spark, "plain_view_test", str(tmp_path / "catalog"))
    paths_before = set(data_dir.rglob("*"))
    publish_table(namespace, str(data_dir), table)
    assert set(data_dir.rglob("*")) == paths_before
    writer = Store(spark.newSession(), str(data_dir))
    with writer.transaction() as transaction:
        transaction.append(
            table, create_df(writer.spark, table, monthly_prices("2024-01", [1, 2]))
        )
        assert collect_rows(namespace.read(table.name), "price_usd") == [(9,)]
    assert collect_sorted_rows(namespace.read(table.name), "price_usd") == [(1,), (2,)]
    writer.run(
        lambda transaction: upsert(
            transaction, table, create_df(writer.spark, table, [price("2024-02", 5)])
        )
    )
    assert collect_sorted_rows(namespace.read(table.name)) == collect_sorted_rows(
        writer.read(table)
    )
    assert namespace.read(table.name).dtypes == writer.read(table).dtypes


def test_plain_parquet_without_commits_is_scanned_once_and_not_read_as_commit_file(
    spark, tmp_path
):
    data_dir = build.create_data_dir(
        tmp_path / "data", {RAW_PRICES: monthly_prices("2024-01", [1, 2, 3])}
    )
    namespace = Namespace(spark, "plain_scan_test", str(tmp_path / "catalog"))
    publish_table(namespace, str(data_dir), RAW_PRICES)
    view = namespace.read("raw_prices")
    assert (
        collect_plan_metric(view, "Scan parquet", "numOutputRows"),
        collect_plan_metric(view, "Scan binaryFile", "numFiles"),
    ) == (3, 0)


def test_plain_parquet_with_missing_column_is_published_with_warning(
    spark, tmp_path, caplog
):
    create_df(spark, RAW_PRICES, [price("2024-01", 1)]).drop("price_usd").write.parquet(
        f"{tmp_path}/raw_prices.parquet"
    )
    namespace = Namespace(spark, "narrow_view_test", str(tmp_path / "catalog"))
    publish_table(namespace, str(tmp_path), RAW_PRICES)
    assert collect_rows(namespace.read("raw_prices"), "price_local", "price_usd") == [
        (1, None)
    ]
    assert "publish it again" in caplog.text
