from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES, SERVED_PRICES
from leanseason.session import get_shared_dir
from leanseason.storage import exports
from leanseason.storage.store import ConcurrentWriteError, Store
from leanseason.storage.writes import compact, import_rows, replace_table, upsert
from tests.build import at, create_df, indicator, price, monthly_prices, served_price
from tests.compare import collect_rows, collect_sorted_rows


def test_transaction_commits_tables_and_marks_atomically(spark, store):
    def write_tables_and_mark(transaction):
        transaction.append(
            RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-01", 1)])
        )
        transaction.append(
            RAW_INDICATORS, create_df(spark, RAW_INDICATORS, [indicator(2024, 1)])
        )
        transaction.set_mark("progress", "done")

    def read_committed_state():
        snapshot = Store(spark, store.folder.uri).snapshot()
        return (
            snapshot.read(RAW_PRICES).count(),
            snapshot.read(RAW_INDICATORS).count(),
            snapshot.mark("progress"),
        )

    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        write_tables_and_mark(transaction)
        assert transaction.read(RAW_PRICES).count() == 1
        raise KeyboardInterrupt
    assert read_committed_state() == (0, 0, None)
    with store.transaction() as transaction:
        write_tables_and_mark(transaction)
    assert read_committed_state() == (1, 1, "done")


def test_snapshot_is_isolated_from_later_commits(spark, store):
    replace_table(
        store, RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-01", 1)])
    )
    snapshot_before = store.snapshot()
    replace_table(
        store, RAW_PRICES, create_df(spark, RAW_PRICES, [price("2024-02", 2)])
    )
    assert collect_rows(snapshot_before.read(RAW_PRICES), "price_usd") == [(1,)]
    assert collect_rows(store.read(RAW_PRICES), "price_usd") == [(2,)]


def test_concurrent_write_to_same_table_is_rejected(spark, store):
    prices_df = create_df(spark, RAW_PRICES, [price("2024-01", 1)])
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_transaction:
        stale_transaction.append(RAW_PRICES, prices_df)
        replace_table(store, RAW_PRICES, prices_df)
    assert store.read(RAW_PRICES).count() == 1


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({}, "Repeated key"),
        ({"market_name": None}, "market_name_not_null"),
        ({"country_code": "XABC"}, "country_code_length"),
        ({"time": at("2024-01-01T00:00:01")}, "time_starts_month"),
    ],
)
def test_import_commits_nothing_on_constraint_violation(
    spark, store, columns, complaint
):
    prices_df = create_df(
        spark, RAW_PRICES, [price("2024-01", 1), price("2024-01", 2, **columns)]
    )
    with pytest.raises((PySparkException, ValueError), match=complaint):
        import_rows(store, RAW_PRICES, prices_df)
    assert store.read(RAW_PRICES).isEmpty()


def test_upsert_updates_only_specified_columns_and_affected_partitions(spark, store):
    replace_table(
        store,
        RAW_PRICES,
        create_df(spark, RAW_PRICES, monthly_prices("2024-01", [1, 2])),
    )
    folders_before = set(store.snapshot().folders(RAW_PRICES))
    batch_df = create_df(
        spark, RAW_PRICES, monthly_prices("2024-02", [None, 3], unit="Sack")
    )
    with store.transaction() as transaction:
        assert upsert(transaction, RAW_PRICES, batch_df, update=["price_local"]) == 2
    rows = collect_rows(
        store.read(RAW_PRICES).orderBy("time"), "unit", "price_local", "price_usd"
    )
    assert rows == [("KG", 1, 1), ("KG", None, 2), ("Sack", 3, 3)]
    assert [
        Path(folder).name
        for folder in folders_before & set(store.snapshot().folders(RAW_PRICES))
    ] == ["month=2024-01-01"]
    assert [Path(folder).name for folder in store.unused_folders(RAW_PRICES)] == [
        "month=2024-02-01"
    ]


def test_upsert_rejects_batch_with_duplicate_keys(spark, store):
    batch_df = create_df(
        spark,
        SERVED_PRICES,
        [served_price("2024-01"), served_price("2024-01", unit="KG")],
    )
    with pytest.raises(
        PySparkException, match="Repeated key"
    ), store.transaction() as transaction:
        upsert(transaction, SERVED_PRICES, batch_df)


@pytest.mark.parametrize(
    ("table", "folders"), [(RAW_PRICES, 2), (replace(RAW_PRICES, layout=None), 1)]
)
def test_compaction_merges_folders_and_preserves_rows(spark, store, table, folders):
    for row in [
        price("2024-01", 1),
        *(price("2024-02", 2, market_name=name) for name in "ABC"),
    ]:
        with store.transaction() as transaction:
            transaction.append(table, create_df(spark, table, [row]))
    rows_before = collect_sorted_rows(store.read(table))
    compact(store, table, max_folders=2)
    assert (
        collect_sorted_rows(store.read(table)),
        len(store.snapshot().folders(table)),
    ) == (rows_before, folders)


def test_csv_export_round_trips_losslessly(spark, tmp_path):
    names = [
        None,
        "",
        " padded ",
        'a "quote"',
        "a, b",
        "two\nlines",
        "old\r\nbreak",
        "Épi",
        "back\\",
        "#tag",
    ]
    rows = [{"name": name, "country_code": "007", "mean": 0.1 + 0.2} for name in names]
    source_df = create_df(spark, "name string, country_code string, mean double", rows)
    exports.write_csv_per_country(source_df, str(tmp_path / "export"), order=["name"])
    assert collect_sorted_rows(
        exports.read_csv(spark, str(tmp_path / "export"), source_df.schema)
    ) == collect_sorted_rows(source_df)
    with pytest.raises(PySparkException, match="already exists"):
        exports.write_csv(source_df, str(tmp_path / "export"))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
