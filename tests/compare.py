"""Helpers for comparing Spark results with each other and with DuckDB results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order and converting timestamps to naive UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return [_normalise_value(row) for row in table.to_pylist()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(collect_rows(df, *columns), key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_same_rows(
        collect_rows(df), [_normalise_value(row) for row in expected.to_pylist()]
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats within a tolerance and other values exactly."""
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=False
    ):
        assert _values_match(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalise_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-10)
    return got == wanted
