"""Builders for synthetic test rows. Each builder provides defaults for the fields a test does not set."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leanseason import schemas
from leanseason.functions.dates import shift_months
from leanseason.marts.core import core_indicators, core_prices
from leanseason.marts.indicators import INFLATION
from leanseason.schemas import Table

INPUT_TABLES = (
    schemas.RAW_PRICES,
    schemas.RAW_INDICATORS,
    schemas.PRICE_PAGES,
    schemas.MACRO_PAGES,
    schemas.CATALOG_DATASETS,
    schemas.PRICE_FILES,
    schemas.SERVED_PRICES,
    schemas.INDICATOR_EDITS,
    schemas.API_REQUESTS,
    schemas.CRISIS_REPORTS,
    schemas.MARKETS,
    schemas.COUNTRIES,
    schemas.STAGED_PRICES,
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def months(start_month: str, count: int) -> list[str]:
    return [
        f"{shift_months(month(start_month), offset):%Y-%m}" for offset in range(count)
    ]


def to_decimal(value: float | str | None) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 4)


def price(when: str, value: float | str | None, **columns) -> dict:
    """Build a raw price row for the month ``when`` (``yyyy-MM``), with ``value`` as the local and USD price."""
    return {
        "time": at(f"{when}-01"),
        "country_code": "XAB",
        "market_name": "Port",
        "commodity": "Barley",
        "unit": "KG",
        "currency": "QAB",
        "price_local": to_decimal(value),
        "price_usd": to_decimal(value),
        "ingested_at": at(f"{when}-28"),
    } | columns


def monthly_prices(
    start_month: str, values: Iterable[float | str | None], **columns
) -> list[dict]:
    """Build raw price rows for consecutive months."""
    values = list(values)
    return [
        price(m, value, **columns)
        for m, value in zip(months(start_month, len(values)), values, strict=True)
    ]


def indicator(year: int, value: float | str | None, **columns) -> dict:
    return {
        "time": at(f"{year}-01-01"),
        "country_code": "XAB",
        "indicator_code": INFLATION,
        "indicator_name": "Inflation",
        "value": to_decimal(value),
        "ingested_at": at(f"{year}-09-01"),
    } | columns


def edit(
    edit_id: int, edit_time: str, value: float | None, year: int = 2023, **columns
) -> dict:
    key = {
        "time": at(f"{year}-01-01"),
        "country_code": "XAB",
        "indicator_code": INFLATION,
    }
    return {
        "edit_id": edit_id,
        "edited_at": at(edit_time),
        **key,
        "value": to_decimal(value),
        "deleted": False,
    } | columns


def price_record(**fields) -> dict:
    names = {"mktName": "Port", "cmName": "Barley", "umName": "KG", "currName": "QAB"}
    return {"date": "2024-03-15", **names, "price": 350.0, "usdprice": 0.57} | fields


def price_page(page_id: int, *records, total: int | None = None, **columns) -> dict:
    payload = json.dumps({"records": records, "total_count": total or len(records)})
    metadata = {
        "fetch_id": 1,
        "country_code": "XAB",
        "page_no": 1,
        "fetched_at": at("2024-12-01"),
    }
    return {"page_id": page_id, **metadata, "payload": payload} | columns


def macro_record(**fields) -> dict:
    indicator_ref = {"id": INFLATION, "value": "Inflation"}
    return {
        "indicator": indicator_ref,
        "countryiso3code": "XAB",
        "date": "2023",
        "value": 5.9,
    } | fields


def macro_page(page_id: int, *records, pages: int = 1, **columns) -> dict:
    metadata = {
        "fetch_id": 1,
        "indicator_code": INFLATION,
        "indicator_name": "Asked for",
        "page_no": 1,
    }
    payload = json.dumps([{"pages": pages}, records])
    return {
        "page_id": page_id,
        **metadata,
        "fetched_at": at("2024-12-01"),
        "payload": payload,
    } | columns


def price_file(file_id: int, content: str | None, **columns) -> dict:
    metadata = {
        "url": f"file-{file_id}",
        "country_code": "XAB",
        "downloaded_at": at("2024-12-01"),
    }
    return {"file_id": file_id, **metadata, "content": content} | columns


def dataset(
    dataset_id: int, *resources: tuple[str | None, str | None], **columns
) -> dict:
    """Build a catalog entry from resources given as (format, url) tuples."""
    resource_rows = [
        {"name": "Prices", "format": file_format, "url": url}
        for file_format, url in resources
    ]
    return {
        "dataset_id": dataset_id,
        "slug": "prices",
        "country_code": "XAB",
        "resources": resource_rows,
    } | columns


def served_price(when: str, **columns) -> dict:
    key = {"period": month(when), "country_code": "XAB", "commodity": "Barley"}
    measures = {
        "avg_price_local": to_decimal(1),
        "avg_price_usd": to_decimal(1),
        "market_count": 9,
        "null_price_count": 4,
    }
    return key | {"unit": "Sack", "currency": "OLD"} | measures | columns


def request(request_id: int, time_of_day: str, **columns) -> dict:
    start = at(f"2024-12-06T{time_of_day}")
    defaults = {
        "handler": "/v1/food-prices",
        "status_code": 200,
        "duration_ms": 50.0,
        "country_param": "XAB",
    }
    return {
        "request_id": request_id,
        "ts": start,
        "logged_at": start,
        **defaults,
    } | columns


def report(report_id: int, when: str, in_crisis: bool | None, **columns) -> dict:
    key = {"country_code": "XAB", "market_name": "Port", "period": month(when)}
    return {
        "report_id": report_id,
        **key,
        "in_crisis": in_crisis,
        "reported_at": at(f"{when}-20"),
    } | columns


def market(
    market_id: int, latitude: float | None, longitude: float | None, **columns
) -> dict:
    identifiers = {
        "market_id": market_id,
        "country_code": "XAB",
        "market_name": f"Market {market_id}",
    }
    return identifiers | {"latitude": latitude, "longitude": longitude} | columns


def country(code: str) -> dict:
    attributes = {
        "country_code": code,
        "iso2": code[:2],
        "country_name": f"Land {code}",
        "currency": "QAB",
    }
    return attributes | {"latitude": 1.0, "longitude": 2.0}


def _to_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def create_df(
    spark: SparkSession, schema: Table | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame using the schema of a table or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(schema if isinstance(schema, str) else schema.ddl, rows)
    )


def prices(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return core_prices(create_df(spark, schemas.RAW_PRICES, rows))


def indicators(spark: SparkSession, rows: Iterable[dict] = ()) -> DataFrame:
    return core_indicators(create_df(spark, schemas.RAW_INDICATORS, rows))


def countries(spark: SparkSession, *codes: str) -> DataFrame:
    return create_df(spark, schemas.COUNTRIES, map(country, codes))


def write_rows(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table.ddl, rows), path)


def create_data_dir(data_dir: Path, tables: Mapping[Table, Iterable[dict]]) -> Path:
    """Write every input table to ``data_dir``. Tables missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        write_rows(data_dir / f"{table.name}.parquet", table, tables.get(table, ()))
    return data_dir
