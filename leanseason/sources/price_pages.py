"""Landed responses of the price service: ``{"records": [...], "total_count": n, ...}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, lit, substring, trunc, when

from leanseason.functions import json_text
from leanseason.functions.dates import parse_iso_date, utc_midnight
from leanseason.operators.execution import select_many_once, select_once
from leanseason.operators.keyed import first_per_key
from leanseason.schemas import COMMODITY, CURRENCY, MARKET_NAME, PRICE, RAW_PRICES, UNIT
from leanseason.sources.pages import (
    accepted,
    any_empty,
    any_too_long,
    explode_records,
    with_rejection_reason,
)

# Record fields, as named by the API.
RECORD_FIELDS = ("date", "mktName", "cmName", "umName", "currName", "price", "usdprice")
RECORD_COLUMNS = [name for name in RAW_PRICES.columns if name != "ingested_at"]


def validate_price_records(pages: DataFrame) -> DataFrame:
    """Parse all records into the raw price table's columns, with a rejection reason for invalid ones.

    A missing price is allowed: it signals a data collection failure in that market. The month comes from the
    date string, ignoring any time or UTC offset, and the country comes from the request.
    """
    record = col("record")
    document = _parse_payload()
    raw_date = json_text.as_text(record.date)
    typed = select_many_once(
        explode_records(
            pages,
            ["country_code"],
            RECORD_FIELDS,
            document,
            _extract_records,
            json_text.is_object,
        ),
        "*",
        written_date=raw_date,
        time=utc_midnight(trunc(parse_iso_date(substring(raw_date, 1, 10)), "month")),
        market_name=json_text.as_text(record.mktName),
        commodity=json_text.as_text(record.cmName),
        unit=json_text.as_text(record.umName),
        currency=json_text.as_text(record.currName),
        price_local=json_text.as_number(record.price, PRICE),
        price_usd=json_text.as_number(record.usdprice, PRICE),
    )
    rejection_rules = {
        "missing_field": any_empty(
            "written_date", "market_name", "commodity", "unit", "currency"
        ),
        "bad_date": col("time").isNull(),
        "too_long": any_too_long(MARKET_NAME, COMMODITY, UNIT, CURRENCY),
        "bad_number": (record.price.isNotNull() & col("price_local").isNull())
        | (record.usdprice.isNotNull() & col("price_usd").isNull()),
    }
    return with_rejection_reason(typed, RECORD_COLUMNS, rejection_rules)


def _parse_payload() -> Column:
    return json_text.parse_document("payload", wanted="{")


def _extract_records(document: Column) -> Column:
    return json_text.array_elements(document, "records")


def parse_price_records(pages: DataFrame) -> DataFrame:
    """Return the valid records, including duplicates, with ``page_id`` and ``position``."""
    return accepted(validate_price_records(pages))


def fetch_completeness(pages: DataFrame, countries: DataFrame) -> DataFrame:
    """Compare expected and received record counts across each fetch's readable pages. Duplicate pages count once."""
    fetch_keys = ["fetch_id", "country_code"]
    document = col("document")
    page_stats = select_once(
        select_once(
            pages, *fetch_keys, "page_no", "page_id", document=_parse_payload()
        ),
        *fetch_keys,
        "page_no",
        "page_id",
        announced=json_text.as_integer(
            json_text.members(document, "total_count").total_count, "bigint"
        ),
        held=array_size(_extract_records(document)),
    ).withColumn("unreadable", col("announced").isNull() | col("held").isNull())
    is_readable = ~col("unreadable")
    totals = (
        first_per_key(page_stats, [*fetch_keys, "page_no"], ["unreadable", "page_id"])
        .groupBy(*fetch_keys)
        .agg(
            F.max(when(is_readable, col("announced"))).alias("expected_records"),
            F.sum(when(is_readable, col("held")).otherwise(0)).alias(
                "received_records"
            ),
        )
    )
    is_complete = coalesce(
        col("received_records") >= col("expected_records"), lit(False)
    )
    return totals.join(
        countries.select("country_code", "iso2"), "country_code", "left"
    ).select(
        *fetch_keys,
        "iso2",
        "expected_records",
        "received_records",
        is_complete.alias("complete"),
    )
