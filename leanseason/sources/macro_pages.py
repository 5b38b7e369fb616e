"""Parse landed responses from the indicator API: ``[{"pages": n, ...}, [records]]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    format_string,
    get,
    least,
    lit,
    make_date,
    raise_error,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from leanseason.functions import json_text
from leanseason.functions.dates import utc_midnight
from leanseason.operators.execution import checkpointed, select_many_once, select_once
from leanseason.schemas import (
    COUNTRY_CODE,
    INDICATOR_CODE,
    INDICATOR_NAME,
    INDICATOR_VALUE,
    RAW_INDICATORS,
)
from leanseason.sources.pages import (
    accepted,
    any_empty,
    any_too_long,
    explode_records,
    with_rejection_reason,
)

# Record fields to extract, as named by the API.
RECORD_FIELDS = ("indicator", "countryiso3code", "date", "value")
RECORD_COLUMNS = [name for name in RAW_INDICATORS.columns if name != "ingested_at"]

# Same number of integer digits as a stored value, with enough scale for every decimal place in a response.
_UNROUNDED_VALUE_TYPE = "decimal(35,24)"

MAX_MISSING_PAGES = 10_000_000


def validate_macro_records(pages: DataFrame) -> DataFrame:
    """Parse all records into the raw indicator table's columns, with a rejection reason for invalid ones.

    A missing value or indicator is allowed. Also returns ``written_value``, the value before rounding
    to four decimal places, and ``requested_name``, the indicator name used in the request.
    """
    record = col("record")
    raw_year = json_text.as_text(record.date)
    year = raw_year.try_cast("int")
    renamed = pages.withColumnRenamed("indicator_name", "requested_name")
    records = explode_records(
        renamed,
        ["requested_name"],
        RECORD_FIELDS,
        _parse_page_elements(),
        _extract_records,
        _has_records_element,
    )
    typed = select_many_once(
        records.withColumn(
            "indicator", json_text.members(record.indicator, "id", "value")
        ),
        "*",
        written_year=raw_year,
        time=when(year.between(1, 9999), utc_midnight(make_date(year, lit(1), lit(1)))),
        country_code=json_text.as_text(record.countryiso3code),
        indicator_code=coalesce(json_text.as_text(col("indicator.id")), lit("")),
        indicator_name=coalesce(json_text.as_text(col("indicator.value")), lit("")),
        value=json_text.as_number(record.value, INDICATOR_VALUE),
    ).withColumn(
        "written_value", json_text.as_number(record.value, _UNROUNDED_VALUE_TYPE)
    )
    rejection_rules = {
        "missing_field": any_empty("written_year", "country_code"),
        "bad_year": col("time").isNull(),
        "too_long": any_too_long(COUNTRY_CODE, INDICATOR_CODE, INDICATOR_NAME),
        "bad_number": record.value.isNotNull() & col("value").isNull(),
    }
    return with_rejection_reason(
        typed, [*RECORD_COLUMNS, "written_value", "requested_name"], rejection_rules
    )


def _parse_page_elements() -> Column:
    """Parse a page into its top-level elements: the metadata followed by the record list."""
    document = json_text.parse_document("payload", wanted="[")
    return transform(array(document), lambda page: json_text.array_elements(page))[0]


def _extract_records(parts: Column) -> Column:
    return json_text.array_elements(get(parts, 1))


def _has_records_element(parts: Column) -> Column:
    """Check for a second element, which is null in a page without results but absent from an error response."""
    return parts.isNotNull() & (size(parts) >= 2)


def parse_macro_records(pages: DataFrame) -> DataFrame:
    """Return the valid records, including duplicates, with ``page_id`` and ``position``."""
    return accepted(validate_macro_records(pages))


def check_fetch_completeness(pages: DataFrame) -> DataFrame:
    """Return each fetch's expected page count and the pages that are missing or unreadable.

    The list is never truncated. Exceeding ``MAX_MISSING_PAGES`` fails the job with an error identifying the fetch.
    """
    fetch_keys = ["fetch_id", "indicator_code"]
    page_count = json_text.members(col("metadata"), "pages").pages
    max_page_count = F.max(json_text.as_integer(col("page_count"), "int")).alias(
        "announced"
    )
    with_metadata = select_once(
        pages, *fetch_keys, "page_no", metadata=get(_parse_page_elements(), 0)
    )
    with_page_count = select_once(
        with_metadata, *fetch_keys, "page_no", page_count=page_count
    )
    distinct_pages = checkpointed(
        with_page_count.groupBy(*fetch_keys, "page_no").agg(max_page_count)
    )
    totals = distinct_pages.groupBy(*fetch_keys).agg(
        F.max("announced").alias("expected_pages"),
        count("announced").alias("received_pages"),
    )
    # Collect only gap boundaries: pages that are missing while the previous page is present, or vice versa.
    readable_pages = distinct_pages.filter("announced IS NOT NULL AND page_no >= 1")
    candidates = readable_pages.selectExpr(
        *fetch_keys, "explode(array(page_no, page_no + 1L)) AS edge"
    )
    boundaries = (
        candidates.union(totals.selectExpr(*fetch_keys, "1L"))
        .groupBy(*fetch_keys, "edge")
        .count()
        .filter("count = 1")
    )
    gaps = boundaries.groupBy(*fetch_keys).agg(
        sort_array(collect_list("edge")).alias("edges")
    )
    expected = col("expected_pages")

    def expand_gap(boundary: Column, index: Column) -> Column:
        gap = sequence(boundary, least(get("edges", index + 1) - 1, expected))
        return (
            when((index % 2 == 0) & (boundary <= expected), gap)
            .otherwise(array())
            .cast("array<int>")
        )

    error_message = format_string(
        "Fetch %d of %s announces %d pages, too many to list as missing",
        *fetch_keys,
        expected,
    )
    exceeds_limit = expected - col("received_pages") > MAX_MISSING_PAGES
    missing = when(exceeds_limit, raise_error(error_message)).otherwise(
        flatten(transform("edges", expand_gap))
    )
    report = totals.join(gaps, fetch_keys).select(
        *totals.columns, missing.alias("missing_pages")
    )
    return report.withColumn(
        "complete", expected.isNotNull() & (size("missing_pages") == 0)
    )
