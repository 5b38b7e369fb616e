"""Test page parsing at the JSON parser's limits. All pages are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    repeat,
    replace,
    transform,
    when,
)

from leanseason.functions import json_text
from leanseason.plans.ingest import INDICATORS, PRICES
from leanseason.schemas import MACRO_PAGES
from leanseason.sources.macro_pages import check_fetch_completeness
from tests.build import create_df, macro_page, macro_record, price_page, price_record
from tests.compare import collect_rows, collect_sorted_rows

FEEDS = [
    pytest.param(PRICES, price_page, price_record, "price", "cmName", id="prices"),
    pytest.param(
        INDICATORS,
        macro_page,
        macro_record,
        "value",
        "countryiso3code",
        id="indicators",
    ),
]


@pytest.mark.parametrize(("feed", "page", "record", "number", "text"), FEEDS)
def test_invalid_record_does_not_affect_other_records(
    spark, feed, page, record, number, text
):
    records = [
        record(**{number: 10**1200}),
        record(extra="TWICE"),
        record(extra="LONG"),
        record(**{text: "[]"}),
    ]
    records += [record(**{text: invalid}) for invalid in ([], {}, False)] + [
        record(**{number: "5|"})
    ]
    payload = page(1, *records)["payload"].replace('"TWICE"', '{"a": 1, "a": 2}')
    malformed = [
        page(2 + n, payload=payload + suffix)
        for n, suffix in enumerate((',"end"] <html>', ',"\\u0065nd"]'))
    ]
    pages = create_df(spark, feed.pages, [page(1, payload=payload), *malformed])
    padding = repeat(lit("x"), when(col("page_id") == 1, 21_000_000).otherwise(1))
    padded_pages = pages.repartition(1).withColumn(
        "payload", replace("payload", lit("LONG"), padding)
    )
    validated = collect_sorted_rows(
        feed.validate(padded_pages), "page_id", "position", "reason", "raw_text"
    )
    reasons = [
        "bad_number",
        None,
        None,
        None,
        *["missing_field"] * 3,
        "bad_number",
        *["unreadable_page"] * 2,
    ]
    assert [row[2] for row in validated] == reasons
    assert (
        json.loads(validated[0][3]) == records[0]
        and json.loads(validated[7][3]) == records[7]
    )


def test_parses_all_records_of_140_mb_page(spark):
    record = json.dumps(price_record(note="x" * 2000))
    payload = concat(
        lit('{"records":['),
        repeat(lit(f"{record},"), col("id").cast("int")),
        lit("0]}"),
    )
    page = spark.range(67_000, 67_001).select(
        col("id").alias("page_id"), payload.alias("payload")
    )
    reason_counts = (
        PRICES.validate(page.withColumn("country_code", lit("XAB")))
        .groupBy("reason")
        .count()
    )
    assert collect_sorted_rows(reason_counts) == [(None, 67_000), ("missing_field", 1)]


@pytest.mark.parametrize(
    "extra",
    ["[" * 1200 + "]" * 1200, json.dumps({"k" * 60_000: 1})],
    ids=["deep", "long key"],
)
def test_exceeding_nesting_or_key_length_limit_raises(spark, extra):
    pages = create_df(
        spark,
        PRICES.pages,
        [price_page(1, payload=f'{{"records": [], "extra": {extra}}}')],
    )
    with pytest.raises(PySparkException, match="A JSON document has"):
        PRICES.validate(pages).collect()


def test_non_object_price_page_is_unreadable_regardless_of_depth(spark):
    pages = create_df(
        spark, PRICES.pages, [price_page(1, payload="[" * 1200 + "]" * 1200)]
    )
    assert collect_rows(PRICES.validate(pages), "reason") == [("unreadable_page",)]


def test_json_validity_matches_standard_library(spark):
    rng = random.Random(1)
    valid_json = (
        '{"a": [-1.5e3, 0, "x\\"|\\\\", true, null], "b" : {"1": "\\u00e9:"}, "c": []}'
    )
    texts = [valid_json, "[" * 2000, "{1: 2}", "[NaN]", "['a']", "[01]", '["\t"]']
    for _ in range(3000):
        pos = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\-0.e| '])
            + valid_json[pos + rng.randint(0, 2) :]
        )

    def is_json(text):
        try:
            return json.loads(text, parse_constant=int) is not None
        except (ValueError, RecursionError):
            return False

    df = create_df(spark, "text string", [{"text": text} for text in texts])
    results = collect_rows(
        df.select("text", json_text.parse_document("text").isNotNull())
    )
    assert [text for text, valid in results if valid != is_json(text)] == []


def test_extreme_exponents_parse_without_hanging(spark):
    df = create_df(
        spark,
        "text string",
        [{"text": "[1e-999999999, 0e99, 1e999999999, 12.5E-4, -0.00005]"}],
    )
    values = json_text.array_elements(json_text.parse_document("text"))
    numbers = transform(
        values, lambda value: json_text.as_number(value, "decimal(12,4)")
    )
    assert collect_rows(df.select(numbers)) == [
        ((0, 0, None, Decimal("0.0013"), Decimal("-0.0001")),)
    ]


def test_missing_pages_stay_within_declared_count_and_excessive_count_raises_with_fetch_id(
    spark,
):
    pages = [
        macro_page(n, pages=7, page_no=page)
        for n, page in enumerate((0, 3, 4, 6, 9, 2**31 - 1))
    ]
    assert collect_rows(
        check_fetch_completeness(create_df(spark, MACRO_PAGES, pages)), "missing_pages"
    ) == [((1, 2, 5, 7),)]
    with pytest.raises(PySparkException, match="Fetch 77"):
        check_fetch_completeness(
            create_df(spark, MACRO_PAGES, [macro_page(1, pages=2**31 - 1, fetch_id=77)])
        ).collect()


def test_strings_resembling_other_json_types_remain_strings(spark):
    texts = [
        "",
        "5",
        "5|",
        "|",
        "a|b",
        "true",
        "false",
        "null",
        "end",
        "[]",
        " {}",
        '"',
        "\\",
        "é",
        "Port",
    ]
    document = json.dumps([*texts, True, False, None, [], {}, 5], ensure_ascii=False)
    df = create_df(
        spark, "text string", [{"text": document.removesuffix("]") + ', "\\u0074rue"]'}]
    )
    values = df.select(
        explode(json_text.array_elements(json_text.parse_document("text"))).alias(
            "value"
        )
    )
    actual = collect_rows(
        values.select(
            json_text.as_text(col("value")), json_text.as_integer(col("value"), "int")
        )
    )
    assert actual == [
        *((text, None) for text in texts),
        *[(None, None)] * 5,
        ("5", 5),
        ("true", None),
    ]
