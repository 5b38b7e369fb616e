"""Tests for the source parsers. All pages and files are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import csv
import io
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, transform

from leanseason.functions import csv_text
from leanseason.schemas import CATALOG_DATASETS, MACRO_PAGES, PRICE_FILES, PRICE_PAGES
from leanseason.sources import macro_pages, price_files, price_pages
from leanseason.sources.landing import read_saved_files
from leanseason.sources.pages import rejected
from leanseason.sources.tables import read_table
from tests import build
from tests.build import (
    create_df,
    macro_page,
    macro_record,
    price_file,
    price_page,
    price_record,
)
from tests.compare import collect_rows, collect_sorted_rows

HEADER = "date,cm_name,mkt_name,um_name,cur_name,mp_price\n"


def test_price_record_uses_local_month_and_page_country(spark):
    month_end_record = price_record(
        date="2024-03-31T23:30:00-05:00", countryCode="XZZ", usdprice=0.57005
    )
    pages_df = create_df(
        spark,
        PRICE_PAGES,
        [price_page(1, month_end_record, price_record(price=None, usdprice=None))],
    )
    common_values = (datetime(2024, 3, 1), "XAB", "Port", "Barley", "KG", "QAB")
    assert collect_sorted_rows(price_pages.parse_price_records(pages_df)) == [
        (1, 0, *common_values, Decimal(350), Decimal("0.5701")),
        (1, 1, *common_values, None, None),
    ]


def test_price_record_rejection_reason_is_first_failed_check(spark):
    cases = [
        (price_record(cmName=None, date="soon"), "missing_field"),
        (7, "missing_field"),
        (price_record(date="2024-13-45", currName="FRANC"), "bad_date"),
        (price_record(umName="é" * 51, price="n/a"), "too_long"),
        (price_record(price="350"), "bad_number"),
        (price_record(usdprice=1e8), "bad_number"),
        (price_record(umName="é" * 50, mktName=" ", price=-99999999.9999), None),
    ]
    validated_df = price_pages.validate_price_records(
        create_df(spark, PRICE_PAGES, [price_page(1, *(record for record, _ in cases))])
    )
    assert collect_sorted_rows(validated_df, "position", "reason") == list(
        enumerate(reason for _, reason in cases)
    )
    assert "2024-13-45" in collect_sorted_rows(rejected(validated_df))[2][-1]


def test_malformed_json_rejects_entire_page(spark):
    valid_json = price_page(0, price_record())["payload"]
    payloads = [
        valid_json[:-1],
        valid_json + "<html>",
        valid_json + "]",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "null",
        "",
        None,
    ]
    pages_df = create_df(
        spark,
        PRICE_PAGES,
        [price_page(n, payload=text) for n, text in enumerate(payloads)],
    )
    validated_rows = collect_sorted_rows(
        price_pages.validate_price_records(pages_df),
        "page_id",
        "position",
        "reason",
        "raw_text",
    )
    assert validated_rows == [
        (n, -1, "unreadable_page", text) for n, text in enumerate(payloads)
    ]


def test_macro_records_require_year_and_country_but_not_value_or_indicator(spark):
    records = (
        macro_record(date=" 2015 ", value=None, indicator=None),
        macro_record(date="2023Q1"),
        macro_record(countryiso3code=""),
    )
    empty_page = macro_page(2, payload='[{"pages":0},null]')
    error_page = macro_page(3, payload='[{"message":"Paused"}]')
    validated_df = macro_pages.validate_macro_records(
        create_df(spark, MACRO_PAGES, [macro_page(1, *records), empty_page, error_page])
    )
    assert collect_sorted_rows(validated_df, "page_id", "position", "reason") == [
        (1, 0, None),
        (1, 1, "bad_year"),
        (1, 2, "missing_field"),
        (3, -1, "unreadable_page"),
    ]
    valid_rows = collect_rows(
        validated_df.filter("reason IS NULL"), *macro_pages.RECORD_COLUMNS
    )
    assert valid_rows == [(datetime(2015, 1, 1), "XAB", "", "", None)]


def test_numbers_are_rounded_without_floating_point_precision_loss(spark):
    payload = macro_page(1, macro_record(value=0.5))["payload"].replace(
        "0.5", "98765432109.123449999"
    )
    records_df = macro_pages.parse_macro_records(
        create_df(spark, MACRO_PAGES, [macro_page(1, payload=payload)])
    )
    assert collect_rows(records_df, "value") == [(Decimal("98765432109.1234"),)]


def test_fetch_completeness_deduplicates_price_pages(spark):
    pages = [
        price_page(1, payload="<html>"),
        price_page(2, price_record(), total=3),
        price_page(3, price_record(), price_record(), total=9),
        price_page(4, None, total=3, page_no=2),
        price_page(5, payload=None, fetch_id=2, country_code="XZZ"),
    ]
    fetches_df = price_pages.fetch_completeness(
        create_df(spark, PRICE_PAGES, pages), build.countries(spark, "XAB")
    )
    assert collect_sorted_rows(fetches_df) == [
        (1, "XAB", "XA", 3, 2, False),
        (2, "XZZ", None, None, 0, False),
    ]


def test_fetch_completeness_lists_missing_macro_pages(spark):
    pages = [
        macro_page(n, pages=4, page_no=page_no) for n, page_no in enumerate((3, 1, 3))
    ]
    pages.append(macro_page(9, page_no=2, payload='[{"pages":4},['))
    fetches_df = macro_pages.check_fetch_completeness(
        create_df(spark, MACRO_PAGES, pages)
    )
    assert collect_rows(fetches_df.drop("fetch_id", "indicator_code")) == [
        (4, 2, (2, 4), False)
    ]


def test_first_csv_resource_is_selected_even_without_url(spark):
    datasets = [
        build.dataset(
            1,
            (" CSV", "padded"),
            (None, "unknown"),
            ("csv", "first"),
            ("CSV", "second"),
        ),
        build.dataset(2, ("CSV", None), ("CSV", "second")),
        build.dataset(3, resources=None),
    ]
    resources_df = price_files.find_csv_resources(
        create_df(spark, CATALOG_DATASETS, datasets)
    ).drop("country_code")
    assert collect_sorted_rows(resources_df) == [
        (1, True, 2, "first"),
        (2, True, 0, None),
        (3, False, None, None),
    ]


def test_each_csv_file_is_parsed_using_its_own_header(spark):
    first_csv = f'\N{BYTE ORDER MARK}{HEADER}#date,#item\n2024-03-15,"Sugar, ""raw""","Old\nPort",KG,, 1.00005 \n'
    first_csv += "2019-12-15,Yam,Port,KG,QAB,1\n2024-03-15,Yam,Port,KG,QAB,\n2024-03-15,Yam,Port,KG,QAB,NaN"
    second_csv = "price,mp_month,mp_year,mktName,cmName\r\n\r\n2,3,2024,Port,\tYam \r\n"
    second_csv += '2,13,2024,Port,Yam\r\n"1,5",3,2024,P,Y'
    files_df = create_df(
        spark,
        PRICE_FILES,
        [price_file(1, first_csv), price_file(2, second_csv), price_file(3, "<html>")],
    )
    assert collect_sorted_rows(
        price_files.parse_price_lines(files_df).drop("line_no")
    ) == [
        (
            1,
            date(2024, 3, 1),
            "XAB",
            'Sugar, "raw"',
            "Old\nPort",
            "KG",
            "XOF",
            Decimal("1.0001"),
        ),
        (2, date(2024, 3, 1), "XAB", "Yam", "Port", "", "XOF", Decimal(2)),
    ]


def test_csv_price_accepts_finite_numbers_in_range_after_rounding(spark):
    valid_prices = {
        "+.5": "0.5",
        "-2.": "-2",
        "1E3": "1000",
        "0.00004" + "9" * 60: "0",
        "99999999.99994": "99999999.9999",
    }
    invalid_prices = [
        "99999999.99995",
        "1e999",
        "Infinity",
        "1_000",
        "1 000",
        "2f",
        "9" * 200_000 + "x",
    ]
    content = HEADER + "".join(
        f"2024-03,Yam,Port,KG,QAB,{text}\n" for text in [*valid_prices, *invalid_prices]
    )
    lines_df = price_files.parse_price_lines(
        create_df(spark, PRICE_FILES, [price_file(1, content)])
    )
    assert collect_sorted_rows(lines_df, "line_no", "price_local") == list(
        enumerate(map(Decimal, valid_prices.values()), start=1)
    )


def test_csv_splitting_matches_standard_library(spark, data_root):
    edge_cases = [
        'a,5" pipe,b\nc',
        '"x"y,z\r"",""""\n',
        'a,"never closed\nb,c',
        ",,\n \n",
        '"' + 'a""' * 50_000 + '",b',
    ]
    sample_df = read_table(spark, str(data_root / "sf0.001"), PRICE_FILES).filter(
        "content IS NOT NULL"
    )
    files_df = sample_df.union(
        create_df(
            spark,
            PRICE_FILES,
            [price_file(n, text) for n, text in enumerate(edge_cases)],
        )
    )
    cells = transform(csv_text.split_records(col("content")), csv_text.split_cells)
    for content, actual in collect_rows(files_df.select("content", cells)):
        reader = csv.reader(
            io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        assert actual == tuple(tuple(record) for record in reader if record)


def test_read_saved_files_extracts_partition_columns_from_paths(spark, tmp_path):
    content_by_path = {
        "pages/country_code=XBE/fetch_id=7/page_no=2/1001.json": price_page(
            0, price_record()
        )["payload"]
        + "\n",
        "files/country_code=XBE/url=https%3A%2F%2Fexample.org%2Fp.csv/5.csv": f"{HEADER}2024-03,Yam,Port,KG,,2",
    }
    for path, text in content_by_path.items():
        (tmp_path / path).parent.mkdir(parents=True)
        (tmp_path / path).write_text(text)
    pages_df = read_saved_files(spark, str(tmp_path / "pages"), PRICE_PAGES)
    assert collect_rows(pages_df, "page_id", "fetch_id", "page_no") == [(1001, 7, 2)]
    assert collect_rows(
        price_pages.parse_price_records(pages_df), "country_code", "price_local"
    ) == [("XBE", 350)]
    files_df = read_saved_files(spark, str(tmp_path / "files"), PRICE_FILES)
    assert collect_rows(files_df, "url") == [("https://example.org/p.csv",)]
    assert collect_rows(
        price_files.parse_price_lines(files_df), "file_id", "commodity"
    ) == [(5, "Yam")]
