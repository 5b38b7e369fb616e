"""Named queries on landed pages and downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leanseason.schemas import (
    CATALOG_DATASETS,
    COUNTRIES,
    MACRO_PAGES,
    PRICE_FILES,
    PRICE_PAGES,
)
from leanseason.sources import macro_pages, price_files, price_pages
from leanseason.sources.pages import ARRIVAL_ORDER
from leanseason.sources.tables import read_landed, read_table


def parse_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from all landed price pages, keeping missing prices as nulls."""
    return price_pages.parse_price_records(read_landed(spark, data_dir, PRICE_PAGES))


def parse_macro_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed records from all landed indicator pages, keeping missing values as nulls."""
    records = macro_pages.parse_macro_records(read_landed(spark, data_dir, MACRO_PAGES))
    return records.select(*ARRIVAL_ORDER, *macro_pages.RECORD_COLUMNS)


def price_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each price fetch received all its records, with the ISO2 country code needed to retry it."""
    pages = read_landed(spark, data_dir, PRICE_PAGES)
    return price_pages.fetch_completeness(pages, read_table(spark, data_dir, COUNTRIES))


def macro_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each indicator fetch received all its pages, with the missing page numbers."""
    return macro_pages.check_fetch_completeness(
        read_landed(spark, data_dir, MACRO_PAGES)
    )


def pick_csv_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV resource to download for each catalog dataset, if it has one."""
    return price_files.find_csv_resources(read_table(spark, data_dir, CATALOG_DATASETS))


def parse_price_csv(
    spark: SparkSession, data_dir: str, first_year: int = price_files.FIRST_YEAR
) -> DataFrame:
    """Return the valid lines from all downloaded price files, in either header dialect, as one typed table."""
    return price_files.parse_price_lines(
        read_landed(spark, data_dir, PRICE_FILES), first_year
    ).drop("line_no")
