"""Select CSV resources from the download catalog and parse the downloaded price files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    make_date,
    nullif,
    posexplode,
    substring,
    transform,
    upper,
    when,
)

from leanseason.functions.csv_text import (
    first_non_empty,
    split_cells,
    split_records,
    strip,
)
from leanseason.operators.execution import select_many_once, select_once
from leanseason.schemas import PRICE
from leanseason.sources.pages import any_empty

FIRST_YEAR = 2020
DEFAULT_CURRENCY = "XOF"

# Header names for each column across the two dialects, in order of preference.
HEADER_ALIASES = {
    "date": ("date",),
    "year": ("mp_year",),
    "month": ("mp_month",),
    "commodity": ("cm_name", "cmName"),
    "market_name": ("mkt_name", "mktName"),
    "unit": ("um_name", "umName"),
    "currency": ("cur_name", "currName"),
    "price": ("mp_price", "price"),
}

# Columns that sort lines in download order.
LINE_ORDER = ("file_id", "line_no")

_VALUE_COLUMNS = ("commodity", "market_name", "unit", "currency", "price_local")

# A finite number without thousands separators.
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d{1,3})?\z"


def find_csv_resources(datasets: DataFrame) -> DataFrame:
    """Return the position and URL of each dataset's first CSV resource, with a ``found`` flag."""
    formats = transform("resources", lambda resource: upper(resource.format))
    position = (nullif(array_position(formats, "CSV"), lit(0)) - 1).cast("int")
    return datasets.withColumn("position", position).select(
        "dataset_id",
        "country_code",
        col("position").isNotNull().alias("found"),
        "position",
        get("resources", "position").url.alias("url"),
    )


def select_file_ids(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the ``file_id`` of each file referenced as a dataset's CSV resource. No content is read or shuffled."""
    selected_urls = find_csv_resources(datasets).select("url").distinct()
    return (
        files.select("file_id", "url")
        .join(selected_urls, "url", "left_semi")
        .select("file_id")
    )


def parse_price_lines(files: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Parse each file using its own header and return the valid lines, with ``line_no`` for ordering.

    A valid line has a month in ``first_year`` or later, a commodity, a market and a price. The same rule
    filters out tag lines, footers and non-CSV files.
    """
    file_records = select_once(
        files, "file_id", "country_code", records=split_records(col("content"))
    )
    valid_lines = _parse_and_validate(file_records, first_year).filter(
        col("reason").isNull()
    )
    return valid_lines.select(*LINE_ORDER, "period", "country_code", *_VALUE_COLUMNS)


def validate_price_lines(chunks: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return every line in the chunks read by ``csv_splits``, with its zero-based ``position`` and parsed values.

    Lines that :func:`parse_price_lines` would drop have ``reason`` and ``raw_text`` set.
    """
    return _parse_and_validate(chunks, first_year).select(
        "file_id",
        (col("lines_before") + col("line_no") - 1).alias("position"),
        *("country_code", "period", *_VALUE_COLUMNS, "reason"),
        when(col("reason").isNotNull(), col("record")).alias("raw_text"),
    )


def _parse_and_validate(chunks: DataFrame, first_year: int) -> DataFrame:
    """Parse ``records`` into one typed row per line after the header, with the first matching rejection reason."""
    passthrough_columns = [name for name in chunks.columns if name != "records"]
    typed = select_many_once(
        _extract_cells(chunks, passthrough_columns),
        *(*passthrough_columns, "line_no", "record"),
        year=_parse_date_part(1, 4, "year"),
        month=_parse_date_part(6, 2, "month"),
        commodity=strip(col("commodity")),
        market_name=strip(col("market_name")),
        unit=strip(col("unit")),
        currency=strip(first_non_empty(col("currency"), default=DEFAULT_CURRENCY)),
        written_price=strip(col("price")),
        price_local=_parse_price(strip(col("price"))),
    )
    has_valid_date = coalesce(
        col("year").between(1, 9999) & col("month").between(1, 12), lit(False)
    )
    reason = (
        when(
            ~has_valid_date,
            when(col("record").isNull(), "too_long").otherwise("bad_date"),
        )
        .when(col("year") < first_year, "too_old")
        .when(any_empty("commodity", "market_name", "written_price"), "missing_field")
        .when(col("price_local").isNull(), "bad_number")
    )
    return typed.withColumns(
        {
            "reason": reason,
            "period": when(has_valid_date, make_date("year", "month", lit(1))),
        }
    )


def _extract_cells(chunks: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    """Return one row per data line with the text of each ``HEADER_ALIASES`` column, empty if the file lacks it."""
    with_header = chunks.withColumn("header", split_cells(get("records", 0)))
    header_indexes = {
        f"at_{name}": _header_index(name)
        for aliases in HEADER_ALIASES.values()
        for name in aliases
    }
    with_indexes = select_once(
        with_header, *passthrough_columns, "records", **header_indexes
    )
    lines = with_indexes.select(
        "*", posexplode("records").alias("line_no", "record")
    ).filter("line_no > 0")
    raw_values = {
        column: first_non_empty(*(get("cells", f"at_{name}") for name in aliases))
        for column, aliases in HEADER_ALIASES.items()
    }
    with_cells = lines.withColumn("cells", split_cells(col("record")))
    return select_many_once(
        with_cells, *passthrough_columns, "line_no", "record", **raw_values
    )


def _header_index(name: str) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in the header, or null if it is absent."""
    return expr(
        f"size(header) - CAST(nullif(array_position(reverse(header), '{name}'), 0) AS INT)"
    )


def _parse_date_part(start: int, length: int, fallback_col: str) -> Column:
    text = when(col("date") != "", substring("date", start, length)).otherwise(
        col(fallback_col)
    )
    return text.try_cast("int")


def _parse_price(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(PRICE))
