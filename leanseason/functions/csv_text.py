"""Parse CSV text stored in a column, where each value may have its own header.

Spark's CSV reader requires files that share one header, and ``from_csv`` requires records that are already split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

# A quote opens a quoted section only at the start of a cell. All quantifiers are possessive, so matching
# takes linear time and constant stack space regardless of cell or file size.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_BODY}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())


def split_records(content: Column) -> Column:
    """Split CSV content into non-empty records, including the header. Line breaks inside quotes are preserved."""
    return regexp_extract_all(
        regexp_replace(content, rf"\A{_BYTE_ORDER_MARK}", ""), lit(_RECORD), 0
    )


def split_cells(record: Column) -> Column:
    """Split a record into cells and unquote them."""
    raw_cells = regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)
    return when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = regexp_replace(cell, rf'\A"({_QUOTED_BODY})"?', "$1")
    return when(cell.startswith('"'), replace(unquoted, lit('""'), lit('"'))).otherwise(
        cell
    )


def strip(text: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` alone removes only spaces."""
    whitespace = lit(_WHITE_SPACE)
    # Trimming a character set is slow even when there is nothing to trim, which is the common case.
    is_padded = whitespace.contains(substring(text, 1, 1)) | whitespace.contains(
        substring(text, -1, 1)
    )
    return when(is_padded, btrim(text, whitespace)).otherwise(text)


def first_non_empty(*texts: Column, default: str = "") -> Column:
    """Return the first string that is neither null nor empty, or ``default``. Whitespace counts as non-empty."""
    return coalesce(*(when(text != "", text) for text in texts), lit(default))
