"""Column expressions for text and URLs, shared by several operators."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    from_json,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    substring,
    transform,
    translate,
    unhex,
)

WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text_col: str) -> Column:
    return coalesce(text_col, lit(""))


def words(text_col: str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(or_empty(text_col), lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text_col: str) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash. Null is treated as an empty string."""
    return unhex(substring(sha2(or_empty(text_col), 256), 1, 32))


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return ascii_lower(regexp_extract(or_empty(url_col), "://([^/?#]*)", 1))


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if there is none."""
    return regexp_extract(or_empty(url_col), "://[^/?#]*([^?#]*)", 1)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than for every reference and array element."""
    return transform(array(value), lambda x: func(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call; ``lit`` sends a list element by element."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so it is evaluated once per row even if downstream filters reference it.
    """
    inlined_fields = inline(array(struct))
    added_cols = {name.lower() for name in df.select(inlined_fields).columns}
    passthrough_cols = [
        "`{}`".format(name.replace("`", "``"))
        for name in df.columns
        if name.lower() not in added_cols
    ]
    return df.select(*passthrough_cols, inlined_fields)
