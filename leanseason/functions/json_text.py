"""Strict JSON parsing for documents of any size, preserving numbers exactly as written.

Spark's streaming JSON parser has no document size limit and keeps the last value of a duplicate key, but it converts
numbers to doubles and cannot distinguish ``"5"`` from ``5`` or ``"[]"`` from ``[]``. A single linear pass therefore
*tags* numbers and ambiguous strings before parsing: ``5`` becomes ``"5|"`` and ``"[]"`` becomes ``"|[]"``.
In this module, a *value* is a string column holding a scalar from a tagged document, an object or array serialized as
JSON, or null if the value is missing or a JSON ``null``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    greatest,
    left,
    lit,
    raise_error,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
    when,
)

# Every quantifier is possessive or inside an atomic or possessive group: matching takes linear time and constant stack.
_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
# Java's regex engine is fastest with a greedy star on a character class that lists its members individually.
_GAP = r'[^"0123456789-]*'
_PLAIN_TEXT = r'"(?![\[{]|true"|false"|end")[^"\\|]*"'
_NEXT_SCALAR = rf'\G((?>{_GAP})(?:(?:{_PLAIN_TEXT}|"{_BODY}"\s*+:){_GAP})*+)(?:({_NUMBER})(?!\s*+:)|"({_BODY})")'

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Parser limits that are not configurable.
_MAX_KEY_LENGTH = 50_000
_MAX_NESTING_DEPTH = 999


def parse_document(text: Column | str, wanted: str = "[{") -> Column:
    """Parse text into a tagged value, returning null unless the entire input is valid JSON.

    Input exceeding the parser's limits fails the job if it starts with a ``wanted`` bracket; otherwise it yields null.

    Spark stops parsing after the first value and would accept ``{} <html>``. The input is therefore wrapped in an array
    whose second element must be the untagged sentinel ``"end"``, which the input itself cannot produce.
    """
    text = col(text) if isinstance(text, str) else text
    tagged = regexp_replace(text, _NEXT_SCALAR, '$1"$2|$3"')
    wrapped = from_json(
        concat(lit("["), tagged, lit(',"end"]')), "array<string>", _STRICT
    )
    limits_message = f"a key of over {_MAX_KEY_LENGTH} characters or over {_MAX_NESTING_DEPTH} levels"
    limit_error = raise_error(
        concat(lit(f"A JSON document has {limits_message}: "), left(text, lit(200)))
    )

    def unwrap(wrapper: Column) -> Column:
        return when(get(wrapper, 1) == "end", wrapper[0]).when(
            _exceeds_limits(text, wanted), limit_error
        )

    # Bind the wrapper array to a lambda argument so that it is parsed only once for both lookups.
    return transform(array(wrapped), unwrap)[0]


def _exceeds_limits(text: Column, wanted: str) -> Column:
    """Check whether text starts with a ``wanted`` bracket, is balanced, and exceeds the key length or depth limit."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).when(
            bracket.isin("]", "}"), -1
        ).otherwise(0)
        return array(depth, greatest(acc[1], depth))

    def check_limits(acc: Column) -> Column:
        has_long_key = text.rlike(
            rf'[{{,]\s*+"(?:[^"\\]|\\.){{{_MAX_KEY_LENGTH + 1},}}+"\s*+:'
        )
        return (acc[0] == 0) & ((acc[1] > _MAX_NESTING_DEPTH) | has_long_key)

    brackets = split(regexp_replace(text, rf'"{_BODY}"?+|[^"\[\]{{}}]++', ""), "")
    has_expected_root = text.rlike(rf"\A\s*+[{re.escape(wanted)}]")
    return has_expected_root & aggregate(
        brackets, array(lit(0), lit(0)), update_depth, check_limits
    )


def members(value: Column, *names: str) -> Column:
    """Extract the named members of a JSON object as a struct; null if the value is not an object."""
    return when(
        is_object(value),
        from_json(value, ", ".join(f"`{name}` string" for name in names), _STRICT),
    )


def array_elements(value: Column, member: str | None = None) -> Column:
    """Return the array elements of ``value``, or of its ``member`` if given; null if that is not an array."""
    if member is None:
        return when(value.startswith("["), from_json(value, "array<string>", _STRICT))
    return when(
        is_object(value), from_json(value, f"`{member}` array<string>", _STRICT)[member]
    )


def is_object(value: Column) -> Column:
    return value.isNotNull() & value.startswith("{")


def as_text(value: Column) -> Column:
    """Return a JSON string or number as untagged text; null for arrays, objects and booleans."""
    is_non_text = (
        value.startswith("{") | value.startswith("[") | value.isin("true", "false")
    )
    return (
        when(value.startswith("|"), substr(value, lit(2)))
        .when(value.endswith("|"), substring_index(value, "|", 1))
        .when(~is_non_text, value)
    )


def as_number(value: Column, decimal_type: str) -> Column:
    """Cast a JSON number to a decimal, rounding half away from zero; null for non-numbers and on overflow."""
    # Check the approximate magnitude first, because casting an extreme exponent to decimal is very slow.
    magnitude = F.abs(_number_text(value).try_cast("double"))
    return (
        when(magnitude < 1e-40, "0")
        .when(magnitude < 1e38, _number_text(value))
        .try_cast(decimal_type)
    )


def as_integer(value: Column, integer_type: str) -> Column:
    """Cast a JSON number with no fraction or exponent to an integer; null for anything else."""
    return _number_text(value).try_cast(integer_type)


def as_json(value: Column) -> Column:
    """Return the value with its tags removed, for display."""
    untagged = regexp_replace(value, rf'"({_NUMBER})\|"|(")\|?+({_BODY}")', "$1$2$3")
    return coalesce(as_text(value), untagged, lit("null"))


def _number_text(value: Column) -> Column:
    return when(
        value.endswith("|") & ~value.startswith("|"), substring_index(value, "|", 1)
    )
