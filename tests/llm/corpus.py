"""Helpers for building small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

SYLLABLES = ("ka", "lo", "mi", "ter", "sun", "ra", "po", "vel", "di", "nor", "es", "tu")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ONE",
    "  two\twords \n",
    "no\u00a0break \u00a0 space\u2003 wide\u3000 and\x85 more\x1c \x00 controls",
    "Élan ÉLAN élan İstanbul ΣΟΦΟΣ straße e\u0301 \u0301x",
    "日本語の文章 😀😀 𝔘𝔫𝔦 ▁ ▁▁x",
    "it's, they'll. 3.14, a.b,c ... x,'s <|endoftext|>  <|endoftext|>\n\n<s> #*$%&|<>",
    "a\r\nb\r\n\r\na\r\n   indented\n\n\n",
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "size",
        "count",
        "digest",
        "node",
        "label",
        "score",
        "kept",
        "trusted",
        "in_target",
        "bucket",
    ),
    *(
        "dropped",
        "n_lines",
        "ids",
        "start",
        "length",
        "copies",
        "target",
        "host",
        "rule",
        "vote",
        "list",
        "odd.name",
    ),
)


def generate_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] += rng.choice("xyz")
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign ids and add edge cases: unusual and very long texts, null and extreme ids, a duplicate row and id."""
    rng = random.Random(99)
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 30_000), "w" * 20_000])
    )
    id_edge_cases = [
        (None, generate_text(rng, 30)),
        (None, None),
        (-(2**63), generate_text(rng, 25)),
        (2**63 - 1, generate_text(rng, 25)),
    ]
    return [*rows, *id_edge_cases, rows[0], (1, generate_text(rng, 40))]


def table(
    spark: SparkSession, rows: Sequence[tuple], **types: pa.DataType
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    extra_columns = (
        create_map(lit("extra"), lit(name)).alias(name) for name in CONFLICTING_COLUMNS
    )
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(3).select("*", *extra_columns)
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
