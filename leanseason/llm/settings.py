"""Corpus table readers and production settings shared by the named queries and the corpus pipeline.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` for a subset of them (doc_id,
quality and toxic as 0 or 1), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from leanseason.llm import filter_audit

COMMON_LINE_MIN_DOCUMENTS = 10
GOOD_SCORE_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
WINDOW = 4096

END_ID = 2
FILE_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled good and not labelled toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of ids whose labels are reserved for evaluating the quality classifier."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def audited_filters() -> dict[str, Column | str]:
    """Return the filters whose interactions are audited, keyed by a single letter."""
    return {
        "A": filter_audit.too_few_words(100),
        "B": filter_audit.too_few_distinct_words(80),
        "C": filter_audit.too_many_capitals(10),
        "D": filter_audit.has_match("[#$%&*|]"),
        "E": filter_audit.DUPLICATE_FILTER,
    }
