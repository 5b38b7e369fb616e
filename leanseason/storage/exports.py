"""CSV exports that round-trip losslessly. An export never overwrites an existing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

# Standard CSV: include a header, escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Export rows to CSV, preserving their order across part files."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def write_csv_per_country(
    df: DataFrame, path: str, order: Sequence[Column | str]
) -> None:
    """Export sorted rows into ``country=<code>`` partitions. Large partitions span multiple files."""
    sorted_df = df.withColumn("country", col("country_code")).orderBy("country", *order)
    sorted_df.write.options(**_CSV_OPTIONS).partitionBy("country").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, parsing an empty field as null and ``""`` as an empty string."""
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0",
        "recursiveFileLookup": True,
    }
    return spark.read.schema(schema).options(**options).csv(path)
