"""Build small DataFrames from job metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Build a DataFrame from plan literals, avoiding the Python workers that ``createDataFrame`` would start."""
    structs = (struct(*map(lit, row)).cast(f"struct<{ddl}>") for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
