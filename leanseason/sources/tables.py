"""Read input tables from a data directory containing one ``<table>.parquet`` file or directory per table.

The data directory can also be a store. A table committed there takes precedence over its Parquet file, so
queries see data from subsequent loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leanseason.operators.execution import ensure_parallelism
from leanseason.schemas import Table
from leanseason.storage.catalog import Namespace
from leanseason.storage.store import Store


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema, ignoring any extra columns in the files."""
    return read_tables(spark, data_dir, table)[0]


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a single snapshot, isolated from concurrent loads."""
    snapshot = Store(spark, data_dir).snapshot()

    def read_parquet(table: Table) -> DataFrame:
        return spark.read.schema(table.ddl).parquet(f"{data_dir}/{_file(table)}")

    return [
        snapshot.read(table) if snapshot.folders(table) else read_parquet(table)
        for table in tables
    ]


def publish_table(namespace: Namespace, data_dir: str, table: Table) -> None:
    """Publish a view over the data that :func:`read_table` reads, without copying it.

    The view reflects every commit, including the first, which supersedes the plain Parquet file. Republishing after the
    first commit does not change the results, but lets the view skip that file and use partition pruning.
    """
    store = Store(namespace.spark, data_dir)
    if store.snapshot().folders(table):
        namespace.publish_stored(table, store)
    else:
        namespace.publish_files(table, store, _file(table))


def _file(table: Table) -> str:
    return f"{table.name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read raw pages or files with enough parallelism for parsing; their compressed size understates the work."""
    return ensure_parallelism(read_table(spark, data_dir, table))
