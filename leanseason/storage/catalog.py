"""Publish stored tables and views to the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leanseason.schemas import Table
from leanseason.storage import layout
from leanseason.storage.files import Folder
from leanseason.storage.store import COMMITS, Store

log = logging.getLogger(__name__)


class Namespace:
    """A catalog database. It contains only views, functions and external tables, so dropping it deletes no data."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_literal(Folder(spark, location).uri)}"
        )

    def qualified(self, relation: str) -> str:
        return f"`{self.name}`.`{relation}`"

    def read(self, relation: str) -> DataFrame:
        return self.spark.table(self.qualified(relation))

    def new_session(self) -> SparkSession:
        """Create a separate session with this namespace as its current database."""
        session = self.spark.newSession()
        session.sql(f"USE `{self.name}`")
        return session

    def publish_view(self, relation: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(relation)} AS {query}")

    def publish_function(
        self, name: str, parameters: str, return_type: str, body: str
    ) -> None:
        signature = f"{self.qualified(name)}({parameters}) RETURNS {return_type}"
        self.spark.sql(f"CREATE OR REPLACE FUNCTION {signature} RETURN {body}")

    def publish_files(self, table: Table, store: Store, name: str) -> None:
        """Publish a view over the store's Parquet files at ``name`` that switches to the table once it is committed.

        Nothing is copied or written, so the directory can be read-only. Committed rows are read with the files' column
        types. If those differ from the declared schema, the view keeps reading the files and a warning is logged.
        """
        external_table = self.qualified(f"{table.name}_external")
        path = f"{store.folder.uri}/{name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({table.ddl}) USING parquet LOCATION {_quote_literal(path)}"
        )
        self.spark.sql(
            f"ALTER TABLE {external_table} SET LOCATION {_quote_literal(path)}"
        )
        query = f"SELECT {_column_list_sql(table)} FROM {external_table}"
        if _has_declared_types(self.spark, table, path):
            query = _committed_or_fallback_sql(query, table, store, name)
        else:
            log.warning(
                "%s lacks some declared column types; publish it again after the first load",
                path,
            )
        self.publish_view(table.name, query)

    def publish_stored(
        self, table: Table, store: Store, columns: Sequence[str] = ("*",)
    ) -> None:
        """Publish a view, named after the table, that selects ``columns`` from the latest commit.

        The view references only paths, which Spark resolves on every query. It therefore has no state that can go
        stale, and picks up commits from any application without a refresh.
        """
        store.declare(table)
        self.publish_view(
            table.name,
            f"SELECT {', '.join(columns)} FROM ({committed_rows_sql(table, store)})",
        )


def committed_rows_sql(table: Table, store: Store) -> str:
    """Build SQL that reads the table, pruning the scan to the partitions listed in the latest commit file."""
    partition_types = layout.partition_column_types(table)
    partition_path_sql = " || '/' || ".join(
        f"'{name}=' || `{name}`" for name in partition_types
    )
    cast_exprs = (
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in partition_types.items()
    )
    return f"""
        {_latest_commit_cte(table, store.commit_folder)}
        SELECT {", ".join(layout.projection(table))} FROM (
            SELECT {_column_list_sql(table)}, {", ".join(cast_exprs)} FROM parquet.{_quote_identifier(store.path(table))}
            WHERE array_contains((SELECT folders FROM newest), {partition_path_sql})
        )
    """


def _committed_or_fallback_sql(
    fallback_sql: str, table: Table, store: Store, existing_name: str
) -> str:
    """Build SQL that reads the latest commit, or ``fallback_sql`` until the table is first committed.

    Spark rejects a nonexistent path but accepts a glob with at least one match. Both globs therefore also match
    ``existing_name``, whose files are then filtered out by name. A single lookup controls both branches of the union.
    """
    partition_globs = [f"{name}=*" for name in layout.partition_column_types(table)]
    commits_glob, data_glob = (
        f"{store.folder.uri}/{{{existing_name},{name}}}"
        for name in (COMMITS, "/".join([table.name, *partition_globs]))
    )
    store_relative_path, table_relative_path = (
        f"substring_index(_metadata.file_path, '/', -{len(partition_globs) + extra_depth})"
        for extra_depth in (2, 1)
    )
    return f"""
        {_latest_commit_cte(table, commits_glob)}
        {fallback_sql} WHERE get((SELECT folders FROM newest), 0) IS NULL
        UNION ALL
        SELECT {_column_list_sql(table)} FROM parquet.{_quote_identifier(data_glob)} WITH ('recursiveFileLookup' = 'true')
        WHERE startswith({store_relative_path}, {_quote_literal(f"{table.name}/{layout.WRITE}=")})
            AND array_contains((SELECT folders FROM newest), substring_index({table_relative_path}, '/', {len(partition_globs)}))
    """


def _latest_commit_cte(table: Table, commits_path: str) -> str:
    """Build the ``newest`` CTE: a single row with the table's ``folders`` in the latest commit.

    Commit files appear first in the query and are listed before the data, so every directory they reference is found.
    The modification time filter lets Spark open only the latest commit file.
    """
    commit_expr = (
        "from_json(string(max_by(content, path)), 'folders map<string, array<string>>')"
    )
    return f"""
        WITH commits AS (
            SELECT * FROM binaryFile.{_quote_identifier(commits_path)} WHERE endswith(_metadata.file_name, '.json')
        ), newest AS (
            SELECT {commit_expr}.folders[{_quote_literal(table.name)}] AS folders
            FROM commits WHERE modificationTime = (SELECT max_by(modificationTime, path) FROM commits)
        )
    """


def _has_declared_types(spark: SparkSession, table: Table, path: str) -> bool:
    declared_df = spark.read.schema(table.ddl).parquet(path, recursiveFileLookup=True)
    actual_dtypes = (
        spark.read.parquet(path, recursiveFileLookup=True).dtypes
        if declared_df.inputFiles()
        else []
    )
    return set(declared_df.dtypes) <= set(actual_dtypes)


def _column_list_sql(table: Table) -> str:
    return ", ".join(map(_quote_identifier, table.columns))


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
