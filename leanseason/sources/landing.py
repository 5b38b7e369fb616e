"""Read and write API responses and downloads as plain files in a landing folder.

Each file is named by its arrival number, and ``column=value`` partition folders hold the request parameters::

    country_code=XAB/fetch_id=7/page_no=1/1001.json                             a price page
    indicator_code=SP.POP/indicator_name=People/fetch_id=8/page_no=1/1002.json  an indicator page
    country_code=XAB/url=https%3A%2F%2Fexample.org%2Fprices.csv/1003.csv        a price file

Values too long for a folder name go in a metadata sidecar (read as ``description``): ``1003.meta`` holds a JSON object
with the other columns. A fetcher writes the sidecar first, and gives the data file its final name only once it is
complete. All other file names are ignored, as are folders whose names start with a dot or an underscore.

Alternatively, a complete set of files is stored in a flat folder, with an ``_index`` Parquet table holding each file's
other columns, so no file listing is needed. Tasks list and open the files through ``pyarrow.fs``.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nullif,
    regexp_extract,
    replace,
    struct,
    timestamp_micros,
    to_json,
    try_url_decode,
)

from leanseason.operators.execution import portable, ensure_parallelism
from leanseason.schemas import MACRO_PAGES, PRICE_FILES, PRICE_PAGES, Field, Table
from leanseason.storage.files import Folder
from leanseason.storage.task_files import file_system

# Schema of a saved file as read by tasks. The path is relative to the landing folder.
FILE_DDL = "number bigint, path string, size_bytes bigint, modified_us bigint, description binary, bytes binary"
_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_FILE_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[sql_type])
    for name, sql_type in map(str.split, FILE_DDL.split(","))
)

_SAVED_FILE_PATTERN = re.compile(r"(-?[0-9]+)\.(?!meta\Z)[A-Za-z]+")
# Use a prime so arrival numbers are distributed evenly across subfolders regardless of their stride.
_NUM_SUBFOLDERS = 251
_FILES_PER_BATCH = 64
_INDEX_PATH = "_index/files"

# Columns derived from a file's name, modification time and content.
FILE_DERIVED_COLUMNS = {
    PRICE_PAGES: ("page_id", "fetched_at", "payload"),
    MACRO_PAGES: ("page_id", "fetched_at", "payload"),
    PRICE_FILES: ("file_id", "downloaded_at", "content"),
}


def read_saved_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the files under ``path``, including empty ones, as price page, indicator page or price file rows."""
    if (folder := Folder(spark, path)).exists(_INDEX_PATH):
        return _read_indexed(spark, folder.uri, table)
    return to_landing_schema(
        _scan_folder(spark, folder.uri, with_content=True), table
    ).select(*table.columns)


def list_saved_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """List saved files with ``path`` and ``size_bytes`` instead of their content, which may not fit in a row."""
    (id_col, _, content_col), folder = FILE_DERIVED_COLUMNS[table], Folder(spark, path)
    listing = to_landing_schema(
        _scan_folder(spark, folder.uri, with_content=False), table
    ).drop(content_col)
    if folder.exists(_INDEX_PATH):
        return _read_index(spark, folder.uri, table).join(
            listing.select(id_col, "path", "size_bytes"), id_col
        )
    return listing


def to_landing_schema(files: DataFrame, table: Table) -> DataFrame:
    """Convert ``FILE_DDL`` rows to a landing table's columns, followed by ``path`` and ``size_bytes``."""
    id_col, timestamp_col, content_col = FILE_DERIVED_COLUMNS[table]

    def extract_metadata(field: Field) -> Column:
        partition_value = nullif(
            regexp_extract("path", f"(?:^|/){field.name}=([^/]*)/", 1), lit("")
        )
        decoded = try_url_decode(replace(partition_value, lit("+"), lit("%2B")))
        return coalesce(col("description")[field.name], decoded, partition_value).cast(
            field.type
        )

    columns = {field.name: extract_metadata(field) for field in table.fields}
    columns[timestamp_col] = coalesce(
        columns[timestamp_col], timestamp_micros("modified_us")
    )
    columns |= {id_col: col("number"), content_col: col("bytes").cast("string")}
    parsed = files.withColumn(
        "description",
        from_json(col("description").cast("string"), "map<string, string>"),
    )
    return parsed.select(
        *(column.alias(name) for name, column in columns.items()), "path", "size_bytes"
    )


def save_with_metadata(rows: DataFrame, path: str, table: Table) -> None:
    """Append each row to a folder as a sidecar and a data file, like a fetcher. Null content writes an empty file."""
    (id_col, _, content_col), uri, suffix = (
        FILE_DERIVED_COLUMNS[table],
        Folder(rows.sparkSession, path).uri,
        _file_extension(table),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(uri)
        for batch in batches:
            file_ids = batch[0].to_pylist()
            for folder in {file_id % _NUM_SUBFOLDERS for file_id in file_ids}:
                system.create_dir(f"{root}/{folder}")
            for file_id, *contents in zip(file_ids, batch[1], batch[2]):
                for extension, content in zip((".meta", suffix), contents):
                    file_path = (
                        f"{root}/{file_id % _NUM_SUBFOLDERS}/{file_id}{extension}"
                    )
                    with system.open_output_stream(
                        file_path, compression=None
                    ) as stream:
                        stream.write(content.as_buffer())
        yield from ()

    json_options = {
        "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }
    files = rows.select(
        id_col,
        to_json(struct(*_index_table(table).columns), json_options),
        coalesce(content_col, lit("")),
    )
    files.toDF("name", "description", "text").mapInArrow(
        write_partition, "name bigint"
    ).write.save(format="noop", mode="append")


def save_files(rows: DataFrame, path: str, table: Table) -> None:
    """Write each row's non-null content unchanged to a UTF-8 file in a new folder. The index is committed last."""
    (id_col, _, content_col), uri, suffix = (
        FILE_DERIVED_COLUMNS[table],
        Folder(rows.sparkSession, path).uri,
        _file_extension(table),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(uri)
        system.create_dir(folder)
        for batch in batches:
            for file_id, content in zip(batch[id_col].to_pylist(), batch[content_col]):
                with system.open_output_stream(f"{folder}/{file_id}{suffix}") as stream:
                    stream.write(content.as_buffer())
            yield batch.drop_columns(content_col)

    non_null_rows = rows.select(*table.columns).filter(col(content_col).isNotNull())
    non_null_rows.mapInArrow(write_partition, _index_table(table).ddl).write.parquet(
        f"{uri}/{_INDEX_PATH}"
    )


def _read_indexed(spark: SparkSession, uri: str, table: Table) -> DataFrame:
    (id_col, _, content_col), suffix = FILE_DERIVED_COLUMNS[table], _file_extension(
        table
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, folder = file_system(uri)
        for entries in (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        ):
            contents = []
            for file_id in entries[id_col].to_pylist():
                with system.open_input_file(f"{folder}/{file_id}{suffix}") as stream:
                    contents.append(stream.read())
            yield entries.append_column(content_col, pa.array(contents, pa.binary()))

    files = ensure_parallelism(_read_index(spark, uri, table)).mapInArrow(
        read_partition, f"{_index_table(table).ddl}, {content_col} binary"
    )
    return files.withColumn(content_col, col(content_col).cast("string")).select(
        *table.columns
    )


def _read_index(spark: SparkSession, uri: str, table: Table) -> DataFrame:
    return spark.read.schema(_index_table(table).ddl).parquet(f"{uri}/{_INDEX_PATH}")


def _index_table(table: Table) -> Table:
    return table.only(
        *(name for name in table.columns if name != FILE_DERIVED_COLUMNS[table][2])
    )


def _file_extension(table: Table) -> str:
    return ".csv" if table == PRICE_FILES else ".json"


def _scan_folder(spark: SparkSession, uri: str, with_content: bool) -> DataFrame:
    """Scan a folder into ``FILE_DDL`` rows, listing subfolders in parallel and repartitioning the files for reading."""

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(uri)
        entries = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
        yield _build_path_batch(
            [entry.path for entry in entries if _is_saved_file(entry)], are_files=True
        )
        yield _build_path_batch(
            [e.path for e in entries if not (e.is_file or _is_hidden(e, root))],
            are_files=False,
        )

    def list_leaf_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            folders = (
                entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
            )
            yield from (
                _build_path_batch(saved_under(system, folder), are_files=True)
                for folder in folders
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read_files(
            uri,
            (path for batch in batches for path in batch["path"].to_pylist()),
            with_content,
        )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entry_ddl = "path string, is_file boolean"
    root_entries = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_top_level, entry_ddl)
        .repartition(num_partitions, "path")
    )
    return (
        root_entries.mapInArrow(list_leaf_files, entry_ddl)
        .repartition(num_partitions, "path")
        .mapInArrow(read_partition, FILE_DDL)
    )


@portable
def saved_under(system: fs.FileSystem, folder: str) -> list[str]:
    """Recursively list the saved file paths in a folder. Return an empty list if it does not exist yet."""
    if isinstance(system, fs.LocalFileSystem):
        return _list_local_files(folder)
    entries = system.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=True)
    )
    return [
        entry.path
        for entry in entries
        if _is_saved_file(entry) and not _is_hidden(entry, folder)
    ]


def _list_local_files(folder: str) -> list[str]:
    """List files by name only, avoiding the per-entry stat call that Arrow would make on a mounted disk."""
    paths = []
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_file():
                if _SAVED_FILE_PATTERN.fullmatch(entry.name):
                    paths.append(entry.path)
            elif entry.is_dir() and not entry.name.startswith((".", "_")):
                paths += _list_local_files(entry.path)
    return paths


def parse_arrival_number(path: str) -> int:
    return int(path[path.rfind("/") + 1 : path.rindex(".")])


def read_files(
    uri: str, paths: Iterable[str], with_content: bool = True
) -> Iterator[pa.RecordBatch]:
    """Read the given files under ``uri`` into ``FILE_DDL`` batches. Runs inside a task."""
    system, root = file_system(uri)

    def read_bytes(path: str) -> bytes:
        with system.open_input_file(path) as stream:
            return stream.read()

    def build_row(file: fs.FileInfo) -> dict:
        relative_path = file.path.removeprefix(f"{root}/")
        row = {
            "number": parse_arrival_number(file.path),
            "path": relative_path,
            "size_bytes": file.size,
        }
        with suppress(FileNotFoundError):
            row["description"] = read_bytes(f"{file.path.rpartition('.')[0]}.meta")
        return row | {
            "modified_us": file.mtime_ns // 1000,
            "bytes": read_bytes(file.path) if with_content else None,
        }

    for path_batch in batched(paths, _FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(
            [build_row(file) for file in system.get_file_info(list(path_batch))],
            _FILE_SCHEMA,
        )


def _is_saved_file(entry: fs.FileInfo) -> bool:
    return entry.is_file and _SAVED_FILE_PATTERN.fullmatch(entry.base_name) is not None


def _is_hidden(entry: fs.FileInfo, folder: str) -> bool:
    return any(
        name.startswith((".", "_"))
        for name in entry.path.removeprefix(folder).split("/")
    )


def _build_path_batch(paths: list[str], are_files: bool) -> pa.RecordBatch:
    rows = [{"path": path, "is_file": are_files} for path in paths]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema({"path": pa.string(), "is_file": pa.bool_()})
    )
