"""A streaming source over a fetcher's landing directory. Spark's built-in file sources emit no row for an empty file.

An offset is the set of arrival numbers in the directory, encoded as ranges, and a micro-batch is the difference between
two offsets. The source therefore ignores modification times, picks up late-arriving files, and persists no state of its
own. Ingested files can be archived to keep the listing small.
"""

from __future__ import annotations

import json
import zlib
from base64 import b64decode, b64encode
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, batched, groupby, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from leanseason.operators.execution import portable
from leanseason.schemas import Table
from leanseason.sources.landing import (
    FILE_DDL,
    parse_arrival_number,
    to_landing_schema,
    read_files,
    saved_under,
)
from leanseason.storage.files import Folder
from leanseason.storage.task_files import file_system

# Approximate maximum bytes per task, and the estimated cost in bytes of opening a file.
TASK_BYTES = 64 << 20
FILE_OPEN_COST_BYTES = 16 << 10

# Each gap in the arrival numbers adds a range. Spark keeps several copies of an offset, so large ones are compressed.
MAX_UNCOMPRESSED_BOUNDARIES = 1000

_SIZE_LOOKUP_BATCH_SIZE = 10_000


def stream_saved_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream the files arriving under ``path`` as rows of the price page or indicator page table."""
    spark.dataSource.register(SavedFilesDataSource)
    reader = spark.readStream.format(SavedFilesDataSource.name()).option(
        "tasks", spark.sparkContext.defaultParallelism
    )
    return to_landing_schema(reader.load(Folder(spark, path).uri), table).select(
        *table.columns
    )


@portable
class SavedFilesDataSource(DataSource):
    """Streaming file source with options ``path`` (the directory) and ``tasks`` (the parallelism for small batches)."""

    @classmethod
    def name(cls) -> str:
        return "saved_files"

    def schema(self) -> str:
        return FILE_DDL

    def streamReader(self, schema: StructType) -> SavedFilesReader:
        return SavedFilesReader(self.options["path"], int(self.options["tasks"]))


class SavedFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, tasks: int):
        self._folder, self._tasks = folder, tasks
        self._offered: dict[int, str] = {}
        self._offset = self.initialOffset()

    def initialOffset(self) -> dict:
        return {"edges": []}

    def latestOffset(self) -> dict:
        """Return the current offset, whose ``edges`` alternate between inclusive range starts and exclusive ends."""
        listing = self._listing()
        if not listing.keys() <= self._offered.keys():
            # A listing can miss a file yet include a later one. A second listing is guaranteed to include it.
            max_number = max(listing)
            listing = {
                number: path
                for number, path in self._listing().items()
                if number <= max_number
            }
        if listing.keys() != self._offered.keys():
            self._offset = _encode_offset(
                sorted(listing.keys() ^ {number + 1 for number in listing})
            )
        self._offered = listing
        return self._offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        start_boundaries = _decode_offset(start)
        end_boundaries = _decode_offset(end)
        ranges = map(range, end_boundaries[::2], end_boundaries[1::2])
        pending = [
            number
            for numbers in ranges
            for number in numbers
            if bisect_right(start_boundaries, number) % 2 == 0
        ]
        listing = (
            self._offered if self._offered.keys() >= set(pending) else self._listing()
        )
        if missing := set(pending) - listing.keys():
            raise FileNotFoundError(
                f"File {min(missing)} was taken out of {self._folder} before it was loaded"
            )
        filesystem, _ = file_system(self._folder)
        info_batches = (
            filesystem.get_file_info([listing[number] for number in batch])
            for batch in batched(pending, _SIZE_LOOKUP_BATCH_SIZE)
        )
        costs = [
            (info.size or 0) + FILE_OPEN_COST_BYTES
            for infos in info_batches
            for info in infos
        ]
        task_bytes = min(TASK_BYTES, sum(costs) // self._tasks + 1)
        task_groups = groupby(
            zip(accumulate(costs, initial=0), pending),
            lambda entry: entry[0] // task_bytes,
        )
        partition_paths = [
            [listing[number] for _, number in group] for _, group in task_groups
        ]
        return [InputPartition(paths) for paths in partition_paths or [[]]]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return read_files(self._folder, partition.value)

    def _listing(self) -> dict[int, str]:
        listing: dict[int, str] = {}
        for path in saved_under(*file_system(self._folder)):
            if (
                existing_path := listing.setdefault(parse_arrival_number(path), path)
            ) != path:
                raise ValueError(f"{existing_path} and {path} have the same number")
        return listing


def _encode_offset(boundaries: list[int]) -> dict:
    if len(boundaries) <= MAX_UNCOMPRESSED_BOUNDARIES:
        return {"edges": boundaries}
    deltas_json = json.dumps(
        [current - previous for previous, current in pairwise([0, *boundaries])],
        separators=(",", ":"),
    )
    return {"steps": b64encode(zlib.compress(deltas_json.encode(), level=1)).decode()}


def _decode_offset(offset: dict) -> list[int]:
    if "edges" in offset:
        return offset["edges"]
    return list(accumulate(json.loads(zlib.decompress(b64decode(offset["steps"])))))
