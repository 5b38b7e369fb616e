"""Read a CSV file in parallel, even when its quoted fields contain line breaks.

Spark's CSV reader either splits at every line break or reads a file in one task, and it uses one header for all files.
This module divides a file into *splits* at arbitrary byte offsets. The first pass scans each split for both possible
start states, inside and outside quotes (Ge et al., "Speculative Distributed CSV Data Parsing", 2019). A window over
those summaries resolves the actual state and the number of preceding records. The second pass reads the records that
start in each split. A single-split file is read only once, and field parsing is left to Spark.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from leanseason.operators.execution import portable
from leanseason.operators.ranking import with_preceding_total
from leanseason.storage.task_files import file_system

SPLIT_BYTES = 16 << 20

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 << 10

# An unclosed quote turns the rest of a file into one record. Records over this size are counted but not read.
LONGEST_RECORD = 64 << 20

PIECE_RECORDS = 4096
_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'


@portable
class CsvFile:
    """Record reader for an open file. Unquoted line breaks delimit records; quotes open only at a field's start."""

    READ_AHEAD = 64 << 10

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._origin = (
            len(BOM_UTF8) if file.read_at(len(BOM_UTF8), 0) == BOM_UTF8 else 0
        )

    def summary(self, start: int, end: int, quoted: bool) -> tuple[int, bool]:
        """Return how many records start in a split and whether it ends inside quotes, given its initial quote state."""
        starts, _, quoted = self._edges(start, end, quoted)
        return len(starts), quoted

    def records(self, start: int, end: int, quoted: bool) -> list[bytes | None]:
        """Return the records that start in a split, wherever they end, with None for any over ``LONGEST_RECORD``."""
        starts, ends, quoted = self._edges(start, end, quoted)
        if not len(starts):
            return []
        ends = ends[ends > starts[0]]
        while (
            len(ends) < len(starts)
            and end < self._size
            and end - starts[-1] <= LONGEST_RECORD
        ):
            _, next_ends, quoted = self._edges(end, end + self.READ_AHEAD, quoted)
            ends = np.append(ends, next_ends[:1])
            end = end + self.READ_AHEAD
        ends = np.append(ends, min(end, self._size))[: len(starts)]
        text = self._file.read_at(ends[-1] - starts[0], starts[0])
        spans = zip((starts - starts[0]).tolist(), (ends - starts[0]).tolist())
        return [
            text[first:last] if last - first <= LONGEST_RECORD else None
            for first, last in spans
        ]

    def header(self) -> bytes | None:
        """Return the first record. The file must contain at least one."""
        starts = range(0, self._size, self.READ_AHEAD)
        return next(
            record
            for start in starts
            for record in self.records(start, start + self.READ_AHEAD, False)
        )

    def _cut(self, offset: int) -> int:
        """Advance a split boundary past the byte order mark and any run of quotes, since the run's length matters."""
        if offset <= self._origin:
            return self._origin
        while offset < self._size and (
            lookahead := self._file.read_at(256, offset)
        ).startswith(b'"'):
            offset += len(lookahead) - len(lookahead.lstrip(b'"'))
        return min(offset, self._size)

    def _edges(
        self, start: int, end: int, quoted: bool
    ) -> tuple[np.ndarray, np.ndarray, bool]:
        """Return the record start and end offsets in a split, and whether the split ends inside quotes."""
        start, end = self._cut(start), self._cut(end)
        prev_byte = (
            b"\n"
            if start == self._origin
            else self._file.read_at(1, start - 1).replace(b'"', b" ")
        )
        data = np.frombuffer(
            prev_byte + self._file.read_at(end - start, start), np.uint8
        )
        run_bounds = np.flatnonzero(np.diff(data == _QUOTE, append=False))
        before_odd_run = run_bounds[::2][(run_bounds[1::2] - run_bounds[::2]) % 2 == 1]
        # Even-length quote runs have no effect. Odd ones toggle the state after a delimiter; elsewhere they only close.
        toggles = np.isin(data[before_odd_run], (_COMMA, _RETURN, _LINE_FEED))
        num_toggles = quoted + np.cumsum(toggles)
        in_quotes = np.append(
            quoted,
            (num_toggles - np.maximum.accumulate(np.where(toggles, 0, num_toggles))) % 2
            == 1,
        )
        is_break = (data == _RETURN) | (data == _LINE_FEED)
        breaks = np.flatnonzero(is_break)
        is_break[breaks] = ~in_quotes[np.searchsorted(before_odd_run, breaks)]
        is_start = is_break[:-1] & ~is_break[1:]
        is_end = ~is_break[:-1] & is_break[1:]
        return (
            start + np.flatnonzero(is_start),
            start + np.flatnonzero(is_end),
            bool(in_quotes[-1]),
        )


def read_records(
    files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read records in order from files listed by ``file_id``, ``path`` (relative to ``folder``) and ``size_bytes``.

    Each output row is a chunk of one file: the file's other columns, ``records`` with the header prepended, and
    ``lines_before``, the number of data lines preceding the chunk. Empty and header-only files produce no rows.
    """
    starts = explode(
        sequence(lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(split_bytes))
    )
    end = least(col("start") + split_bytes, "size_bytes")
    splits = files.withColumn("start", starts).withColumns(
        {"end": end, "cost": end - col("start") + OPENING_BYTES}
    )
    total_cost = splits.agg(F.sum("cost")).first()[0] or 0
    task_bytes = min(
        split_bytes + OPENING_BYTES,
        total_cost // files.sparkSession.sparkContext.defaultParallelism + 1,
    )
    weighted_splits = with_preceding_total(
        splits, ["file_id", "start"], "cost", "cost_before"
    )

    def repartition_by_cost(df: DataFrame) -> DataFrame:
        partitioned = df.repartitionById(
            total_cost // task_bytes + 1, expr(f"int(cost_before DIV {task_bytes})")
        )
        return partitioned.sortWithinPartitions("file_id", "start")

    summary_ddl = f"{weighted_splits.schema.toDDL()}, counts array<bigint>, ends_quoted array<boolean>"
    summaries = repartition_by_cost(weighted_splits).mapInArrow(
        lambda batches: _summarise_splits(batches, folder), summary_ddl
    )
    metadata = files.drop("path", "size_bytes")
    columns = metadata.columns
    chunk_ddl = f"{metadata.schema.toDDL()}, lines_before bigint, records array<binary>"
    chunks = repartition_by_cost(_resolve_split_states(summaries)).mapInArrow(
        lambda batches: _read_chunks(batches, folder, columns), chunk_ddl
    )
    return chunks.withColumn("records", col("records").cast("array<string>"))


def _resolve_split_states(summaries: DataFrame) -> DataFrame:
    """Add each split's initial quote state (``quoted``) and preceding record count (``records_before``).

    A split either has the same end state for both start states, so that end state is known, or it preserves or flips
    its start state. The window processes only one narrow row per split.
    """
    preceding = (
        Window.partitionBy("file_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_if_unquoted = col("ends_quoted")[0]
    end_if_quoted = col("ends_quoted")[1]
    with_parity = summaries.withColumn(
        "flipped", count_if(end_if_unquoted & ~end_if_quoted).over(preceding) % 2 == 1
    )
    last_known = F.last(
        when(end_if_unquoted == end_if_quoted, end_if_unquoted != col("flipped")),
        ignorenulls=True,
    ).over(preceding)
    resolved = with_parity.withColumn(
        "quoted", coalesce(last_known, lit(False)) != col("flipped")
    )
    record_count = col("counts")[col("quoted").cast("int")]
    return resolved.withColumn(
        "records_before", coalesce(F.sum(record_count).over(preceding), lit(0))
    )


def _summarise_splits(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    system, root = file_system(folder)

    def scan_both_states(split: dict) -> list[tuple[int, bool]]:
        # Skip a file's last split, since no other split depends on its summary.
        if split["end"] == split["size_bytes"]:
            return [(0, False), (0, False)]
        with system.open_input_file(f"{root}/{split['path']}") as file:
            return [
                CsvFile(file).summary(split["start"], split["end"], quoted)
                for quoted in (False, True)
            ]

    for batch in filter(len, batches):
        counts, ends_quoted = zip(
            *(zip(*scan_both_states(split)) for split in batch.to_pylist())
        )
        yield batch.append_column("counts", pa.array(counts)).append_column(
            "ends_quoted", pa.array(ends_quoted)
        )


def _read_chunks(
    batches: Iterator[pa.RecordBatch], folder: str, passthrough_columns: list[str]
) -> Iterator[pa.RecordBatch]:
    system, root = file_system(folder)
    for batch in batches:
        for row_index, split in enumerate(batch.to_pylist()):
            with system.open_input_file(f"{root}/{split['path']}") as file:
                csv = CsvFile(file)
                records = csv.records(split["start"], split["end"], split["quoted"])
                with_header = (
                    [csv.header(), *records] if split["records_before"] else records
                )
            if chunk_starts := range(1, len(with_header), PIECE_RECORDS):
                chunks = [
                    with_header[:1] + with_header[start : start + PIECE_RECORDS]
                    for start in chunk_starts
                ]
                lines_before = [
                    max(split["records_before"] - 1, 0) + start - 1
                    for start in chunk_starts
                ]
                metadata = (
                    batch.select(passthrough_columns)
                    .take([row_index] * len(chunks))
                    .append_column("lines_before", lines_before)
                )
                yield metadata.append_column(
                    "records", pa.array(chunks, pa.list_(pa.binary()))
                )
