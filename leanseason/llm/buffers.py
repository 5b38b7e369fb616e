"""Executor-side helpers, mostly for converting between Arrow columns and NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")

# Keep slices small: intermediate arrays use a few dozen times as much memory as the input text.
SLICE_BYTES = 4 << 20


def cache_per_worker(spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a function that lazily calls ``build()`` and caches the result across tasks in each Python worker."""
    broadcast_cache = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        if "built" not in broadcast_cache.value:
            broadcast_cache.value["built"] = cloudpickle.loads(
                broadcast_cache.value["recipe"]
            )()
        return broadcast_cache.value["built"]

    return get_or_build


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``SLICE_BYTES`` of ``column``, which must not contain nulls."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        for start, end in pairwise(
            run_offsets(offsets_from_sizes(sizes)[:-1] // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def offsets_from_sizes(sizes: ArrayLike) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each slice ``values[offsets[i]:offsets[i + 1]]`` into one binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column without nulls into flat values and offsets. Inverse of :func:`pack`."""
    column = whole(column.cast(pa.large_binary()))
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def extract_byte_runs(
    texts: pa.Array, is_allowed_byte: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal runs of bytes allowed by a 256-entry boolean lookup table, and the text index of each run."""
    data, offsets = unpack(texts, np.uint8)
    in_run = is_allowed_byte[data]
    prev_in_run = np.append(False, in_run)
    prev_in_run[offsets] = False
    is_run_start = in_run & ~prev_in_run[:-1]
    runs = pack(
        data[in_run],
        np.append(np.flatnonzero(is_run_start[in_run]), np.count_nonzero(in_run)),
    )
    runs_per_text = np.diff(np.searchsorted(np.flatnonzero(is_run_start), offsets))
    return runs.view(pa.string()), np.repeat(np.arange(len(texts)), runs_per_text)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values, using the SplitMix64 finaliser constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI, which is not percent-encoded."""
    scheme, _, path = uri.partition(":")
    return (
        (fs.LocalFileSystem(), "/" + path.lstrip("/"))
        if scheme == "file"
        else fs.FileSystem.from_uri(uri)
    )
