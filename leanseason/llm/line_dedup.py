"""Remove boilerplate lines that occur in many documents, such as menus, notices and licence lines.

A line's *key* is the line trimmed of ASCII whitespace, with A-Z lowercased. Every non-empty key is hashed to 128 bits
and counted. Only frequent keys can change a text, so only those are indexed: the ``low`` half of the hash selects a
shard, whose minimal perfect hash gives a slot in two arrays, one of fingerprints and one of document counts. The full
``high`` half is the fingerprint, so false positives are negligible even across a trillion rare lines.

Each task looks up its own documents' lines, loading shards from the shared folder on demand.
Lines and documents are never shuffled, regardless of the size of the index.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    col,
    count,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from leanseason.llm.buffers import (
    offsets_from_sizes,
    resolve_file_system,
    cache_per_worker,
    run_offsets,
    slice_batches,
)
from leanseason.llm.columns import let, or_empty, with_struct_fields
from leanseason.llm.perfect_hash import PerfectHash
from leanseason.operators.execution import checkpoint_with_metric
from leanseason.session import new_workspace_path
from leanseason.storage.files import Folder

SHARD_LINES = 1 << 17
SHARDS = """
    shard long, level_words array<long>, words binary, fingerprints binary, count_codes binary, counts array<long>
"""

# Maximum bytes of the index that a worker caches across tasks.
CACHE_BYTES = 128 << 20

# A task buffers about this many line hashes and looks them up by shard, so each shard is fetched once per batch.
SWEEP_LINES = 1 << 20


@dataclass(frozen=True)
class LineIndex:
    """Location and shard count of an index of the keys that occur in at least ``least_documents`` documents."""

    folder: str
    shards: int
    least_documents: int

    def fetch(self, number: int) -> Shard | None:
        """Read a shard, or return None if no key was assigned to it."""
        filesystem, folder = resolve_file_system(f"{self.folder}/shard={number}")
        for file in filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        ):
            if file.extension == "parquet":
                return Shard.from_row(
                    pq.ParquetFile(file.path, filesystem=filesystem)
                    .read()
                    .to_pylist()[0]
                )
        if (
            filesystem.get_file_info(folder.rpartition("/")[0]).type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(
                f"The line index {self.folder} is out of this worker's reach."
            )
        return None


class HashedLines(NamedTuple):
    """The non-blank lines of a batch of texts: each line's text index, position in that text and two hash halves."""

    text: np.ndarray
    place: np.ndarray
    high: np.ndarray
    low: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> HashedLines:
        split = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(split.flatten())
        non_blank = np.flatnonzero(pc.binary_length(keys).to_numpy())
        digests = map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.binary()).to_numpy(zero_copy_only=False)[non_blank],
        )
        high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
        text_ids = pc.list_parent_indices(split).to_numpy()[non_blank]
        return cls(
            text_ids,
            (non_blank - split.offsets.to_numpy()[text_ids]).astype(np.int32),
            high,
            low,
        )


class Shard(NamedTuple):
    """One index shard. Counts have few distinct values, so they are dictionary-encoded, usually in one byte each."""

    slots: PerfectHash
    fingerprints: np.ndarray
    count_codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping) -> Shard:
        slots = PerfectHash(
            tuple(row["level_words"]), np.frombuffer(row["words"], "<u8")
        )
        codes = np.frombuffer(
            row["count_codes"], np.min_scalar_type(len(row["counts"]))
        )
        return cls(
            slots,
            np.frombuffer(row["fingerprints"], "<i8"),
            codes,
            np.array(row["counts"]),
        )

    @property
    def size(self) -> int:
        """In-memory size in bytes. The perfect hash's words count twice to account for its rank table."""
        return (
            2 * self.slots.words.nbytes
            + self.fingerprints.nbytes
            + self.count_codes.nbytes
            + self.counts.nbytes
        )

    def probe(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each line's document frequency, or 0 if it is not indexed."""
        slots = self.slots.numbers((high ^ low).view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == high)
        return np.where(is_indexed, self.counts[self.count_codes[slots]], 0)


class ShardCache:
    """Per-worker cache of index shards. Lookups scan the shards in order, so eviction would not raise the hit rate."""

    def __init__(self, index: LineIndex, most_bytes: int):
        self._index, self._free_bytes = index, most_bytes
        self._held: dict[int, Shard] = {}

    def probe(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        order = np.argsort(low % self._index.shards)
        shard_ids = low[order] % self._index.shards
        counts = np.zeros(len(order), np.int64)
        for start, end in pairwise(run_offsets(shard_ids)):
            if shard := self._shard(shard_ids[start]):
                indices = order[start:end]
                counts[indices] = shard.probe(high[indices], low[indices])
        return counts

    def _shard(self, number: int) -> Shard | None:
        if number in self._held:
            return self._held[number]
        if (shard := self._index.fetch(number)) and shard.size <= self._free_bytes:
            self._held[number], self._free_bytes = shard, self._free_bytes - shard.size
        return shard


def build_line_index(
    documents: DataFrame, least_documents: int = 10, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Compute each key's document frequency and index the frequent keys. A key counts at most once per row."""
    spark = documents.sparkSession
    texts = documents.select(or_empty("text").alias("text"))
    line_counts = (
        texts.mapInArrow(_distinct_lines, "high long, low long")
        .groupBy("high", "low")
        .count()
    )
    frequent, n_keys = checkpoint_with_metric(
        line_counts.filter(col("count") >= least_documents), count("*")
    )
    index = LineIndex(
        Folder(spark, new_workspace_path(spark, "lines")).uri,
        n_keys // shard_lines + 1,
        least_documents,
    )
    by_shard = frequent.withColumn("shard", pmod("low", lit(index.shards))).groupBy(
        "shard"
    )
    by_shard.applyInArrow(
        lambda lines: _build_shard_row(lines), SHARDS
    ).write.partitionBy("shard").parquet(index.folder)
    return index


def drop_common_lines(
    documents: DataFrame,
    least_documents: int = 10,
    index: LineIndex | None = None,
    cache_bytes: int = CACHE_BYTES,
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``least_documents`` documents.

    Frequencies come from ``index``, which is built from ``documents`` if omitted. All rows and columns are kept, and
    ``n_lines`` and ``n_dropped`` are added. Texts are split on line feeds and may be any length. A null or empty text
    counts as one blank line and is left unchanged; blank lines are never removed; a text that loses all its lines
    becomes empty. Duplicate rows count as separate documents. Empty input produces no rows.
    """
    index = index or build_line_index(documents, least_documents)
    if least_documents < index.least_documents:
        raise ValueError(
            f"The index knows only the lines of at least {index.least_documents} documents."
        )
    rows = documents.select(struct("*").alias("row"), "text")
    flagged = _with_dropped_positions(rows, index, least_documents, cache_bytes)

    def remove_dropped_lines(lines: Column) -> Column:
        kept_positions = array_except(
            sequence(lit(0), F.size(lines) - 1), col("dropped")
        )
        cleaned_text = array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )
        text = when(F.size("dropped") > 0, cleaned_text).otherwise(col("text"))
        counts = F.size(lines).cast("long").alias("n_lines"), F.size("dropped").cast(
            "long"
        ).alias("n_dropped")
        return struct(text.alias("text"), *counts)

    cleaned = with_struct_fields(
        flagged, let(F.split(or_empty("text"), "\n"), remove_dropped_lines)
    )
    row = col("row")
    for name in ("text", "n_lines", "n_dropped"):
        row = row.withField(name, col(name))
    return cleaned.select(row.alias("row")).select("row.*")


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        lines = pa.table(HashedLines.of(batch["text"])._asdict())
        distinct = lines.group_by(["text", "high", "low"], use_threads=False).aggregate(
            []
        )
        yield from distinct.select(["high", "low"]).to_batches()


def _build_shard_row(lines: pa.Table) -> pa.Table:
    high = lines["high"].to_numpy()
    keys = (high ^ lines["low"].to_numpy()).view(np.uint64)
    perfect_hash = PerfectHash.of(keys)
    fingerprints = np.zeros(len(keys), "<i8")
    slots = perfect_hash.numbers(keys)
    fingerprints[slots] = high
    counts, codes = np.unique(
        np.bincount(slots, lines["count"].to_numpy()).astype(np.int64),
        return_inverse=True,
    )
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_words": perfect_hash.level_words,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": fingerprints.tobytes(),
        "count_codes": codes.astype(np.min_scalar_type(len(counts))).tobytes(),
        "counts": counts.tolist(),
    }
    return pa.Table.from_pylist([row])


def _with_dropped_positions(
    rows: DataFrame, index: LineIndex, least_documents: int, cache_bytes: int
) -> DataFrame:
    """Add the ``dropped`` line positions. Spark buffers rows in a spillable queue until their lookup batch is done."""
    cache = cache_per_worker(rows.sparkSession, lambda: ShardCache(index, cache_bytes))
    lines_per_batch = SWEEP_LINES

    @arrow_udf("array<int>")
    def find_common_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lookup_batch in _batch_line_lookups(batches, lines_per_batch):
            sizes, chunks = zip(*lookup_batch)
            text_ids = np.concatenate(
                [
                    chunk.text + offset
                    for chunk, offset in zip(chunks, offsets_from_sizes(sizes))
                ]
            )
            _, positions, high, low = map(np.concatenate, zip(*chunks))
            is_common = cache().probe(high, low) >= least_documents
            offsets = offsets_from_sizes(
                np.bincount(text_ids[is_common], minlength=sum(sizes))
            )
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), positions[is_common]
            )

    return rows.withColumn("dropped", find_common_lines(or_empty("text")))


def _batch_line_lookups(
    batches: Iterable[pa.Array], lines_per_batch: int
) -> Iterator[list[tuple[int, HashedLines]]]:
    """Yield lookup batches of about ``lines_per_batch`` lines, each a list of (text count, hashed lines) chunks."""
    lookup_batch, size = [], 0
    for chunk in slice_batches(
        (pa.record_batch({"text": texts}) for texts in batches), "text"
    ):
        lookup_batch.append((len(chunk), lines := HashedLines.of(chunk["text"])))
        if (size := size + len(chunk) + len(lines.text)) >= lines_per_batch:
            yield lookup_batch
            lookup_batch, size = [], 0
    if lookup_batch:
        yield lookup_batch
