"""Read and write binary token id files with Elias-Fano encoded document boundaries.

A *token folder* contains ``*.tokens`` files and a ``manifest`` Parquet table that lists each file's doc id range and
``start`` offset in the global token stream. The manifest is committed last, and unlisted files, such as those left
by a failed task, are ignored. The file layout is little-endian:

1. the concatenated token ids, 16-bit if they all fit and 32-bit otherwise, suitable for memory mapping;
2. the document offsets into the token ids, Elias-Fano encoded: about 12 bits each for 1,000-token documents;
3. the non-null doc ids relative to the first one, Elias-Fano encoded; documents with a null id come first;
4. the footer (see ``FOOTER_FORMAT``).

Tasks access the folder through ``pyarrow.fs``, so it must be on a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from leanseason.llm.buffers import (
    SLICE_BYTES,
    offsets_from_sizes,
    resolve_file_system,
    pack,
    cache_per_worker,
    run_offsets,
    slice_batches,
)
from leanseason.llm.columns import or_empty
from leanseason.llm.elias_fano import EliasFano
from leanseason.llm.tokenizing import TOKEN_ID, Encoder, Vocabulary
from leanseason.operators.execution import checkpointed
from leanseason.operators.ranking import with_preceding_total
from leanseason.storage.files import Folder

FOOTER_FORMAT = "<qIIB8s"  # First doc id, boundary section bytes, doc id section bytes, bytes per token id, MAGIC.
MAGIC = b"TOKENS01"
FILE_TOKENS = 1 << 24
FILE_DOCUMENTS = 1 << 17
MANIFEST_SCHEMA = "part int, number int, file string, first_doc_id long, last_doc_id long, documents long, tokens long"


def write_token_files(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    tokens_per_file: int = FILE_TOKENS,
) -> None:
    """Tokenise each text, append the EOS token, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only the EOS token. Null ids sort first, and documents with duplicate ids are all
    written, ordered by text hash. Files roll over once they reach ``tokens_per_file`` tokens, but a document is never
    split. Empty input writes an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    target = Folder(documents.sparkSession, folder)
    if target.list("manifest"):
        raise FileExistsError(f"{target.uri} holds token files already.")
    uri = target.uri
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for index, (doc_ids, tokens, lengths) in enumerate(
            _iter_file_contents(batches, get_encoder(), tokens_per_file)
        ):
            name = f"{partition_id:06d}-{index:04d}-{uuid.uuid4().hex}.tokens"
            _write_file(uri, name, doc_ids, tokens, lengths)
            entry = (
                np.int32(partition_id),
                np.int32(index),
                name,
                doc_ids[0],
                doc_ids[-1],
                len(doc_ids),
                len(tokens),
            )
            yield pa.record_batch(
                [pa.array([value]) for value in entry],
                names=MANIFEST_SCHEMA.split()[::2],
            )

    sort_keys = ["doc_id", "text_hash"]
    texts = documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    sorted_texts = (
        texts.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files = checkpointed(sorted_texts.mapInArrow(write_partition, MANIFEST_SCHEMA))
    manifest = with_preceding_total(files, ["part", "number"], "tokens", "start").drop(
        "part", "number"
    )
    manifest.write.mode("append").parquet(f"{uri}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``."""
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_file_system(uri)
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
                token_file = TokenFile(stream, entry["start"])
                doc_offsets = token_file.boundaries.take(np.arange(len(token_file)))
                for first, end in pairwise(
                    run_offsets(doc_offsets * TOKEN_ID.itemsize // SLICE_BYTES)
                ):
                    yield token_file.documents(first, end)

    files = spark.read.parquet(f"{uri}/manifest").select("file", "start")
    repartitioned_files = files.repartition(max(files.count(), 1))
    return repartitioned_files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file that begins at offset ``start`` in the token stream."""

    def __init__(self, stream: pa.NativeFile, start: int = 0):
        footer_offset = stream.size() - struct.calcsize(FOOTER_FORMAT)
        footer = stream.read_at(struct.calcsize(FOOTER_FORMAT), max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(MAGIC):
            raise ValueError("This is no token file, or it was cut off.")
        self._first_doc_id, boundary_bytes, doc_id_bytes, self._id_bytes, _ = (
            struct.unpack(FOOTER_FORMAT, footer)
        )
        index = stream.read_at(
            boundary_bytes + doc_id_bytes, footer_offset - boundary_bytes - doc_id_bytes
        )
        self.boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._doc_ids = EliasFano.from_bytes(index[boundary_bytes:])
        self._stream, self._start = stream, start

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def documents(self, first: int, end: int) -> pa.RecordBatch:
        """Return the documents at positions ``[first, end)``, reading only their token ids."""
        offsets = self.boundaries.take(np.arange(first, end + 1)).astype(np.int64)
        data = self._stream.read_at(
            (offsets[-1] - offsets[0]) * self._id_bytes, offsets[0] * self._id_bytes
        )
        doc_id_indices = np.arange(first, end) - (len(self) - self._doc_ids.count)
        has_doc_id = doc_id_indices >= 0
        doc_ids = np.full(end - first, self._first_doc_id, np.int64)
        doc_ids[has_doc_id] += self._doc_ids.take(doc_id_indices[has_doc_id]).view(
            np.int64
        )
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=~has_doc_id),
                "start": self._start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pack(
                    np.frombuffer(data, f"<u{self._id_bytes}").astype(TOKEN_ID),
                    offsets - offsets[0],
                ),
            }
        )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, tokens_per_file: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the doc ids, token ids and document lengths for each output file."""
    remaining_batches = slice_batches(batches, "text")
    while True:
        doc_ids, token_chunks, lengths = [], [], []
        for batch in remaining_batches:
            tokens, offsets = encoder(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            token_chunks.append(
                tokens.astype("<u2") if tokens.max() < 1 << 16 else tokens
            )
            lengths.append(np.diff(offsets))
            if (
                sum(map(len, token_chunks)) >= tokens_per_file
                or len(doc_ids) >= FILE_DOCUMENTS
            ):
                break
        if not doc_ids:
            return
        yield pa.array(doc_ids, pa.int64()), np.concatenate(
            token_chunks
        ), np.concatenate(lengths)


def _write_file(
    folder: str, name: str, doc_ids: pa.Array, tokens: np.ndarray, lengths: np.ndarray
) -> None:
    non_null_doc_ids = doc_ids.drop_null().to_numpy()
    first_doc_id = non_null_doc_ids[0] if len(non_null_doc_ids) else 0
    boundaries = EliasFano.encode(offsets_from_sizes(lengths)).to_bytes()
    encoded_doc_ids = EliasFano.encode(
        (non_null_doc_ids - first_doc_id).view(np.uint64)
    ).to_bytes()
    footer = struct.pack(
        FOOTER_FORMAT,
        first_doc_id,
        len(boundaries),
        len(encoded_doc_ids),
        tokens.itemsize,
        MAGIC,
    )
    filesystem, path = resolve_file_system(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{name}") as stream:
        stream.write(tokens)
        stream.write(boundaries + encoded_doc_ids + footer)
