"""Pack tokenised documents into fixed-length training sequences with little padding.

Only documents longer than the window are split. Spark builds a histogram of chunk lengths, ``packing_plan`` converts
it into packing patterns, and each chunk is assigned a slot based on its rank among chunks of the same length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    rpad,
    struct,
    when,
    xxhash64,
)

from leanseason.llm.buffers import (
    offsets_from_sizes,
    pack,
    cache_per_worker,
    slice_batches,
)
from leanseason.llm.columns import constant_array, or_empty
from leanseason.llm.packing_plan import PackingPattern, plan_patterns
from leanseason.llm.tokenizing import TOKEN_ID, Encoder, Vocabulary
from leanseason.operators.execution import checkpointed

# Chunks are ranked in at most this many salt buckets, plus one per length. This bounds the rank offset table's size.
SHARES = 1 << 16
SMALLEST_SHARE = 256


def pack_documents(
    documents: DataFrame, vocabulary: Vocabulary, window: int = 4096, max_depth: int = 3
) -> DataFrame:
    """Tokenise each text, append the EOS token, and pack its chunks into sequences of at most ``window`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` within the document, ``length``, the document's ``doc_tokens``,
    ``ids``, ``sequence_id`` and ``offset`` within the sequence. The last two are zero-based and contiguous. Adjacent
    sequences share a packing pattern, so shuffle them before training.

    Null or empty text yields only the EOS token. Rows with null or duplicate ids are packed too. Chunks of equal
    length are ordered by hash, so the result is deterministic. Empty input returns no rows.
    """
    chunks = _cut(documents, vocabulary, window)
    hashed_chunks = checkpointed(
        chunks.withColumn("draw", xxhash64("doc_id", "start", "doc_tokens", "ids"))
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in hashed_chunks.groupBy("length").count().collect():
        histogram[length] = count
    slots = documents.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, max_depth))
    )
    assigned = (
        _rank_within_length(hashed_chunks, histogram)
        .join(broadcast(slots), "length")
        .filter("rank >= from_rank AND rank < to_rank")
    )
    return assigned.selectExpr(
        *chunks.columns,
        "first_sequence + (rank - from_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - from_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, per-chunk ``doc_ids`` and ``lengths``, ``n_tokens`` and ``ids``.

    Sequences are padded to the window size unless their length is a power of two, which already batches well. Empty
    input returns no rows.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    padded = rpad(
        ids, window * TOKEN_ID.itemsize, lit(np.array(pad_id, TOKEN_ID).tobytes())
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _cut(documents: DataFrame, vocabulary: Vocabulary, window: int) -> DataFrame:
    """Tokenise each document and split it into window-sized chunks plus any remainder."""
    get_encoder = cache_per_worker(documents.sparkSession, lambda: Encoder(vocabulary))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            ids, doc_offsets = get_encoder()(batch["text"])
            doc_tokens = np.diff(doc_offsets)
            chunk_counts = -(-doc_tokens // window)
            doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
            start = (
                np.arange(len(doc_indices))
                - offsets_from_sizes(chunk_counts)[doc_indices]
            ) * window
            chunk_offsets = np.append(doc_offsets[doc_indices] + start, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": start,
                    "length": np.diff(chunk_offsets),
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pack(ids, chunk_offsets),
                }
            )

    texts = documents.select(col("doc_id").cast("long"), or_empty("text").alias("text"))
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _rank_within_length(chunks: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based rank within each chunk length. Frequent lengths are salted so they rank in parallel."""
    bucket_size = max(-(-int(histogram.sum()) // SHARES), SMALLEST_SHARE)
    buckets_per_length = constant_array((-(-histogram // bucket_size)).tolist(), "long")
    chunks = chunks.withColumn("share", pmod("draw", buckets_per_length[col("length")]))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("share")
    ) - col("count")
    offsets = (
        chunks.groupBy("length", "share")
        .count()
        .select("length", "share", rank_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "share").orderBy("draw")) - 1
    )
    return chunks.join(broadcast(offsets), ["length", "share"]).withColumn(
        "rank", col("earlier") + local_rank
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map ranges of chunk ranks to sequences and offsets, with one row per pattern and distinct length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        first_offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            to_rank = next_rank[length] + per_sequence * pattern.repeats
            rows.append(
                (
                    length,
                    next_rank[length],
                    to_rank,
                    first_sequence,
                    first_offset,
                    per_sequence,
                )
            )
            next_rank[length] = to_rank
            first_offset += per_sequence * length
        first_sequence += pattern.repeats
    names = [
        "length",
        "from_rank",
        "to_rank",
        "first_sequence",
        "first_offset",
        "per_sequence",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T.copy()), names=names
    )
