"""Build the shingle sets of a corpus and prune them for a similarity join.

A shingle that occurs in only one text cannot contribute to an intersection, and a text with too many unique shingles
cannot match any other. Identifying them requires the document frequency of every shingle in the corpus. To keep that
shuffle small, the distinct texts are hash-partitioned into *blocks*. Each block sends each of its shingles once, as
five bytes, to the *bucket* that aggregates its count, and receives a one-byte frequency level in response. Even a very
common shingle therefore adds only one entry per block to its bucket.

There are as many buckets as blocks, so emitting a row per block and bucket would make the row count quadratic. Instead,
each task sends to at most ``MOST_RECEIVERS`` others, which merge and forward the partial counts, as in a butterfly
network. Each hop resolves one digit of the bucket ID, and the responses follow the same path in reverse.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from leanseason.llm.buffers import (
    offsets_from_sizes,
    pack,
    run_offsets,
    mix64,
    unpack,
    whole,
)
from leanseason.llm.columns import or_empty, text_digest

BLOCK_BYTES = 4 << 20

# At this fan-out, a row still contains well over a hundred shingles. Two hops support 64 TiB of text.
MOST_RECEIVERS = 4096

REPORTS = "sender long, receiver long, shingles binary, holders binary, routes binary"
ANSWERS = "sender long, receiver long, levels binary"
SETS = "digest binary, node long, size long, shared binary, prefix array<long>"


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their word shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity must lie in 1..100 percent."
            )


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    tokenized = pc.ascii_split_whitespace(pc.ascii_lower(whole(texts)))
    words = tokenized.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    word_hashes = vocab[encoded.indices.to_numpy()[is_word]]
    ngram_hashes = [word_hashes]
    for offset in range(1, width):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[offset:])
    sets = []
    for start, end in pairwise(
        offsets_from_sizes(is_word)[tokenized.offsets.to_numpy()].tolist()
    ):
        length = max(min(end - start, width), 1)
        shingles = np.sort(ngram_hashes[length - 1][start : end - length + 1])
        sets.append(shingles[run_offsets(shingles)[:-1]])
    return sets


def build_reduced_sets(
    documents: DataFrame, text_bytes: int, similarity: Similarity
) -> DataFrame:
    """Return one reduced shingle set per distinct text. ``text_bytes`` estimates the total size of the input texts.

    Each row has the text's ``digest``, a unique ``node`` ID, and the ``size`` of its full shingle set. If the text can
    have a match, ``shared`` holds the shingles that also occur in other texts, and ``prefix`` holds enough of the
    rarest ones that the prefixes of any two matching texts overlap (Chaudhuri, Ganti and Kaushik, 2006).
    """
    num_blocks = max(
        -(-text_bytes // BLOCK_BYTES),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    texts = documents.select(or_empty("text").alias("text"))
    # collect_set deduplicates before the shuffle and leaves the result partitioned by block.
    grouped = texts.groupBy(pmod(xxhash64("text"), lit(num_blocks)).alias("block"))
    distinct = grouped.agg(collect_set("text").alias("texts")).select(
        "block", explode("texts").alias("text")
    )
    by_block = distinct.withColumn("digest", text_digest("text")).groupBy("block")
    num_hops = next(n for n in count(1) if MOST_RECEIVERS**n >= num_blocks)
    fan_out = next(n for n in count(1) if n**num_hops >= num_blocks)
    reach = fan_out ** (num_hops - 1)
    reports = by_block.applyInArrow(
        lambda block: _emit_shingle_counts(block, fan_out, reach, similarity), REPORTS
    )
    cogrouped = by_block.cogroup(_answers(reports, fan_out, reach).groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, responses: _reduce_block_sets(block, responses, similarity), SETS
    )


def _answers(reports: DataFrame, fan_out: int, reach: int) -> DataFrame:
    """Recursively aggregate the counts and return one response per report. Each receiver covers ``reach`` buckets."""
    by_receiver = reports.groupBy("receiver")
    if reach == 1:
        return by_receiver.applyInArrow(lambda rows: _aggregate_counts(rows), ANSWERS)
    forwarded = by_receiver.applyInArrow(
        lambda rows: _forward_counts(rows, fan_out, reach), REPORTS
    )
    cogrouped = by_receiver.cogroup(
        _answers(forwarded, fan_out, reach // fan_out).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda rows, responses: _relay_responses(rows, responses, reach), ANSWERS
    )


def _emit_shingle_counts(
    block: pa.Table, fan_out: int, reach: int, similarity: Similarity
) -> pa.Table:
    """Compute each shingle's document frequency within the block and route it to a bucket by hash range.

    Only the lower 32 bits of each hash are sent, and counts are capped at 255. Neither can cause a missed match: the
    totals only define a shingle order that is the same for all texts, and never mark a shared shingle as unique.
    """
    shingles = np.sort(
        np.concatenate(shingle_sets(block["text"], similarity.shingle_words))
    )
    offsets = run_offsets(shingles)
    shingles = shingles[offsets[:-1]]
    buckets = (shingles >> 32) * np.uint64(fan_out * reach) >> 32
    return _route_counts(
        block["block"][0].as_py(), buckets, shingles, np.diff(offsets), fan_out, reach
    )


def _route_counts(
    sender: int,
    routes: np.ndarray,
    shingles: np.ndarray,
    holders: np.ndarray,
    fan_out: int,
    reach: int,
) -> pa.Table:
    """Build one report per receiver. ``routes`` holds the unresolved digits of each bucket ID, in ascending order.

    The receiver ID is the sender ID with the corresponding digit replaced by the route's leading digit, so each
    receiver gets reports from at most ``fan_out`` senders.
    """
    digits, suffixes = np.divmod(routes.astype(np.int64), reach)
    offsets = run_offsets(digits)
    num_rows = len(offsets) - 1
    return pa.table(
        {
            "sender": np.full(num_rows, sender, np.int64),
            "receiver": sender
            + (digits[offsets[:-1]] - sender // reach % fan_out) * reach,
            "shingles": pack(shingles.astype(np.uint32), offsets),
            "holders": pack(np.minimum(holders, 255).astype(np.uint8), offsets),
            "routes": (
                pack(suffixes.astype(_route_dtype(reach)), offsets)
                if reach > 1
                else pa.nulls(num_rows, pa.binary())
            ),
        }
    )


def _route_dtype(reach: int) -> np.dtype:
    return np.min_scalar_type(reach - 1)


def _merge_shingles(reports: pa.Table, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ``route << 32 | shingle`` keys and each reported shingle's index into them."""
    routes = unpack(reports["routes"], _route_dtype(reach))[0].astype(np.uint64)
    return np.unique(
        routes << 32 | unpack(reports["shingles"], np.uint32)[0], return_inverse=True
    )


def _forward_counts(reports: pa.Table, fan_out: int, reach: int) -> pa.Table:
    keys, inverse_indices = _merge_shingles(reports, reach)
    doc_freqs = np.bincount(inverse_indices, unpack(reports["holders"], np.uint8)[0])
    return _route_counts(
        reports["receiver"][0].as_py(),
        keys >> 32,
        keys,
        doc_freqs,
        fan_out,
        reach // fan_out,
    )


def _relay_responses(reports: pa.Table, responses: pa.Table, reach: int) -> pa.Table:
    return _build_responses(
        reports, _unpack_frequency_levels(responses)[_merge_shingles(reports, reach)[1]]
    )


def _aggregate_counts(reports: pa.Table) -> pa.Table:
    """Respond to each report with the log-scaled document frequency of each shingle, which is 0 if it is unique."""
    indices = (
        pa.array(unpack(reports["shingles"], np.uint32)[0])
        .dictionary_encode()
        .indices.to_numpy()
    )
    doc_freqs = np.bincount(indices, unpack(reports["holders"], np.uint8)[0])
    return _build_responses(
        reports, np.ceil(4 * np.log2(doc_freqs)).astype(np.uint8)[indices]
    )


def _build_responses(reports: pa.Table, levels: np.ndarray) -> pa.Table:
    _, offsets = unpack(reports["holders"], np.uint8)
    return reports.select(["sender", "receiver"]).append_column(
        "levels", pack(levels, offsets)
    )


def _unpack_frequency_levels(responses: pa.Table) -> np.ndarray:
    """Return one sender's frequency levels in the order in which it reported its shingles."""
    return unpack(responses.sort_by("receiver")["levels"], np.uint8)[0]


def _reduce_block_sets(
    block: pa.Table, responses: pa.Table, similarity: Similarity
) -> pa.Table:
    block = block.sort_by("digest")
    sets = shingle_sets(block["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    _, inverse_indices = np.unique(np.concatenate(sets), return_inverse=True)
    block_levels = _unpack_frequency_levels(responses)[inverse_indices]
    shared = [None] * len(sets)
    prefixes = [None] * len(sets)
    for row, (shingles, levels) in enumerate(
        zip(sets, np.split(block_levels, sizes.cumsum()))
    ):
        overlap_slack = (
            np.count_nonzero(levels) + len(shingles) * similarity.percent // -100
        )
        if len(shingles) and overlap_slack >= 0:
            rarest_first = shingles[levels > 0][
                np.argsort(levels[levels > 0], kind="stable")
            ]
            shared[row], prefixes[row] = rarest_first.tobytes(), rarest_first[
                : overlap_slack + 1
            ].view(np.int64)
    return pa.table(
        {
            "digest": block["digest"],
            "node": (block["block"][0].as_py() << 32) + np.arange(len(sets)),
            "size": sizes,
            "shared": pa.array(shared, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
        }
    )
