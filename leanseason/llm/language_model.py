"""Naive Bayes language classifier over hashed UTF-8 byte trigrams of a text's letters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, isnotnull, lower, pmod, xxhash64

from leanseason.llm.buffers import slice_batches, unpack
from leanseason.llm.columns import constant_array

BUCKET_BITS = 15
MAX_LANGUAGES = 256

# Interpolation weight of the mean distribution across languages, which avoids zero probabilities for unseen trigrams.
SMOOTHING_MASS = 0.02

# Down-weight trigrams: they overlap and words repeat, so they are far from independent observations.
TRIGRAM_WEIGHT = 0.2

# Byte lookup table that maps every ASCII character except a-z to a space.
LETTERS = np.array(
    [byte if byte >= 128 or chr(byte).islower() else ord(" ") for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class LanguageModel:
    """Log ratios of each language's bucket probabilities to the mean across all languages."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of log-likelihoods per full text, up to a constant. Texts without letters get zeros."""
        text_indices, buckets = _hash_trigrams(texts)
        totals = [
            np.bincount(text_indices, ratios[buckets], len(texts))
            for ratios in self.log_ratios
        ]
        return TRIGRAM_WEIGHT * np.column_stack(totals)


def fit_language_model(
    examples: DataFrame, examples_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on trigram counts of ``text`` per ``lang``, both lowercased. Rows with a null in either are ignored.

    Languages with more than ``examples_per_language`` examples are downsampled by hash to roughly that many.
    """
    labelled = examples.select(lower("lang").alias("lang"), "text").filter(
        "lang IS NOT NULL"
    )
    example_counts = dict(
        sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    )
    if len(example_counts) > MAX_LANGUAGES:
        raise ValueError(f"The examples have more than {MAX_LANGUAGES} languages.")
    num_cells = len(example_counts) << BUCKET_BITS

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in slice_batches(batches, "text"):
            text_indices, buckets = _hash_trigrams(batch["text"])
            counts += np.bincount(
                batch["language"].to_numpy()[text_indices] << BUCKET_BITS | buckets,
                minlength=num_cells,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    language_index = (
        array_position(constant_array(example_counts, "string"), col("lang")) - 1
    )
    is_sampled = (
        pmod(
            xxhash64("text"),
            constant_array(example_counts.values(), "long")[language_index],
        )
        < examples_per_language
    )
    sample = labelled.filter(isnotnull("text") & is_sampled).select(
        language_index.alias("language"), "text"
    )
    partial_counts = sample.mapInArrow(count_trigrams, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), num_cells
    ).reshape(-1, 1 << BUCKET_BITS)
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean_probs = (probs.sum(axis=0) + 1 / max(counts.sum(), 1)) / max(
        len(example_counts), 1
    )
    return LanguageModel(
        tuple(example_counts),
        np.log((1 - SMOOTHING_MASS) * probs / mean_probs + SMOOTHING_MASS).astype(
            np.float32
        ),
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every trigram whose middle byte is part of a letter."""
    space = pa.scalar(" ", texts.type)
    data, offsets = unpack(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, space), np.uint8
    )
    letters = LETTERS[data]
    middle_is_letter = letters[1:-1] != ord(" ")
    trigrams = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:])[middle_is_letter]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[1:-1][
        middle_is_letter
    ]
    # Knuth's multiplicative hash.
    return text_indices, trigrams * np.uint32(2654435761) >> (32 - BUCKET_BITS)
