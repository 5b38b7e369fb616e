"""Bloom filter cascade for exact membership tests over a known key universe (Larisch et al., "CRLite", 2017).

The first filter holds the listed keys. The second holds the first filter's false positives within the universe, the
third holds the listed keys that are false positives of the second, and so on until a filter has no false positives.
The filters are built with Spark, and a lookup is a column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    forall,
    getbit,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from leanseason.llm.columns import constant_array
from leanseason.operators.execution import checkpoint_with_metric

# The filters are embedded in the query plan, so their total size is capped at 32 MiB (about 8 million listed keys).
MOST_BITS = 1 << 28


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit ``words``, in which every key sets ``hashes`` bits."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def contains(self, key: Column) -> Column:
        words = constant_array(self.words, "long")

        def is_bit_set(number: Column) -> Column:
            word, bit = _bit_position(key, number, self.seed, len(self.words))
            return getbit(words[word], bit) == 1

        return forall(sequence(lit(1), lit(self.hashes)), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Test whether a key is listed. Listed keys always match; keys outside the universe may be false positives."""
        in_deeper_levels = lit(False)
        for level in reversed(self.levels):
            in_deeper_levels = level.contains(key) & ~in_deeper_levels
        return in_deeper_levels


def build_cascade(
    listed: DataFrame, universe: DataFrame, error_rate: float = 1 / 64
) -> BloomCascade:
    """Build a cascade from two DataFrames with a ``key`` column. Nulls are ignored and duplicates are allowed.

    The first filter is sized to produce no more false positives than there are listed keys. The cascade therefore
    grows with the list, and only logarithmically with the universe, which is scanned twice and never shuffled. Raises
    ``ValueError`` if the filters would exceed ``MOST_BITS``.
    """
    included_df, num_keys = checkpoint_with_metric(
        listed.select("key").dropna().distinct(), count("*")
    )
    excluded_df = universe.select("key").dropna()
    level_error_rate = (
        min(num_keys / max(excluded_df.count(), 1), error_rate)
        if num_keys
        else error_rate
    )
    levels: list[BloomFilter] = []
    while num_keys:
        num_hashes = math.ceil(-math.log2(level_error_rate))
        words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        if 64 * (words + sum(len(level.words) for level in levels)) > MOST_BITS:
            raise ValueError(
                f"The cascade needs more than {MOST_BITS} bits. Apply the list in several parts."
            )
        levels.append(_build_filter(included_df, words, num_hashes, seed=len(levels)))
        false_positives_df = excluded_df.filter(levels[-1].contains(col("key")))
        if len(levels) == 1:
            false_positives_df = false_positives_df.distinct().join(
                included_df, "key", "left_anti"
            )
        excluded_df = included_df
        level_error_rate = error_rate
        included_df, num_keys = checkpoint_with_metric(false_positives_df, count("*"))
    return BloomCascade(tuple(levels))


def _build_filter(
    keys_df: DataFrame, words: int, num_hashes: int, seed: int
) -> BloomFilter:
    exploded_df = keys_df.select(
        "key", explode(sequence(lit(1), lit(num_hashes))).alias("number")
    )
    word, bit = _bit_position(col("key"), col("number"), seed, words)
    positions_df = exploded_df.select(word.alias("word"), bit.alias("bit"))
    bitmap = [0] * words
    for index, bits in (
        positions_df.groupBy("word").agg(expr("bit_or(shiftleft(1L, bit))")).collect()
    ):
        bitmap[index] = bits
    return BloomFilter(tuple(bitmap), num_hashes, seed)


def _bit_position(
    key: Column, number: Column, seed: int, words: int
) -> tuple[Column, Column]:
    """Return the word index and bit offset for a key under the hash function with index ``number``."""
    hashed = xxhash64(lit(seed), number, key)
    return shiftrightunsigned(hashed, 6) % words, hashed.bitwiseAND(63).cast("int")
