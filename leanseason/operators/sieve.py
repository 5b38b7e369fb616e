"""A blocked Bloom filter that drops most unmatched rows before a join's shuffle (Putze, Sanders and Singler, 2007).

Each key sets a few bits in one 64-bit word. The filter is a sparse table of the non-zero words, so its size scales
with the number of keys, up to a maximum of ``WORDS`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS = 1 << 20
BITS_PER_KEY = 6

# The false positive rate is 4% at this many keys. Far beyond that, the filter is no longer worth building.
MOST_KEYS = 8 * WORDS


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all rows whose key is in ``wanted``, plus a few false positives, without shuffling ``rows``."""
    return divided(rows, wanted, key)[0]


def divided(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see :func:`prefilter_by_keys`) and definite non-matches. Null matches null."""
    word_index = pmod(shiftright("_hash", 6 * BITS_PER_KEY), lit(WORDS)).alias("_word")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {6 * n}) & 63))"
            for n in range(BITS_PER_KEY)
        )
    )
    # Cast first, because equal values only hash the same if they have the same type.
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in key)
    ).alias("_hash")
    bloom_filter = (
        wanted.select(key_hash).groupBy(word_index).agg(bit_or(bitmask).alias("_set"))
    )
    probed = (
        rows.select("*", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
    )
    is_hit = col("_set").bitwiseOR(bitmask) == col("_set")
    return probed.filter(is_hit).select(*rows.columns), probed.filter(
        isnull("_set") | ~is_hit
    ).select(*rows.columns)
