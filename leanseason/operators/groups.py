"""Skew-tolerant joins of group-level values back to detail rows, where one group may hold most of the rows.

A plain join shuffles each group into one task. Adaptive query execution would split the skewed partition or switch
to a broadcast join, but does neither when a downstream aggregation can reuse the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from leanseason.operators.execution import checkpoint_with_metric

# Maximum number of groups that is safe to broadcast, at about 100 bytes each.
BROADCAST_GROUPS = 500_000

# Above the broadcast threshold, skewed keys are salted into buckets of about this many rows.
SHARE_ROWS = 1_000_000


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    broadcast_groups: int = BROADCAST_GROUPS,
    share_rows: int = SHARE_ROWS,
) -> DataFrame:
    """Inner or left join to ``groups``, which has one narrow row per key and is materialized eagerly.

    Uses a broadcast join for up to ``broadcast_groups`` groups, and :func:`join_salted` otherwise.
    """
    groups, group_count = checkpoint_with_metric(groups, count("*"))
    if group_count <= broadcast_groups:
        return rows.join(broadcast(groups), list(key), how)
    return join_salted(rows, groups, key, how, share_rows=share_rows)


def join_salted(
    rows: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    share_rows: int = SHARE_ROWS,
    told_apart_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left shuffle join, salting the skewed keys of ``rows``. Scans ``rows`` twice.

    The salt is a hash of the ``told_apart_by`` columns (all columns by default), so it is deterministic
    across task retries.
    """
    key = list(key)
    salt_counts = rows.groupBy(*key).agg(ceil(count("*") / share_rows).alias("_shares"))
    skewed_keys, skewed_key_count = checkpoint_with_metric(
        salt_counts.filter(col("_shares") > 1), count("*")
    )
    if skewed_key_count > BROADCAST_GROUPS:
        return join_salted(
            rows,
            groups,
            key,
            how,
            share_rows=share_rows * 10,
            told_apart_by=told_apart_by,
        )
    num_salts = coalesce("_shares", lit(1))
    salt = pmod(xxhash64(*(told_apart_by or rows.columns)), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    left = rows.join(broadcast(skewed_keys), key, "left").select(
        *rows.columns, salt.alias("_share")
    )
    right = groups.join(broadcast(skewed_keys), key, "left").select(
        *groups.columns, all_salts.alias("_share")
    )
    return left.join(right, [*key, "_share"], how).drop("_share")
