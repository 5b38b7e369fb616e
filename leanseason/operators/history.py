"""Version histories (SCD Type 2) of keyed values, built from periodic snapshots or a change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    format_string,
    lag,
    lead,
    lit,
    max_by,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
)

from leanseason.functions.dates import as_utc, time_bucket

# Each key's changes are split into time buckets of this length, to spread a hot key across many tasks.
_TIME_BUCKET_SECONDS = 600


def detect_new_versions(
    versions: DataFrame,
    current: DataFrame,
    key: Sequence[str],
    value_col: str,
    snapshot_at: datetime,
) -> DataFrame:
    """Return the new versions in the ``current`` snapshot, each with its ``valid_from``.

    A key gets a new version if it is new or its value differs from its latest version (null-safe comparison).
    Keys missing from the snapshot stay open. A new version implicitly closes the previous one, so the stored
    history is append-only. An earlier snapshot can be replayed, but a changed value at or before the key's
    latest ``valid_from`` fails the job, because that change could not be recorded.
    """
    snapshot_ts = lit(as_utc(snapshot_at))
    valid_from_as_of = when(col("valid_from") <= snapshot_ts, col("valid_from"))
    latest = versions.groupBy(*key).agg(
        F.max("valid_from").alias("open_since"),
        max_by(value_col, "valid_from").alias("open_value"),
        F.max(valid_from_as_of).isNotNull().alias("known_then"),
        max_by(value_col, valid_from_as_of).alias("value_then"),
    )
    error_message = format_string(
        "%s has changed; take the snapshot at a later instant", to_json(struct(*key))
    )
    is_new_version = (
        when(col("open_since").isNull(), True)
        .when(col(value_col).eqNullSafe(col("open_value")), False)
        .when(col("open_since") < snapshot_ts, True)
        .when(col("known_then") & col(value_col).eqNullSafe(col("value_then")), False)
        .otherwise(raise_error(error_message))
    )
    joined = current.select(*key, value_col).join(
        latest.hint("merge"), list(key), "left"
    )
    return joined.filter(is_new_version).select(
        *key, value_col, snapshot_ts.alias("valid_from")
    )


def versions_from_log(
    change_log: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Number the entries that change a key's value, and set ``valid_to`` to the next version's ``valid_from``.

    ``change_log`` has one row per key and ``valid_from``; a null ``valid_from`` sorts first. To avoid a window over
    all of a key's entries, each time bucket is numbered separately, then offset by the versions in earlier buckets.
    """
    bucket_key = [*key, "stretch"]
    bucket_window = Window.partitionBy(*bucket_key).orderBy("valid_from")
    null_bucket = lit(-(2**62))
    bucketed = change_log.withColumn(
        "stretch",
        coalesce(time_bucket("valid_from", _TIME_BUCKET_SECONDS), null_bucket),
    )
    candidates = bucketed.withColumns(
        {
            "is_head": row_number().over(bucket_window) == 1,
            "repeats": col(value_col).eqNullSafe(lag(value_col).over(bucket_window)),
        }
    ).filter(col("is_head") | ~col("repeats"))
    changes = candidates.join(
        _compute_bucket_boundaries(candidates, key, value_col), bucket_key
    ).filter(~col("is_head") | col("head_opens"))
    return changes.select(
        *key,
        (col("versions_before") + row_number().over(bucket_window))
        .cast("int")
        .alias("version"),
        value_col,
        "valid_from",
        coalesce(lead("valid_from").over(bucket_window), "next_opening").alias(
            "valid_to"
        ),
    )


def _compute_bucket_boundaries(
    candidates: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Return, per bucket, whether its first entry is a change, the prior version count and the next version's start."""
    summaries = candidates.groupBy(*key, "stretch").agg(
        F.max(when(col("is_head"), col(value_col))).alias("head_value"),
        max_by(value_col, struct("valid_from")).alias("last_value"),
        F.min("valid_from").alias("head_from"),
        F.min(when(~col("is_head"), col("valid_from"))).alias("second_from"),
        count_if(~col("is_head")).alias("later_openings"),
    )
    key_window = Window.partitionBy(*key).orderBy("stretch")
    earlier_buckets = key_window.rowsBetween(Window.unboundedPreceding, -1)
    later_buckets = (
        Window.partitionBy(*key)
        .orderBy(desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_unchanged = col("head_value").eqNullSafe(lag("last_value").over(key_window))
    first_is_change = col("head_opens")
    version_count = col("later_openings") + first_is_change.cast("int")
    first_change_at = when(first_is_change, col("head_from")).otherwise(
        col("second_from")
    )
    return summaries.withColumn(
        "head_opens", (row_number().over(key_window) == 1) | ~is_unchanged
    ).select(
        *key,
        "stretch",
        first_is_change,
        coalesce(F.sum(version_count).over(earlier_buckets), lit(0)).alias(
            "versions_before"
        ),
        F.min(first_change_at).over(later_buckets).alias("next_opening"),
    )
