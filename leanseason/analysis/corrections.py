"""Apply manual corrections to the stored indicators."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leanseason.functions.dates import as_utc
from leanseason.operators.keyed import last_per_key
from leanseason.operators.merge import unseen
from leanseason.schemas import RAW_INDICATORS


def corrected_indicators(
    raw_indicators: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the indicator values as of a timestamp, with the ``edit_id`` of the applied edit, if any.

    Only the latest edit per key at or before ``as_of`` applies: it updates, inserts or deletes the row.
    """
    key_cols = RAW_INDICATORS.key
    eligible_edits = edits.filter(col("edited_at") <= as_utc(as_of))
    latest_edits = last_per_key(eligible_edits, key_cols, ["edited_at", "edit_id"])
    upserts_df = latest_edits.filter(~col("deleted")).select(
        *key_cols, "value", "edit_id"
    )
    unchanged_df = unseen(raw_indicators, latest_edits, key_cols).select(
        *key_cols, "value"
    )
    return upserts_df.unionByName(unchanged_df, allowMissingColumns=True)
