"""SCD Type 2 audit history of indicator values, tracking corrections for which the raw table keeps no history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from leanseason.operators.history import detect_new_versions
from leanseason.schemas import INDICATOR_VALUE, PERIOD, Field, Table
from leanseason.storage.store import Store

_KEY = ("period", "country_code", "indicator_code")

INDICATOR_HISTORY = Table(
    "indicator_history",
    (
        PERIOD,
        Field("country_code", "string"),
        Field("indicator_code", "string"),
        Field("indicator_value", INDICATOR_VALUE, nullable=True),
        Field("valid_from", "timestamp"),
    ),
    key=(*_KEY, "valid_from"),
)

# valid_to is derived on read from the next version's valid_from. A key has at most one version per snapshot.
HISTORY_COLUMNS = (
    "concat_ws('_', CAST(period AS STRING), country_code, indicator_code) AS snap_id",
    *INDICATOR_HISTORY.columns,
    f"lead(valid_from) OVER (PARTITION BY {', '.join(_KEY)} ORDER BY valid_from) AS valid_to",
)


def take_snapshot(
    store: Store, indicators: DataFrame, taken_at: datetime, few_keys: bool = False
) -> int:
    """Merge the core indicators into the history table, appending only new versions.

    Set ``few_keys`` when ``indicators`` holds only the keys that may have changed, to aggregate only their history.
    """
    with store.transaction() as transaction:
        history = transaction.read(INDICATOR_HISTORY)
        if few_keys:
            history = history.join(indicators, list(_KEY), "left_semi")
        new_versions = detect_new_versions(
            history, indicators, _KEY, "indicator_value", taken_at
        )
        return transaction.append(INDICATOR_HISTORY, new_versions)


def read_history(store: Store) -> DataFrame:
    """Return every version with ``valid_from`` and ``valid_to``, which is null for the current version."""
    return store.read(INDICATOR_HISTORY).selectExpr(*HISTORY_COLUMNS)
