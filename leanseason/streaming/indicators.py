"""Streaming jobs on indicators. Their results do not depend on the order in which rows arrive."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leanseason.functions.dates import time_in_range
from leanseason.operators.execution import cached, ensure_parallelism
from leanseason.operators.groups import join_groups
from leanseason.operators.history import versions_from_log
from leanseason.operators.keyed import last_per_key
from leanseason.schemas import (
    COUNTRY_CODE,
    INDICATOR_CODE,
    INDICATOR_EDITS,
    INDICATOR_NAME,
    MACRO_PAGES,
    PAGE_ID,
    RAW_INDICATORS,
    TIME,
    VALUE,
    Field,
    Table,
)
from leanseason.sources.macro_pages import parse_macro_records
from leanseason.sources.pages import ARRIVAL_ORDER
from leanseason.storage.layout import collect_periods
from leanseason.storage.store import Transaction
from leanseason.storage.writes import merge_batch
from leanseason.streaming.runner import StreamJob

_KEY = list(RAW_INDICATORS.key)

PUBLISHED_INDICATORS = Table(
    "published_indicators",
    (
        TIME,
        COUNTRY_CODE,
        INDICATOR_CODE,
        INDICATOR_NAME,
        VALUE,
        PAGE_ID,
        Field("position", "int"),
    ),
    key=RAW_INDICATORS.key,
    layout=RAW_INDICATORS.layout,
)

# No-op edits are kept too: a late-arriving earlier edit can turn them into real changes.
RECEIVED_EDITS = Table(
    "received_edits", INDICATOR_EDITS.fields, INDICATOR_EDITS.key, RAW_INDICATORS.layout
)

# Each batch appends all versions of its affected keys, so a key's latest batch holds its current history.
EDIT_HISTORY = Table(
    "indicator_edit_history",
    (
        *map(INDICATOR_EDITS.field, _KEY),
        Field("version", "int"),
        VALUE,
        Field("valid_from", "timestamp", nullable=True),
        Field("valid_to", "timestamp", nullable=True),
        Field("batch", "bigint"),
    ),
    key=(*_KEY, "batch", "version"),
    layout=RAW_INDICATORS.layout,
)


def indicator_upsert() -> StreamJob:
    """Upsert each key's latest published value. Rows store their page ID, so older pages never overwrite newer ones."""
    keep_latest = partial(last_per_key, key=_KEY, order=ARRIVAL_ORDER)

    def process_batch(transaction: Transaction, pages: DataFrame) -> None:
        with cached(
            parse_macro_records(ensure_parallelism(pages)).select(
                *PUBLISHED_INDICATORS.columns
            )
        ) as records:
            merge_batch(
                transaction,
                PUBLISHED_INDICATORS,
                records,
                keep_latest,
                collect_periods(records, PUBLISHED_INDICATORS),
            )

    return StreamJob("indicator_upsert", MACRO_PAGES, process_batch)


def edit_history(raw_indicators: DataFrame) -> StreamJob:
    """Maintain SCD Type 2 history for edited indicators, starting from their stored values.

    Deletes are ignored, so they do not close a key's current version.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        edits = batch.filter(~col("deleted"))
        if not transaction.append(RECEIVED_EDITS, edits):
            return
        affected_keys = edits.select(*_KEY).distinct()
        years = collect_periods(edits, EDIT_HISTORY)
        time_filter = time_in_range(
            date.fromisoformat(min(years)), date.fromisoformat(max(years))
        )
        versions = _build_versions(
            raw_indicators.filter(time_filter).join(affected_keys, _KEY, "left_semi"),
            transaction.read(RECEIVED_EDITS, years).join(
                affected_keys, _KEY, "left_semi"
            ),
        )
        transaction.append(
            EDIT_HISTORY,
            versions.withColumn("batch", lit(int(transaction.mark("edit_history")))),
        )

    return StreamJob(
        "edit_history", INDICATOR_EDITS, process_batch, {EDIT_HISTORY: current_versions}
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the ``EDIT_HISTORY`` rows from each key's latest batch."""
    latest_batches = history.groupBy(*_KEY).agg(F.max("batch").alias("latest"))
    return (
        join_groups(history, latest_batches, _KEY)
        .filter("batch = latest")
        .select(*history.columns)
    )


def _build_versions(initial_values: DataFrame, edits: DataFrame) -> DataFrame:
    changes = edits.select(
        *_KEY, col("edited_at").alias("valid_from"), "edit_id", "value"
    )
    deduplicated_df = last_per_key(changes, [*_KEY, "valid_from"], ["edit_id"]).drop(
        "edit_id"
    )
    change_log = deduplicated_df.unionByName(
        initial_values.select(*_KEY, "value"), allowMissingColumns=True
    )
    return versions_from_log(change_log, _KEY, "value")
