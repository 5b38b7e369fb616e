"""Incrementally refresh the stored price mart."""

from __future__ import annotations

import json
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, concat_ws, count, isnull, xxhash64

from leanseason.functions.dates import utc_date
from leanseason.marts.core import prices_in
from leanseason.marts.prices import RUNNING_PRICES_MONTHLY, price_mart
from leanseason.schemas import RAW_PRICES
from leanseason.storage.layout import period_of
from leanseason.storage.store import Commit, Snapshot, Store

# Markers holding the per-month checksums of the raw rows applied to the mart, and their source folders.
APPLIED_MONTHS = "price_mart_applied_months"
APPLIED_FOLDERS = "price_mart_applied_folders"


def refresh_price_mart(
    store: Store, source: Snapshot | DataFrame, base_commit: Commit | None = None
) -> int:
    """Recompute the months whose raw rows changed since the last refresh, and return the number of such months.

    Change detection does not rely on ingestion timestamps, so it catches late, updated and deleted rows. For a
    snapshot, only months whose folders changed are read. A DataFrame has no commit metadata and needs a full scan.
    Fails if another refresh commits concurrently or has committed after ``base_commit``, the last commit before the
    raw rows were read.
    """
    with store.transaction(base_commit) as transaction:
        old_checksums = json.loads(transaction.mark(APPLIED_MONTHS) or "{}")
        raw_prices, folders, months_to_check = source, [], set(old_checksums)
        if isinstance(source, Snapshot):
            folders, old_folders = source.folders(RAW_PRICES), json.loads(
                transaction.mark(APPLIED_FOLDERS) or "[]"
            )
            months_to_check = set(map(period_of, set(folders) ^ set(old_folders))) | (
                months_to_check - set(map(period_of, old_folders))
            )
            raw_prices = source.read(RAW_PRICES, months_to_check)
        new_checksums = {
            m: checksum
            for m, checksum in old_checksums.items()
            if m not in months_to_check
        } | _compute_month_checksums(raw_prices)
        changed_months = {
            m
            for m in old_checksums | new_checksums
            if old_checksums.get(m) != new_checksums.get(m)
        }
        if changed_months:
            mart = price_mart(
                prices_in(raw_prices, map(date.fromisoformat, changed_months))
            )
            transaction.replace(RUNNING_PRICES_MONTHLY, mart, changed_months)
        for marker, state in (
            (APPLIED_MONTHS, new_checksums),
            (APPLIED_FOLDERS, folders),
        ):
            if (state_json := json.dumps(state, sort_keys=True)) != transaction.mark(
                marker
            ):
                transaction.set_mark(marker, state_json)
        return len(changed_months)


def _compute_month_checksums(raw_prices: DataFrame) -> dict[str, str]:
    by_month = raw_prices.groupBy(utc_date("time").cast("string"))
    return dict(
        by_month.agg(concat_ws(":", count("*"), bit_xor(_row_hash()))).collect()
    )


def _row_hash() -> Column:
    """Hash a raw price row. ``xxhash64`` skips nulls, so a null flag identifies which of the two prices is missing."""
    return xxhash64(*RAW_PRICES.columns, isnull("price_local"))
