"""Load landed pages into the raw tables. The first write of each key wins, so loads are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leanseason.functions.dates import or_now, rolling_window, time_in_range
from leanseason.operators.execution import (
    cached,
    checkpointed,
    run_concurrently,
    with_retries,
)
from leanseason.schemas import (
    COUNTRY_CODE,
    INDICATOR_CODE,
    MACRO_PAGES,
    PAGE_ID,
    PRICE_PAGES,
    RAW_INDICATORS,
    RAW_PRICES,
    Field,
    Table,
)
from leanseason.sources.macro_pages import validate_macro_records
from leanseason.sources.pages import ARRIVAL_ORDER, accepted, rejected
from leanseason.sources.price_pages import validate_price_records
from leanseason.storage.store import Store, Transaction
from leanseason.storage.writes import (
    batch_stats,
    insert_new,
    filter_new_rows,
    merge_batch_stats,
)

log = logging.getLogger(__name__)

RETRIES = 2

# Markers holding the logical dates of the last run that started and the last run that passed both quality gates.
BEGUN = "gated_load_begun"
RELEASED = "released_for_transformation"

_QUARANTINE_FIELDS = (
    PAGE_ID,
    Field("position", "int"),
    Field("reason", "string"),
    Field("raw_text", "string", nullable=True),
)
_RECORDS = Field("records", "bigint")


@dataclass(frozen=True)
class Feed:
    """A source API's landing table, record validator and output tables."""

    name: str
    pages: Table
    validate: Callable[[DataFrame], DataFrame]
    target: Table
    quarantine: Table
    fetched: Table


PRICES = Feed(
    "prices",
    PRICE_PAGES,
    validate_price_records,
    RAW_PRICES,
    Table("rejected_price_records", _QUARANTINE_FIELDS, key=ARRIVAL_ORDER),
    Table("fetched_price_records", (COUNTRY_CODE, _RECORDS), key=("country_code",)),
)
INDICATORS = Feed(
    "indicators",
    MACRO_PAGES,
    validate_macro_records,
    RAW_INDICATORS,
    Table("rejected_macro_records", _QUARANTINE_FIELDS, key=ARRIVAL_ORDER),
    Table("fetched_macro_records", (INDICATOR_CODE, _RECORDS), key=("indicator_code",)),
)
FEEDS = (PRICES, INDICATORS)


@dataclass(frozen=True)
class LoadReport:
    """Record counts for one load.

    ``submitted`` counts valid records in the window, including duplicates; ``rejected`` holds counts by reason.
    For a traced load, ``added`` holds the inserted rows with their source page and position.
    """

    submitted: int
    inserted: int
    rejected: dict[str, int]
    added: DataFrame | None = field(default=None, compare=False)

    @property
    def skipped(self) -> int:
        return self.submitted - self.inserted


@dataclass(frozen=True)
class QualityGateResult:
    """A feed's load report and the post-load count of target rows dated 1 January of the previous year or later."""

    feed: Feed
    load: LoadReport
    rows_since: int

    @property
    def passed(self) -> bool:
        return self.rows_since > 0


def load_records(
    transaction: Transaction,
    feed: Feed,
    validated: DataFrame,
    loaded_at: datetime | None = None,
    window: tuple[date | None, date | None] = (None, None),
    traced: bool = False,
) -> LoadReport:
    """Quarantine invalid records and insert the first record for each new key in the window.

    New rows get ``loaded_at`` (default: now) as their ingestion timestamp. ``validated`` is read several times and
    should be cached.
    """
    in_window = time_in_range(*window)
    # Collects only one row per rejection reason, plus one for the valid records.
    by_reason = validated.filter(col("reason").isNotNull() | in_window).groupBy(
        "reason"
    )
    stats_rows = by_reason.agg(
        batch_stats(feed.target), batch_stats(feed.quarantine)
    ).collect()
    target_stats = {reason: stats for reason, stats, _ in stats_rows}
    counts_by_reason = {reason: stats.size for reason, stats in target_stats.items()}
    submitted_count = counts_by_reason.pop(None, 0)

    def insert_valid_records() -> tuple[int, DataFrame | None]:
        new_df = filter_new_rows(
            transaction,
            feed.target,
            accepted(validated).filter(in_window),
            ARRIVAL_ORDER,
            target_stats.get(None),
        )
        added_df = checkpointed(new_df) if traced else None
        timestamped_df = (added_df if traced else new_df).withColumn(
            "ingested_at", lit(or_now(loaded_at))
        )
        return transaction.append(feed.target, timestamped_df), added_df

    def quarantine_invalid_records() -> None:
        if counts_by_reason:
            rejected_stats = merge_batch_stats(
                [stats for reason, _, stats in stats_rows if reason is not None]
            )
            insert_new(
                transaction, feed.quarantine, rejected(validated), rejected_stats
            )

    (inserted_count, added_df), _ = run_concurrently(
        validated.sparkSession, insert_valid_records, quarantine_invalid_records
    )
    report = LoadReport(submitted_count, inserted_count, counts_by_reason, added_df)
    log.info(
        "%s: %d submitted, %d inserted, %d skipped; rejected: %s",
        feed.name,
        report.submitted,
        report.inserted,
        report.skipped,
        report.rejected,
    )
    return report


def load_window(
    transaction: Transaction,
    feed: Feed,
    validated: DataFrame,
    logical_date: date,
    loaded_at: datetime | None = None,
    traced: bool = False,
) -> LoadReport:
    """Run :func:`load_records` for a monthly run's rolling window and store the fetched record counts."""
    window = rolling_window(logical_date)
    report = load_records(transaction, feed, validated, loaded_at, window, traced)
    # Count after the load has populated the cache. Concurrent jobs would parse the same pages on different executors.
    fetched_counts = (
        accepted(validated)
        .filter(time_in_range(*window))
        .groupBy(*feed.fetched.key)
        .count()
    )
    transaction.replace(
        feed.fetched, fetched_counts.withColumnRenamed("count", "records")
    )
    return report


def cache_monthly_records(
    feed: Feed, pages: DataFrame, logical_date: date
) -> AbstractContextManager[DataFrame]:
    """Cache the records for a monthly load. Within the context, loads of the same pages and date reuse the cache."""
    filtered = feed.validate(pages).filter(
        col("reason").isNotNull() | time_in_range(*rolling_window(logical_date))
    )
    projected = filtered.select(
        *(
            c
            for c in filtered.columns
            if c in feed.target.columns + feed.quarantine.columns
        )
    )
    return (
        nullcontext(projected)
        if projected.storageLevel.useMemory
        else cached(projected)
    )


def load_month(
    store: Store,
    feed: Feed,
    pages: DataFrame,
    logical_date: date,
    loaded_at: datetime | None = None,
) -> LoadReport:
    """Load a feed's rolling window in one commit. Retries after a write conflict reuse the parsed pages."""
    with cache_monthly_records(feed, pages, logical_date) as validated:
        return store.run(
            lambda transaction: load_window(
                transaction, feed, validated, logical_date, loaded_at
            )
        )


def ingest_month(
    store: Store,
    pages: Mapping[Feed, DataFrame],
    logical_date: date,
    loaded_at: datetime | None = None,
) -> list[QualityGateResult]:
    """Load and check each feed independently, and unblock the transformation only if all quality gates pass."""
    is_recent = time_in_range(rolling_window(logical_date)[0], None)

    def load_and_check(feed: Feed) -> QualityGateResult:
        report = with_retries(
            lambda: load_month(store, feed, pages[feed], logical_date, loaded_at),
            RETRIES,
        )
        return QualityGateResult(
            feed,
            report,
            with_retries(
                lambda: store.read(feed.target).filter(is_recent).count(), RETRIES
            ),
        )

    store.run(lambda transaction: transaction.set_mark(BEGUN, logical_date.isoformat()))
    gate_results = run_concurrently(
        store.spark, *(partial(load_and_check, feed) for feed in pages)
    )
    if all(result.passed for result in gate_results):
        store.run(
            lambda transaction: transaction.set_mark(RELEASED, logical_date.isoformat())
        )
    return gate_results


def get_blocking_run(store: Store) -> str | None:
    """Return the logical date of the latest gated load if it failed, was interrupted or is still running."""
    snapshot = store.snapshot()
    return (
        snapshot.mark(BEGUN)
        if snapshot.mark(BEGUN) != snapshot.mark(RELEASED)
        else None
    )


def quarantine(store: Store, feed: Feed, pages: DataFrame) -> dict[str, int]:
    """Quarantine invalid pages and records without loading valid ones; return the table's row counts by reason."""
    with cached(rejected(feed.validate(pages))) as rejected_df:
        store.run(
            lambda transaction: insert_new(transaction, feed.quarantine, rejected_df)
        )
    # Collects only one row per rejection reason.
    counts = dict(store.read(feed.quarantine).groupBy("reason").count().collect())
    log.info("%s: quarantined %s", feed.name, counts)
    return counts
