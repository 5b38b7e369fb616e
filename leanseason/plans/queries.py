"""Named queries that run a job and return its output.

Each query writes to the ``output`` directory, by default a new one under ``spark.checkpoint.dir``. Tables that a
job modifies are seeded from the data directory, which is never modified. Rerunning a query with the same
``output`` resumes from the stored state. Jobs restart on a write conflict.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import UTC, date, datetime
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leanseason.analysis.corrections import corrected_indicators
from leanseason.defaults import (
    LOADED_AT,
    LOGICAL_DATE,
    NOW,
    TODAY,
    shift_default_timestamp,
)
from leanseason.functions.dates import (
    as_utc,
    or_now,
    rolling_window,
    shift_months,
    start_of_day,
    utc_date,
    within,
)
from leanseason.marts.core import (
    core_indicators,
    core_prices,
    read_indicators,
    read_prices,
)
from leanseason.marts.prices import PUBLIC_COLUMNS, RUNNING_PRICES_MONTHLY, price_mart
from leanseason.marts.risk import RISK_SCORE_MONTHLY
from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.plans import (
    backfill,
    compaction,
    csv_loads,
    dashboards,
    direct,
    ingest,
    mart_scans,
    refresh,
    report_tables,
    revisions,
    saved_files,
    snapshots,
    spellings,
    staged,
    sync,
    watch,
)
from leanseason.plans.ingest import FEEDS, INDICATORS, PRICES, Feed
from leanseason.plans.reports import create_literal_df
from leanseason.schemas import (
    API_REQUESTS,
    CATALOG_DATASETS,
    COUNTRIES,
    INDICATOR_EDITS,
    MACRO_PAGES,
    MARKETS,
    PRICE_FILES,
    PRICE_PAGES,
    RAW_INDICATORS,
    RAW_PRICES,
    SERVED_INDICATORS,
    SERVED_PRICES,
    SERVED_RISK,
    STAGED_PRICES,
    Table,
)
from leanseason.serving.marts import StoredMarts, compute_coverage
from leanseason.serving.routines import read_all_countries
from leanseason.session import new_workspace_path
from leanseason.sources.csv_splits import SPLIT_BYTES
from leanseason.sources.downloads import SavedDownloads
from leanseason.sources.landing import read_saved_files, save_with_metadata, save_files
from leanseason.sources.tables import read_landed, read_table, read_tables
from leanseason.storage.store import Store, Transaction, open_store, starts_over
from leanseason.storage.writes import insert_new, seed_table


def ingest_prices_monthly(
    spark: SparkSession,
    data_dir: str,
    logical_date: date = LOGICAL_DATE,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Insert new prices from the landed pages into the raw price table, and return the table."""
    return _load_month(
        open_store(spark, output), data_dir, PRICES, logical_date, loaded_at
    )


def ingest_macro_monthly(
    spark: SparkSession,
    data_dir: str,
    logical_date: date = LOGICAL_DATE,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Insert new values from the landed pages into the raw indicator table, and return the table."""
    return _load_month(
        open_store(spark, output), data_dir, INDICATORS, logical_date, loaded_at
    )


def ingest_monthly_with_gate(
    spark: SparkSession,
    data_dir: str,
    logical_date: date = LOGICAL_DATE,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Run both monthly loads and their quality gates, then replay the loads to show they are idempotent."""
    store = _seed_store(open_store(spark, output), data_dir, RAW_PRICES, RAW_INDICATORS)
    pages, loaded_at = _read_landed_pages(spark, data_dir), shift_default_timestamp(
        loaded_at, logical_date
    )
    with ExitStack() as stack:
        for feed in pages:
            stack.enter_context(
                ingest.cache_monthly_records(feed, pages[feed], logical_date)
            )
        gate_results = ingest.ingest_month(store, pages, logical_date, loaded_at)
        replay_reports = run_concurrently(
            spark,
            *(
                partial(
                    ingest.load_month, store, feed, pages[feed], logical_date, loaded_at
                )
                for feed in pages
            ),
        )
    rows = [
        (
            g.feed.name,
            g.load.submitted,
            g.load.inserted,
            g.load.skipped,
            g.rows_since,
            g.passed,
            replay.inserted,
        )
        for g, replay in zip(gate_results, replay_reports, strict=True)
    ]
    counts_ddl = "submitted bigint, inserted bigint, skipped bigint, rows_since bigint"
    return create_literal_df(
        spark,
        rows,
        f"source string, {counts_ddl}, passed boolean, replay_inserted bigint",
    )


def backfill_prices(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Backfill all landed price history day by day, resuming any interrupted run, and return the daily counts."""
    store = _seed_store(open_store(spark, output), data_dir, RAW_PRICES)
    return backfill.backfill_prices(
        store, read_landed(spark, data_dir, PRICE_PAGES), loaded_at
    )


def rejected_price_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid price pages and records with their rejection reasons, and return the quarantine table."""
    return _load_quarantine(open_store(spark, output), data_dir, PRICES)


def rejected_macro_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid indicator pages and records with their rejection reasons, and return the quarantine table."""
    return _load_quarantine(open_store(spark, output), data_dir, INDICATORS)


def upsert_price_revisions(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Upsert landed prices, including revisions, into the raw table, and return it with each row's outcome."""
    store = _seed_store(open_store(spark, output), data_dir, RAW_PRICES)
    revisions.merge_price_revisions(
        store, read_landed(spark, data_dir, PRICE_PAGES), loaded_at
    )
    return revisions.read_prices_with_outcome(store)


@starts_over
def indicator_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = tuple(
        shift_months(LOGICAL_DATE, months) for months in range(4)
    ),
    output: str | None = None,
) -> DataFrame:
    """Snapshot the corrected indicators at the start of each of ``days``, and return the history."""
    store = open_store(spark, output)
    raw_df = read_table(spark, data_dir, RAW_INDICATORS)
    edits = read_table(spark, data_dir, INDICATOR_EDITS)
    for prev_ts, snapshot_ts in pairwise([None, *map(start_of_day, sorted(days))]):
        if prev_ts is None:
            corrected = corrected_indicators(raw_df, edits, snapshot_ts)
        else:
            # Only keys edited since the previous snapshot can have changed.
            corrected = corrected_indicators(
                raw_df.limit(0), edits.filter(col("edited_at") > prev_ts), snapshot_ts
            )
        snapshot_df = corrected.withColumns(
            {"period": utc_date("time"), "indicator_value": col("value")}
        )
        snapshots.take_snapshot(
            store, snapshot_df, snapshot_ts, few_keys=prev_ts is not None
        )
    return snapshots.read_history(store)


def direct_macro_load(
    spark: SparkSession,
    data_dir: str,
    last_year: int = LOGICAL_DATE.year,
    output: str | None = None,
) -> DataFrame:
    """Run the direct indicator job, and return the serving indicator table."""
    store = open_store(spark, output)
    direct.run_indicator_job(
        store, read_landed(spark, data_dir, MACRO_PAGES), last_year
    )
    return store.read(SERVED_INDICATORS)


def direct_price_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the direct price job, and return the serving price table."""
    store = _seed_store(open_store(spark, output), data_dir, SERVED_PRICES)
    direct.run_price_job(store, *_read_downloads(spark, data_dir))
    return store.read(SERVED_PRICES)


def direct_run_monthly(
    spark: SparkSession,
    data_dir: str,
    logical_date: date = LOGICAL_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the direct indicator job and then the price job, and return the serving risk table."""
    store = _seed_store(open_store(spark, output), data_dir, SERVED_PRICES)
    direct.run_month(
        store,
        read_landed(spark, data_dir, MACRO_PAGES),
        *_read_downloads(spark, data_dir),
        logical_date,
    )
    return store.read(SERVED_RISK)


def direct_run_from_saved_files(
    spark: SparkSession,
    data_dir: str,
    saved: str | None = None,
    logical_date: date = LOGICAL_DATE,
    split_bytes: int = SPLIT_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Run both direct jobs on downloaded pages and CSV files of any size, and return the serving risk table.

    ``saved`` contains ``macro_pages/`` and ``price_files/``. If omitted, they are exported from the landed tables.
    """
    store = _seed_store(open_store(spark, output), data_dir, SERVED_PRICES)
    if saved is None:
        saved = new_workspace_path(spark, "fetched")
        for table in (MACRO_PAGES, PRICE_FILES):
            save_with_metadata(
                read_landed(spark, data_dir, table), f"{saved}/{table.name}", table
            )
    pages = read_saved_files(spark, f"{saved}/{MACRO_PAGES.name}", MACRO_PAGES)
    files = SavedDownloads(f"{saved}/{PRICE_FILES.name}", split_bytes)
    direct.run_month(
        store, pages, read_table(spark, data_dir, CATALOG_DATASETS), files, logical_date
    )
    return store.read(SERVED_RISK)


@starts_over
def refresh_price_mart_incrementally(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 11, 1, tzinfo=UTC),
    output: str | None = None,
) -> DataFrame:
    """Build the price mart as of ``built_at``, apply all later loads, and return it with each row's outcome."""
    store = open_store(spark, output)
    cutoff = as_utc(built_at)
    if (initial_snapshot := store.snapshot()).mark(refresh.APPLIED_MONTHS) is None:
        initial_prices = read_table(spark, data_dir, RAW_PRICES).filter(
            col("ingested_at") < cutoff
        )
        refresh.refresh_price_mart(store, initial_prices, initial_snapshot.base)
    base_commit = store.latest()
    source_snapshot = Store(spark, data_dir).snapshot()
    source = (
        source_snapshot
        if source_snapshot.folders(RAW_PRICES)
        else read_table(spark, data_dir, RAW_PRICES)
    )
    refresh.refresh_price_mart(store, source, base_commit)
    outcome = (
        when(col("first_ingested_at") >= cutoff, "inserted")
        .when(col("last_ingested_at") >= cutoff, "updated")
        .otherwise("unchanged")
    )
    return store.read(RUNNING_PRICES_MONTHLY).select(
        *PUBLIC_COLUMNS, outcome.alias("outcome")
    )


@starts_over
def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = NOW,
    output: str | None = None,
) -> DataFrame:
    """Overwrite all dashboard tables in one commit, and return each panel's row count."""
    store = open_store(spark, output)
    base_commit = store.latest()
    prices, indicators, *other_dfs = read_tables(
        spark, data_dir, RAW_PRICES, RAW_INDICATORS, COUNTRIES, API_REQUESTS
    )
    inputs = core_prices(prices), core_indicators(indicators), *other_dfs
    row_counts = dashboards.refresh_dashboards(store, *inputs, or_now(now), base_commit)
    rows = [(*name.split("."), row_count) for name, row_count in row_counts.items()]
    return create_literal_df(
        spark, rows, "dashboard string, panel string, row_count bigint"
    )


@starts_over
def ordered_report_tables(
    spark: SparkSession,
    data_dir: str,
    start: date | None = shift_months(TODAY, -dashboards.CHART_MONTHS),
    end: date | None = TODAY,
    output: str | None = None,
) -> DataFrame:
    """Write the inflation, price and source reports, and return their rows in display order."""
    store = open_store(spark, output)
    base_commit = store.latest()
    report_tables.store_reports(
        store,
        *read_tables(spark, data_dir, RAW_PRICES, RAW_INDICATORS),
        start,
        end,
        base_commit,
    )
    return report_tables.read_report(store)


def load_staged_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the staged price batches, rejecting any batch with an invalid row, and return the counts per batch."""
    store = _seed_store(open_store(spark, output), data_dir, RAW_PRICES)
    return staged.load_batches(store, read_table(spark, data_dir, STAGED_PRICES))


@starts_over
def harmonise_price_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the raw prices with canonical market and commodity names, and return it."""
    store = open_store(spark, output)
    base_commit = store.latest()
    spellings.harmonise(
        store, *read_tables(spark, data_dir, RAW_PRICES, MARKETS), base_commit
    )
    return store.read(spellings.HARMONISED_PRICES)


def compact_raw_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact each partition of both raw tables, first seeding any missing table split by ingestion month."""
    store = open_store(spark, output)

    @starts_over
    def compact_feed(feed: Feed, measure: str) -> DataFrame:
        with store.transaction() as transaction:
            if not transaction.folders(feed.target):
                transaction.append(
                    feed.target,
                    read_table(spark, data_dir, feed.target),
                    compaction.ingestion_month(),
                )
        return compaction.compact_raw_table(store, feed.target, measure).select(
            lit(feed.name).alias("source"), "*"
        )

    tasks = partial(compact_feed, PRICES, "price_local"), partial(
        compact_feed, INDICATORS, "value"
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def load_saved_files(
    spark: SparkSession,
    data_dir: str,
    saved: str | None = None,
    logical_date: date = LOGICAL_DATE,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Run the monthly loads from the files in ``saved``/<table>, by default an export of the landed tables."""
    store = _seed_store(
        open_store(spark, output), data_dir, RAW_PRICES, RAW_INDICATORS, SERVED_PRICES
    )
    root = saved or f"{store.folder.uri}/saved-{uuid.uuid4().hex}"
    folders = {
        table: f"{root}/{table.name}"
        for table in (PRICE_PAGES, MACRO_PAGES, PRICE_FILES)
    }
    if saved is None:
        run_concurrently(
            spark,
            *(
                partial(save_files, read_landed(spark, data_dir, t), folders[t], t)
                for t in folders
            ),
        )
    datasets = read_table(spark, data_dir, CATALOG_DATASETS)
    return saved_files.load_folders(
        store,
        folders,
        datasets,
        logical_date,
        shift_default_timestamp(loaded_at, logical_date),
    )


def load_large_csv_files(
    spark: SparkSession,
    data_dir: str,
    saved: str | None = None,
    split_bytes: int = SPLIT_BYTES,
    output: str | None = None,
) -> DataFrame:
    """Load the CSV files in ``saved``, by default an export of the landed files, and return each line's outcome."""
    store = open_store(spark, output)
    if saved is None:
        saved = new_workspace_path(spark, "downloads")
        save_with_metadata(
            read_landed(spark, data_dir, PRICE_FILES).filter("content IS NOT NULL"),
            saved,
            PRICE_FILES,
        )
    csv_loads.load_csv_folder(store, saved, split_bytes)
    return csv_loads.read_lines_with_outcome(store.snapshot())


def reconcile_served_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving prices with what a sync would write: missing, orphaned, outdated and current rows."""
    raw_prices, served_prices = read_tables(spark, data_dir, RAW_PRICES, SERVED_PRICES)
    return sync.reconcile_prices(price_mart(core_prices(raw_prices)), served_prices)


def _seed_store(store: Store, data_dir: str, *tables: Table) -> Store:
    spark = store.spark
    run_concurrently(
        spark,
        *(
            partial(seed_table, store, t, read_table(spark, data_dir, t))
            for t in tables
        ),
    )
    return store


def _read_landed_pages(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    return {feed: read_landed(spark, data_dir, feed.pages) for feed in FEEDS}


def _read_downloads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, CATALOG_DATASETS), read_landed(
        spark, data_dir, PRICE_FILES
    )


def _load_month(
    store: Store, data_dir: str, feed: Feed, logical_date: date, loaded_at: datetime
) -> DataFrame:
    _seed_store(store, data_dir, feed.target)
    pages = read_landed(store.spark, data_dir, feed.pages)
    ingest.load_month(
        store,
        feed,
        pages,
        logical_date,
        shift_default_timestamp(loaded_at, logical_date),
    )
    return store.read(feed.target)


def _load_quarantine(store: Store, data_dir: str, feed: Feed) -> DataFrame:
    ingest.quarantine(store, feed, read_landed(store.spark, data_dir, feed.pages))
    return store.read(feed.quarantine)
