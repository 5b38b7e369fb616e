"""Named queries that replay a table through a streaming job and return the job's stored output.

The job is stopped after each batch and resumed from its checkpoint for the next. Each query uses its own
``output`` folder, by default a new one under ``spark.checkpoint.dir``. Rerunning a query with the same
``output`` resumes where it stopped.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leanseason.defaults import LOADED_AT, LOGICAL_DATE, shift_default_timestamp
from leanseason.marts.core import read_indicators
from leanseason.marts.prices import MART_COLUMNS, RUNNING_PRICES_MONTHLY
from leanseason.operators.execution import run_concurrently
from leanseason.operators.merge import unseen
from leanseason.plans.ingest import FEEDS, Feed
from leanseason.schemas import (
    API_REQUESTS,
    INDICATOR_EDITS,
    MACRO_PAGES,
    PRICE_PAGES,
    RAW_INDICATORS,
    RAW_PRICES,
    STAGED_PRICES,
)
from leanseason.sources.tables import read_landed, read_table
from leanseason.storage.store import open_store
from leanseason.storage.writes import seed_table
from leanseason.streaming import (
    closed_windows,
    indicators,
    prices,
    requests,
    saved_pages,
    shared_store,
)
from leanseason.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    replay,
    replay_as_files,
    replay_batches,
)
from leanseason.streaming.runner import run_available_now


def stream_price_ingest(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the landed price pages into the raw price table, and return the inserted rows."""
    store = open_store(spark, output)
    pages = read_table(spark, data_dir, PRICE_PAGES)
    seed_table(store, RAW_PRICES, read_table(spark, data_dir, RAW_PRICES))
    before = replay(prices.price_ingest(LOADED_AT), store, pages, "page_id", batches)
    after = store.snapshot()
    # Compaction also rewrites existing rows into new folders, so exclude those rows.
    written_df = after.read_appended(RAW_PRICES, since=before)
    compacted_df = before.read_appended(RAW_PRICES, since=after)
    return unseen(written_df, compacted_df, RAW_PRICES.key).drop("ingested_at")


def stream_macro_upsert(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Stream the landed indicator pages into a table of the latest published values."""
    store = open_store(spark, output)
    pages = read_table(spark, data_dir, MACRO_PAGES)
    replay(indicators.indicator_upsert(), store, pages, "page_id", batches)
    return store.read(indicators.PUBLISHED_INDICATORS).drop("position")


def stream_prices_monthly(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain the monthly price mart from the stream of loaded prices."""
    store = open_store(spark, output)
    raw_prices = read_table(spark, data_dir, RAW_PRICES)
    replay(prices.price_mart_upkeep(), store, raw_prices, "ingested_at", batches)
    return store.read(RUNNING_PRICES_MONTHLY).select(*MART_COLUMNS)


def stream_critical_alerts(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Raise and withdraw critical-risk alerts as prices stream in, and return those still active."""
    store = open_store(spark, output)
    raw_prices = read_table(spark, data_dir, RAW_PRICES)
    replay(
        prices.critical_alerts(read_indicators(spark, data_dir)),
        store,
        raw_prices,
        "ingested_at",
        batches,
    )
    return store.read(prices.CRITICAL_ALERTS)


def stream_indicator_history(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Build the version history of indicator values from a stream of edits that may arrive out of order."""
    store = open_store(spark, output)
    edits = read_table(spark, data_dir, INDICATOR_EDITS)
    replay(
        indicators.edit_history(read_table(spark, data_dir, RAW_INDICATORS)),
        store,
        edits,
        "edit_id",
        batches,
    )
    return indicators.current_versions(store.read(indicators.EDIT_HISTORY)).drop(
        "batch"
    )


def stream_request_rates(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_NUM_BATCHES,
    output: str | None = None,
) -> DataFrame:
    """Maintain request and error rates per route from a log with duplicate and late rows."""
    store = open_store(spark, output)
    request_log = read_table(spark, data_dir, API_REQUESTS)
    replay(requests.request_rates(), store, request_log, "logged_at", batches)
    return store.read(requests.REQUEST_WINDOWS).drop("hour_start")


def stream_closed_request_windows(
    spark: SparkSession, data_dir: str, batch_hours: int = 6, output: str | None = None
) -> DataFrame:
    """Emit each request window once when it closes, and return its on-time and late counts."""
    store = open_store(spark, output)
    request_log = read_table(spark, data_dir, API_REQUESTS)
    replay_batches(
        closed_windows.closed_request_windows(),
        store,
        closed_windows.prepare_log_for_replay(request_log, batch_hours),
    )
    return closed_windows.read_corrected_windows(store.snapshot())


def stream_saved_pages(
    spark: SparkSession,
    data_dir: str,
    saved: str | None = None,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Stream and register the page files in ``saved``/<table>. By default, replay landed pages as batches of files."""
    store = open_store(spark, output)

    def ingest_feed(feed: Feed) -> DataFrame:
        job = saved_pages.saved_page_ingest(feed, loaded_at)
        seed_table(store, feed.target, read_table(spark, data_dir, feed.target))
        if saved is None:
            replay_as_files(job, store, read_table(spark, data_dir, feed.pages))
        else:
            run_available_now(job, store, f"{saved}/{feed.pages.name}")
        return store.read(saved_pages.file_registry_table(feed)).select(
            lit(feed.pages.name).alias("source"), "*"
        )

    price_files, macro_files = run_concurrently(
        spark, *(partial(ingest_feed, feed) for feed in FEEDS)
    )
    return price_files.union(macro_files)


def load_with_concurrent_writers(
    spark: SparkSession,
    data_dir: str,
    logical_date: date = LOGICAL_DATE,
    loaded_at: datetime | None = LOADED_AT,
    output: str | None = None,
) -> DataFrame:
    """Run the price stream, staged load and indicator load concurrently on one store, and return each price's origin."""
    store = open_store(spark, output)
    seed_dfs = {feed.target: read_table(spark, data_dir, feed.target) for feed in FEEDS}
    seed_snapshot, _ = run_concurrently(
        spark,
        *(partial(seed_table, store, table, df) for table, df in seed_dfs.items()),
    )
    price_pages, macro_pages = (
        read_landed(spark, data_dir, feed.pages) for feed in FEEDS
    )
    staged_prices = read_table(spark, data_dir, STAGED_PRICES)
    loaded_at = shift_default_timestamp(loaded_at, logical_date)
    stream_result, staged_result, _ = shared_store.load_concurrently(
        store.folder.uri,
        price_pages,
        staged_prices,
        macro_pages,
        logical_date,
        loaded_at,
    )
    return shared_store.prices_with_origin(
        seed_snapshot,
        seed_dfs[RAW_PRICES],
        price_pages,
        staged_prices,
        stream_result.parsed,
        staged_result.batches,
    ).drop("ingested_at")
