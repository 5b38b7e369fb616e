"""Monthly loads from folders of saved pages and downloads, with a manifest of per-file load statistics."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from leanseason.operators.execution import (
    cached,
    checkpointed,
    checkpoint_with_metric,
    run_concurrently,
)
from leanseason.plans.direct import run_price_job
from leanseason.plans.ingest import FEEDS, Feed, load_records, load_window
from leanseason.schemas import PRICE_FILES, Table
from leanseason.sources.landing import read_saved_files
from leanseason.sources.price_files import select_file_ids, parse_price_lines
from leanseason.storage.store import Store, Transaction
from leanseason.storage.writes import batch_stats, insert_new


def load_folders(
    store: Store,
    folders: Mapping[Table, str],
    datasets: DataFrame,
    logical_date: date,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load both raw tables and the serving prices from their landing folders, each in a separate commit.

    Returns one row per file with its ``source`` table, ``source_id``, ``size_bytes``, number of valid records or lines
    (``kept``) and how many of those this run ``loaded``. Rejected records go to the quarantine tables.
    """
    page_tasks = (
        partial(_load_month, store, feed, folders[feed.pages], logical_date, loaded_at)
        for feed in FEEDS
    )
    download_task = partial(_load_downloads, store, folders[PRICE_FILES], datasets)
    manifest = reduce(
        DataFrame.union, run_concurrently(store.spark, *page_tasks, download_task)
    )
    return manifest.toDF("source", "source_id", "size_bytes", "kept", "loaded")


def load_pages(
    transaction: Transaction,
    feed: Feed,
    pages: DataFrame,
    loaded_at: datetime | None = None,
    logical_date: date | None = None,
    register: Table | None = None,
) -> DataFrame:
    """Load all periods from ``pages``, or only the rolling window for ``logical_date``. Each page is parsed once.

    Returns one row per ``page_id`` with ``size_bytes`` and counts of valid records in any period (``kept``),
    ``rejected`` records and ``inserted`` rows. If a ``register`` table is given, rows for new pages are added to it.
    """
    with cached(feed.validate(pages)) as validated:
        load = (
            partial(load_window, logical_date=logical_date)
            if logical_date
            else load_records
        )
        inserted = load(
            transaction, feed, validated, loaded_at=loaded_at, traced=True
        ).added
        metric_dfs = (
            pages.selectExpr("page_id", "octet_length(payload) AS size_bytes"),
            validated.selectExpr(
                "page_id",
                "int(reason IS NULL) AS kept",
                "int(reason IS NOT NULL) AS rejected",
            ),
            inserted.selectExpr("page_id", "1 AS inserted"),
        )
        metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        ).fillna(0)
        totals = metrics.groupBy("page_id").agg(
            *(F.sum(name).alias(name) for name in metrics.columns[1:])
        )
        if register is None:
            return checkpointed(totals)
        totals, page_range = checkpoint_with_metric(totals, batch_stats(register))
    insert_new(transaction, register, totals, page_range)
    return totals


def _load_month(
    store: Store,
    feed: Feed,
    folder: str,
    logical_date: date,
    loaded_at: datetime | None,
) -> DataFrame:
    pages = checkpointed(read_saved_files(store.spark, folder, feed.pages))
    page_stats = store.run(
        lambda transaction: load_pages(
            transaction, feed, pages, loaded_at, logical_date
        )
    )
    return page_stats.select(
        lit(feed.pages.name), "page_id", "size_bytes", "kept", "inserted"
    )


def _load_downloads(store: Store, folder: str, datasets: DataFrame) -> DataFrame:
    files = checkpointed(read_saved_files(store.spark, folder, PRICE_FILES))
    # Cache the parsed lines so that the price job reuses them.
    with cached(parse_price_lines(files)) as lines:
        run_price_job(store, datasets, files)
        valid_counts = checkpointed(lines.groupBy("file_id").count())
    load_counts = valid_counts.join(
        select_file_ids(files, datasets), "file_id", "left_semi"
    ).toDF("file_id", "loaded")
    sizes = files.select(
        "file_id", octet_length("content").cast("bigint").alias("size_bytes")
    )
    file_stats = (
        sizes.join(valid_counts, "file_id", "left")
        .join(load_counts, "file_id", "left")
        .fillna(0)
    )
    return file_stats.select(lit(PRICE_FILES.name), "*")
