"""Continuously ingest a fetcher's saved page files into a raw table, recording per-file statistics in a registry."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from leanseason.operators.execution import cached
from leanseason.plans.ingest import Feed
from leanseason.plans.saved_files import load_pages
from leanseason.schemas import PAGE_ID, Field, Table
from leanseason.storage.store import Transaction
from leanseason.streaming.runner import StreamJob


def file_registry_table(feed: Feed) -> Table:
    """Define the file registry: one row per file with its size and its valid, quarantined and inserted record counts."""
    metric_fields = (
        Field(name, "bigint") for name in ("size_bytes", "kept", "rejected", "inserted")
    )
    return Table(
        f"{feed.pages.name}_register", (PAGE_ID, *metric_fields), key=("page_id",)
    )


def saved_page_ingest(feed: Feed, loaded_at: datetime | None = None) -> StreamJob:
    """Build a job that atomically commits each batch's new rows, quarantined files and records, and registry entries."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df) as pages:
            load_pages(
                transaction, feed, pages, loaded_at, register=file_registry_table(feed)
            )

    return StreamJob(
        f"saved_{feed.pages.name}", feed.pages, process_batch, reads_saved_files=True
    )
