"""Run a price stream, a batch price load and the monthly indicator load concurrently against one store.

The writers share only the store folder, so they could equally be three separate applications. On a write conflict
in a partition, a writer rereads the latest data and skips the keys that were inserted in the meantime.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.operators.sieve import prefilter_by_keys
from leanseason.plans.ingest import INDICATORS, load_month
from leanseason.plans.staged import load_batches, filter_valid_batches, tally_batches
from leanseason.schemas import RAW_PRICES
from leanseason.sources.pages import accepted
from leanseason.sources.price_pages import parse_price_records
from leanseason.storage.store import Snapshot, Store, Transaction
from leanseason.streaming.prices import get_ingest_totals, price_ingest
from leanseason.streaming.replay import replay

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriterReport:
    """The number of valid rows a writer submitted in one run, including duplicates, and the number it inserted.

    For reuse by :func:`with_origin`, the staged load also reports its batch summaries in ``batches``. A stream that
    processed all its pages in this run reports their keys in ``parsed``, one DataFrame per batch.
    """

    writer: str
    submitted: int
    inserted: int
    parsed: Sequence[DataFrame] = field(default=(), compare=False)
    batches: DataFrame | None = field(default=None, compare=False)

    @property
    def skipped(self) -> int:
        return self.submitted - self.inserted


def load_concurrently(
    root: str,
    price_pages: DataFrame,
    staged_prices: DataFrame,
    macro_pages: DataFrame,
    logical_date: date,
    loaded_at: datetime | None = None,
) -> list[WriterReport]:
    """Run the three writers concurrently. If one fails the others still finish, and a rerun inserts the missing rows."""
    spark = price_pages.sparkSession

    def run_price_stream() -> WriterReport:
        store = Store(spark, root)
        job = price_ingest(loaded_at)
        keys_by_batch: dict[str, DataFrame] = {}

        def load_and_record_keys(
            transaction: Transaction, validated_df: DataFrame
        ) -> None:
            job.apply(transaction, validated_df)
            if (batch_id := transaction.mark(job.name)) not in keys_by_batch:
                keys_by_batch[batch_id] = checkpointed(
                    accepted(validated_df).select(*RAW_PRICES.key), spark
                )

        initial_snapshot = store.snapshot()
        landing_snapshot = replay(
            replace(job, apply=load_and_record_keys), store, price_pages, "page_id"
        )
        is_resumed = landing_snapshot.base.number < initial_snapshot.base.number
        counts = (
            after - before
            for after, before in zip(
                get_ingest_totals(store.snapshot()), get_ingest_totals(initial_snapshot)
            )
        )
        return WriterReport(
            "stream",
            *counts,
            parsed=() if is_resumed else tuple(keys_by_batch.values()),
        )

    def run_staged_load() -> WriterReport:
        batches = load_batches(Store(spark, root), staged_prices)
        counts = (
            batches.filter("status = 'committed'")
            .agg(F.sum("submitted"), F.sum("inserted"))
            .fillna(0)
            .first()
        )
        return WriterReport("staged", *counts, batches=batches)

    def run_indicator_load() -> WriterReport:
        result = load_month(
            Store(spark, root), INDICATORS, macro_pages, logical_date, loaded_at
        )
        return WriterReport("indicators", result.submitted, result.inserted)

    reports = run_concurrently(
        spark, run_price_stream, run_staged_load, run_indicator_load
    )
    for report in reports:
        log.info(
            "%s: %d submitted, %d inserted, %d skipped",
            report.writer,
            report.submitted,
            report.inserted,
            report.skipped,
        )
    return reports


def prices_with_origin(
    seed_snapshot: Snapshot,
    existing_prices: DataFrame,
    price_pages: DataFrame,
    staged_prices: DataFrame,
    parsed: Sequence[DataFrame] = (),
    batches: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`with_origin` to a store's latest prices. Folders seeded from ``existing_prices`` skip the join."""
    latest_snapshot = seed_snapshot.store.snapshot()
    seed_folders = set(seed_snapshot.folders(RAW_PRICES))
    if seed_folders and seed_folders <= set(latest_snapshot.folders(RAW_PRICES)):
        # Writers skip existing keys, so only a compaction could have moved one to another folder.
        existing_prices = existing_prices.limit(0)
    appended_df = latest_snapshot.read_appended(RAW_PRICES, since=seed_snapshot)
    tagged_df = with_origin(
        appended_df, existing_prices, price_pages, staged_prices, parsed, batches
    )
    has_key = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in RAW_PRICES.key))
    unchanged_df = latest_snapshot.read_untouched(
        RAW_PRICES, since=seed_snapshot
    ).withColumn("origin", when(has_key, "stored"))
    return unchanged_df.unionByName(tagged_df)


def with_origin(
    prices: DataFrame,
    existing_prices: DataFrame,
    price_pages: DataFrame,
    staged_prices: DataFrame,
    parsed: Sequence[DataFrame] = (),
    batches: DataFrame | None = None,
) -> DataFrame:
    """Add an ``origin`` column: ``stored`` for a pre-existing key, otherwise ``stream``, ``staged`` or ``both``.

    The keys from all pages (``parsed``) and the batch summaries (``batches``) are computed only if not provided.
    """
    key_cols = list(RAW_PRICES.key)
    unparsed_pages = price_pages.limit(0) if parsed else price_pages
    stream_keys = reduce(
        DataFrame.union, parsed, parse_price_records(unparsed_pages).select(*key_cols)
    )
    valid_staged_prices = filter_valid_batches(
        staged_prices, tally_batches(staged_prices) if batches is None else batches
    )
    key_sources = (
        existing_prices.select(*key_cols, lit(1).alias("holder"))
        .union(stream_keys.select(*key_cols, lit(2)))
        .union(valid_staged_prices.select(*key_cols, lit(4)))
    )
    origin_sql = "CASE bit_or(holder) WHEN 2 THEN 'stream' WHEN 4 THEN 'staged' WHEN 6 THEN 'both' ELSE 'stored' END"
    origins = (
        prefilter_by_keys(key_sources, prices, key_cols)
        .groupBy(*key_cols)
        .agg(expr(origin_sql).alias("origin"))
    )
    return prices.join(origins.hint("merge"), key_cols, "left")
