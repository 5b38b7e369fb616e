"""Backfill all landed price history, in one batch per fetch date."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from leanseason.functions.dates import start_of_day, utc_date
from leanseason.operators.execution import cached
from leanseason.plans.ingest import PRICES, load_records
from leanseason.plans.reports import create_literal_df
from leanseason.schemas import Field, Table
from leanseason.storage.store import Store, Transaction

# One row per load of a day, with that day's page count at load time.
BACKFILL_BATCHES = Table(
    "price_backfill_batches",
    (
        Field("batch_date", "date"),
        Field("pages", "bigint"),
        Field("submitted", "bigint"),
        Field("inserted", "bigint"),
    ),
    key=("batch_date", "pages"),
)


def backfill_prices(
    store: Store, pages: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Load the days that are new or have new pages, oldest first, and return the record counts for all days.

    Each day's rows and counts are committed atomically, so a rerun after a failure resumes from the
    unfinished day and produces the same result as an uninterrupted run.
    """

    def load_day(
        day: date, page_count: int, validated: DataFrame, transaction: Transaction
    ) -> None:
        result = load_records(transaction, PRICES, validated, loaded_at)
        counts = [(day, page_count, result.submitted, result.inserted)]
        transaction.append(
            BACKFILL_BATCHES,
            create_literal_df(store.spark, counts, BACKFILL_BATCHES.ddl),
        )

    for day, page_count in _find_pending_days(store, pages):
        fetched_at = col("fetched_at")
        day_filter = (fetched_at >= start_of_day(day)) & (
            fetched_at < start_of_day(day + timedelta(days=1))
        )
        with cached(PRICES.validate(pages.filter(day_filter))) as validated:
            store.run(partial(load_day, day, page_count, validated))
    submitted = F.max("submitted")
    inserted = F.sum("inserted")
    totals = (
        submitted.alias("submitted"),
        inserted.alias("inserted"),
        (submitted - inserted).alias("skipped"),
    )
    return store.read(BACKFILL_BATCHES).groupBy("batch_date").agg(*totals)


def _find_pending_days(store: Store, pages: DataFrame) -> list[tuple[date, int]]:
    daily_counts = pages.groupBy(utc_date("fetched_at").alias("batch_date")).agg(
        count("*").alias("pages")
    )
    return sorted(
        daily_counts.join(
            store.read(BACKFILL_BATCHES), list(BACKFILL_BATCHES.key), "left_anti"
        ).collect()
    )
