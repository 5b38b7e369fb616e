"""Sync the warehouse marts to the serving tables and reconcile the two."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, struct, when

from leanseason.functions.numbers import exact_mean, settled
from leanseason.marts.indicators import MACRO_INDICATORS_ANNUAL
from leanseason.marts.prices import PRICES_MONTHLY, mean_price_columns
from leanseason.marts.risk import RISK_SCORE_MONTHLY
from leanseason.operators.execution import run_concurrently
from leanseason.operators.keyed import first_per_key
from leanseason.schemas import (
    PRICE,
    SERVED_INDICATORS,
    SERVED_PRICES,
    SERVED_RISK,
    Table,
)
from leanseason.storage.store import Snapshot, Store, Transaction
from leanseason.storage.writes import upsert

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Counts of mart rows synced to a serving table and dropped because of key collisions."""

    table: str
    synced: int
    lost_to_collisions: int


def serving_prices(mart: DataFrame) -> DataFrame:
    """Deduplicate on the serving key, which excludes unit and currency, keeping the row with the most markets."""

    def rounded_mean(total: Column, count: Column) -> Column:
        return exact_mean(total, count).cast(PRICE)

    prices = mart.withColumns(mean_price_columns(rounded_mean)).select(
        *SERVED_PRICES.columns
    )
    return first_per_key(
        prices, SERVED_PRICES.key, [-col("market_count"), "unit", "currency"]
    )


def reconcile_prices(mart: DataFrame, served: DataFrame) -> DataFrame:
    """Return every key in the price mart or serving table, with its ``status`` and each side's mean local price.

    The status is ``missing`` (mart only), ``orphan`` (serving only, never deleted by a sync), ``outdated`` (see
    ``differing_columns``) or ``current``. Comparisons are null-safe.
    """
    key = list(SERVED_PRICES.key)
    value_columns = [name for name in SERVED_PRICES.columns if name not in key]
    expected, actual = col("due"), col("shown")
    joined = (
        serving_prices(mart)
        .select(*key, struct(*value_columns).alias("due"))
        .join(served.select(*key, struct(*value_columns).alias("shown")), key, "full")
    )
    is_matched = expected.isNotNull() & actual.isNotNull()
    diffs = array(
        *(
            when(is_matched & ~expected[name].eqNullSafe(actual[name]), name)
            for name in value_columns
        )
    )
    status = (
        when(actual.isNull(), "missing")
        .when(expected.isNull(), "orphan")
        .when(size("differing_columns") > 0, "outdated")
        .otherwise("current")
    )
    price_columns = actual.avg_price_local.alias(
        "served_price"
    ), expected.avg_price_local.alias("warehouse_price")
    compared = joined.withColumn("differing_columns", array_compact(diffs))
    return compared.select(
        *key, status.alias("status"), "differing_columns", *price_columns
    )


def serving_indicators(mart: DataFrame) -> DataFrame:
    """Cast the year-over-year change to the serving column's type, yielding null on overflow."""
    yoy_field = SERVED_INDICATORS.field("yoy_change_pct")
    return mart.withColumn(yoy_field.name, col(yoy_field.name).try_cast(yoy_field.type))


def serving_risk(mart: DataFrame) -> DataFrame:
    """Remove floating-point noise from the component scores before they are stored with two decimal places."""
    return mart.withColumns(
        {name: settled(col(name)) for name in ("price_trend_score", "inflation_score")}
    )


_SYNC_SOURCES = {
    SERVED_PRICES: (PRICES_MONTHLY, serving_prices),
    SERVED_INDICATORS: (MACRO_INDICATORS_ANNUAL, serving_indicators),
    SERVED_RISK: (RISK_SCORE_MONTHLY, serving_risk),
}


def sync(marts: Store, serving: Store) -> list[SyncReport]:
    """Upsert each mart in a separate commit. An empty mart leaves its serving table untouched.

    The merge is retried on a write conflict. It is skipped if a later build of the same marts has already been
    synced, so a slow run never overwrites newer data.
    """
    snapshot = marts.snapshot()
    tasks = (
        partial(serving.run, partial(_sync_table, snapshot, target))
        for target in _SYNC_SOURCES
    )
    return run_concurrently(serving.spark, *tasks)


def _sync_table(built: Snapshot, target: Table, transaction: Transaction) -> SyncReport:
    watermark_key = f"{target.name}_synced_from {built.store.folder.uri}"
    # Ignore a watermark beyond the marts' latest commit: it comes from a previous store at the same location.
    if (
        built.base.number
        < int(transaction.mark(watermark_key) or 0)
        <= built.store.latest().number
    ):
        log.info("%s holds a later build already", target.name)
        return SyncReport(target.name, 0, 0)
    source, transform = _SYNC_SOURCES[target]
    mart = built.read(source)
    source_count, synced_count = mart.count(), 0
    if source_count:
        synced_count = upsert(transaction, target, transform(mart))
        transaction.set_mark(watermark_key, str(built.base.number))
    log.info(
        "%s: %d rows synced, %d lost to key collisions",
        target.name,
        synced_count,
        source_count - synced_count,
    )
    return SyncReport(target.name, synced_count, source_count - synced_count)
