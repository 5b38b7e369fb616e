"""Streaming jobs on prices: loading pages, maintaining the mart, and raising alerts.

The mart and alert jobs aggregate incrementally, so their input must contain each raw row exactly once, with no revisions.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leanseason.functions.bands import CRITICAL_RISK
from leanseason.functions.dates import utc_date
from leanseason.marts.core import core_prices
from leanseason.marts.prices import RUNNING_PRICES_MONTHLY, combine_marts, price_mart
from leanseason.marts.risk import PER_COUNTRY, month_measures, score_months
from leanseason.operators.execution import cached, ensure_parallelism
from leanseason.operators.merge import unseen
from leanseason.plans.ingest import PRICES, load_records
from leanseason.schemas import (
    COUNTRY_CODE,
    PERIOD,
    PRICE_PAGES,
    RAW_PRICES,
    SCORE,
    Field,
    Table,
)
from leanseason.storage.layout import collect_periods
from leanseason.storage.store import Snapshot, Transaction
from leanseason.storage.writes import merge_batch
from leanseason.streaming.runner import StreamJob

_INGEST_TOTALS_MARK = "price_ingest_totals"
_COUNTRY_MONTH_KEY = ("period", "country_code")
_ALERT_FIELDS = (PERIOD, COUNTRY_CODE, Field("risk_score", SCORE))

# Running price totals per country and month, the only price state needed for the risk score.
USD_TOTALS = Table(
    "usd_price_totals",
    (PERIOD, COUNTRY_CODE, Field("total", "decimal(28,4)"), Field("prices", "bigint")),
    key=_COUNTRY_MONTH_KEY,
)
CRITICAL_ALERTS = Table("critical_alerts", _ALERT_FIELDS, key=_COUNTRY_MONTH_KEY)
NOTIFICATIONS = Table(
    "alert_notifications",
    (Field("batch", "bigint"), Field("event", "string"), *_ALERT_FIELDS),
    key=("batch", *_COUNTRY_MONTH_KEY),
)


def price_ingest(loaded_at: datetime | None = None) -> StreamJob:
    """Insert new keys from landed pages into the raw price table, timestamped with ``loaded_at`` or the current time."""

    def process_batch(transaction: Transaction, validated_df: DataFrame) -> None:
        load_result = load_records(transaction, PRICES, validated_df, loaded_at)
        submitted, inserted = get_ingest_totals(transaction)
        transaction.set_mark(
            _INGEST_TOTALS_MARK,
            json.dumps(
                [submitted + load_result.submitted, inserted + load_result.inserted]
            ),
        )

    return StreamJob(
        "price_ingest",
        PRICE_PAGES,
        process_batch,
        parse=lambda pages: PRICES.validate(ensure_parallelism(pages)),
    )


def get_ingest_totals(snapshot: Snapshot) -> list[int]:
    """Return the cumulative counts of records submitted and inserted by :func:`price_ingest`."""
    return json.loads(snapshot.mark(_INGEST_TOTALS_MARK) or "[0, 0]")


def price_mart_upkeep() -> StreamJob:
    """Merge newly loaded raw prices into the monthly mart, however late they arrive."""

    def process_batch(transaction: Transaction, raw_prices: DataFrame) -> None:
        with cached(price_mart(core_prices(raw_prices))) as mart:
            merge_batch(
                transaction,
                RUNNING_PRICES_MONTHLY,
                mart,
                combine_marts,
                collect_periods(mart, RUNNING_PRICES_MONTHLY),
            )

    return StreamJob("price_mart_upkeep", RAW_PRICES, process_batch)


def critical_alerts(indicators: DataFrame) -> StreamJob:
    """Maintain alerts for critical-risk months, and record a notification when one is ``raised`` or ``withdrawn``.

    A late price affects its own month and the baselines of later ones, so all months are rescored
    from their totals. A withdrawal carries the alert's last score while it was active.
    """
    job_name = "critical_alerts"

    def process_batch(transaction: Transaction, raw_prices: DataFrame) -> None:
        usd_prices = raw_prices.filter(col("price_usd").isNotNull()).withColumn(
            "period", utc_date("time")
        )
        increments = usd_prices.select(
            *_COUNTRY_MONTH_KEY, col("price_usd").alias("total"), lit(1).alias("prices")
        )
        merge_batch(
            transaction,
            USD_TOTALS,
            _sum_monthly_totals(increments),
            _sum_monthly_totals,
        )

        measures = month_measures(col("total"), col("prices"))
        scores = score_months(
            transaction.read(USD_TOTALS).select(*_COUNTRY_MONTH_KEY, *measures),
            indicators,
            PER_COUNTRY,
        )
        previous_alerts = transaction.read(CRITICAL_ALERTS)
        transaction.replace(
            CRITICAL_ALERTS, scores.filter(col("risk_score") >= CRITICAL_RISK)
        )
        current_alerts = transaction.read(CRITICAL_ALERTS)

        raised_alerts = unseen(
            current_alerts, previous_alerts, _COUNTRY_MONTH_KEY
        ).withColumn("event", lit("raised"))
        withdrawn_alerts = unseen(
            previous_alerts, current_alerts, _COUNTRY_MONTH_KEY
        ).withColumn("event", lit("withdrawn"))
        batch_id = lit(int(transaction.mark(job_name)))
        transaction.append(
            NOTIFICATIONS,
            raised_alerts.union(withdrawn_alerts).withColumn("batch", batch_id),
        )

    return StreamJob(
        job_name, RAW_PRICES.only("time", "country_code", "price_usd"), process_batch
    )


def _sum_monthly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_COUNTRY_MONTH_KEY).agg(
        F.sum("total").alias("total"), F.sum("prices").alias("prices")
    )
