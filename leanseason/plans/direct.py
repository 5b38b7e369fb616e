"""Direct jobs that load landed pages and files straight into the serving tables.

Each job commits its tables atomically and returns the upserted row count per table. On a write conflict, it retries
the merge against the latest tables without parsing the input again.
"""

from __future__ import annotations

import logging
from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leanseason.marts import direct
from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.schemas import (
    SERVED_INDICATORS,
    SERVED_PRICES,
    SERVED_RISK,
    Field,
    Table,
)
from leanseason.sources.downloads import Downloads, picked_lines
from leanseason.sources.macro_pages import parse_macro_records
from leanseason.sources.price_files import find_csv_resources
from leanseason.storage.store import Store, Transaction
from leanseason.storage.writes import upsert

log = logging.getLogger(__name__)

# Columns updated on upsert. The files carry no information about missing prices, and the stored unit and currency
# take precedence over those of the first CSV line.
PRICE_UPDATES = ("avg_price_local", "avg_price_usd", "market_count")

# Audit tables for the latest price job.
DATASETS_WITHOUT_CSV = Table(
    "datasets_without_csv",
    (Field("dataset_id", "bigint"), Field("country_code", "string")),
    key=("dataset_id",),
)
KEPT_LINES = Table(
    "kept_price_lines",
    (Field("country_code", "string"), Field("lines", "bigint")),
    key=("country_code",),
)

# Marker holding the logical date of a run that has committed its indicator job but not its price job.
_HALF_DONE = "direct_run_awaiting_prices"


def run_indicator_job(store: Store, pages: DataFrame, last_year: int) -> Counter[str]:
    """Upsert the landed indicators up to ``last_year``, plus a fallback score for each year with inflation data."""
    return store.run(
        partial(_merge_indicators, _prepare_latest_indicators(pages, last_year))
    )


def run_price_job(store: Store, datasets: DataFrame, files: Downloads) -> Counter[str]:
    """Upsert monthly prices from the selected files, plus risk scores based on them and the served inflation data."""
    return store.run(
        partial(_merge_prices, _prepare_monthly_prices(datasets, files), datasets)
    )


def run_month(
    store: Store,
    pages: DataFrame,
    datasets: DataFrame,
    files: Downloads,
    logical_date: date,
) -> Counter[str]:
    """Run the indicator job, then the price job, which reads the inflation data and overwrites the fallback scores.

    A run interrupted between the two jobs resumes at the price job.
    """

    def run_indicator_step(latest: DataFrame, transaction: Transaction) -> Counter[str]:
        transaction.set_mark(_HALF_DONE, logical_date.isoformat())
        return _merge_indicators(latest, transaction)

    def run_price_step(monthly: DataFrame, transaction: Transaction) -> Counter[str]:
        transaction.set_mark(_HALF_DONE, "")
        return _merge_prices(monthly, datasets, transaction)

    upsert_counts: Counter[str] = Counter()
    if store.snapshot().mark(_HALF_DONE) != logical_date.isoformat():
        upsert_counts.update(
            store.run(
                partial(
                    run_indicator_step,
                    _prepare_latest_indicators(pages, logical_date.year),
                )
            )
        )
    upsert_counts.update(
        store.run(partial(run_price_step, _prepare_monthly_prices(datasets, files)))
    )
    return upsert_counts


def _prepare_latest_indicators(pages: DataFrame, last_year: int) -> DataFrame:
    return checkpointed(direct.latest_records(parse_macro_records(pages), last_year))


def _prepare_monthly_prices(datasets: DataFrame, files: Downloads) -> DataFrame:
    return checkpointed(direct.commodity_prices(*picked_lines(files, datasets)))


def _merge_indicators(latest: DataFrame, transaction: Transaction) -> Counter[str]:
    indicator_count, score_count = run_concurrently(
        latest.sparkSession,
        lambda: upsert(transaction, SERVED_INDICATORS, direct.indicator_rows(latest)),
        lambda: upsert(transaction, SERVED_RISK, direct.inflation_only_scores(latest)),
    )
    log.info(
        "Indicator job: %d indicator rows and %d inflation-only scores upserted",
        indicator_count,
        score_count,
    )
    return Counter(
        {SERVED_INDICATORS.name: indicator_count, SERVED_RISK.name: score_count}
    )


def _merge_prices(
    monthly: DataFrame, datasets: DataFrame, transaction: Transaction
) -> Counter[str]:
    risk = direct.risk_scores(
        direct.commodity_trends(monthly), transaction.read(SERVED_INDICATORS)
    )
    accepted_line_counts = monthly.groupBy("country_code").agg(
        F.sum("market_count").alias("lines")
    )
    price_count, score_count, missing_csv_count, _ = run_concurrently(
        monthly.sparkSession,
        lambda: upsert(transaction, SERVED_PRICES, monthly, PRICE_UPDATES),
        lambda: upsert(transaction, SERVED_RISK, risk),
        lambda: transaction.replace(
            DATASETS_WITHOUT_CSV, find_csv_resources(datasets).filter("NOT found")
        ),
        lambda: transaction.replace(KEPT_LINES, accepted_line_counts),
    )
    if missing_csv_count:
        log.warning(
            "%d datasets offer no CSV; they are listed in %s",
            missing_csv_count,
            DATASETS_WITHOUT_CSV.name,
        )
    log.info(
        "Price job: %d price rows and %d scores upserted", price_count, score_count
    )
    return Counter({SERVED_PRICES.name: price_count, SERVED_RISK.name: score_count})
