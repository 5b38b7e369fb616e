"""Refresh the tables that back the five dashboards."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from leanseason.functions.dates import as_utc, shift_months, within
from leanseason.marts.indicators import INFLATION, indicator_mart
from leanseason.marts.prices import GRAIN, PUBLIC_COLUMNS, price_mart
from leanseason.marts.risk import risk_from_price_mart
from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.operators.series import filter_latest_months
from leanseason.quality import monitoring
from leanseason.schemas import Field, Table
from leanseason.serving import charts, reads, situation
from leanseason.storage.store import Commit, Store
from leanseason.telemetry import traffic

# Lookback windows for the charts and the history table.
CHART_MONTHS = 24
HISTORY_MONTHS = 36

# Each panel is sorted by whichever of these columns it has. Tables show the newest rows first; charts show them last.
DISPLAY_ORDER = (
    *(
        "position",
        "source_table",
        "source",
        "handler",
        "country_code",
        "recency",
        "year",
        "period",
        "window_end",
    ),
    *("commodity", "unit", "currency"),
)
DESCENDING = ("year",)


def refresh_dashboards(
    store: Store,
    prices: DataFrame,
    indicators: DataFrame,
    countries: DataFrame,
    request_log: DataFrame,
    now: datetime,
    since: Commit | None = None,
) -> dict[str, int]:
    """Overwrite all panel tables in one commit and return their row counts, keyed by ``<dashboard>.<panel>``.

    Input files are listed once, so all panels reflect the same snapshot even during concurrent loads. Fails if another
    refresh commits concurrently or has committed after ``since``, the last commit before the inputs were read.
    """
    evaluate_view = partial(monitoring.evaluate, prices=prices, indicators=indicators)
    shared_dfs = price_mart(prices), evaluate_view(monitoring.null_rates_view())
    monthly_prices, null_rates = run_concurrently(
        store.spark, *(partial(checkpointed, df) for df in shared_dfs)
    )
    risk = checkpointed(risk_from_price_mart(monthly_prices, indicators))
    dashboards = {
        "prices": _price_panels(prices, monthly_prices, now),
        "inflation": _inflation_panels(indicators),
        "risk": _risk_panels(risk, countries, now),
        "freshness": _freshness_panels(
            evaluate_view(monitoring.freshness_view(now)), null_rates
        ),
        "service": _service_panels(request_log),
    }
    with store.transaction(since) as transaction:
        write_tasks = {
            f"{dashboard}.{panel}": partial(
                transaction.replace, _infer_table(f"{dashboard}.{panel}", df), df
            )
            for dashboard, panels in dashboards.items()
            for panel, df in panels.items()
        }
        return dict(
            zip(
                write_tasks,
                run_concurrently(store.spark, *write_tasks.values()),
                strict=True,
            )
        )


def read_panel(store: Store, name: str) -> DataFrame:
    """Read the ``<dashboard>.<panel>`` table as of the last refresh, in display order."""
    table = Table(name, ())
    panel = store.spark.read.parquet(
        *(f"{store.path(table)}/{f}" for f in store.snapshot().folders(table))
    )
    sort_cols = [column for column in DISPLAY_ORDER if column in panel.columns]
    return (
        panel.orderBy(*sort_cols, ascending=[c not in DESCENDING for c in sort_cols])
        if sort_cols
        else panel
    )


def _infer_table(name: str, rows: DataFrame) -> Table:
    return Table(
        name,
        tuple(Field(column, dtype, nullable=True) for column, dtype in rows.dtypes),
    )


def _filter_chart_window(rows: DataFrame, now: datetime) -> DataFrame:
    today = as_utc(now).date()
    return rows.filter(within("period", shift_months(today, -CHART_MONTHS), today))


def _price_panels(
    prices: DataFrame, monthly_prices: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    return {
        "price_level": charts.price_level_series(
            _filter_chart_window(monthly_prices, now)
        ),
        "commodity_prices": _filter_chart_window(monthly_prices, now).select(
            *GRAIN, "avg_price_local"
        ),
        "latest_detail": filter_latest_months(monthly_prices, ["country_code"]).select(
            *PUBLIC_COLUMNS
        ),
        "market_activity": charts.market_coverage(prices),
        "last_load": monthly_prices.agg(
            F.max("last_ingested_at").alias("last_ingested_at")
        ),
    }


def _inflation_panels(indicators: DataFrame) -> dict[str, DataFrame]:
    mart = indicator_mart(indicators.filter(indicators.indicator_code == INFLATION))
    return {
        "history": charts.inflation_series(mart),
        "latest": charts.get_latest_indicators(mart),
    }


def _risk_panels(
    risk: DataFrame, countries: DataFrame, now: datetime
) -> dict[str, DataFrame]:
    return {
        "scores": reads.scores_with_risk_level(_filter_chart_window(risk, now)),
        "decomposition": charts.score_decomposition(_filter_chart_window(risk, now)),
        "current": situation.build_country_cards(risk, countries),
        "history": situation.get_score_history(risk, HISTORY_MONTHS),
    }


def _freshness_panels(
    freshness: DataFrame, null_rates: DataFrame
) -> dict[str, DataFrame]:
    return {
        "sources": monitoring.with_display_times(freshness),
        "rows_by_source": null_rates.select("source", "period", "total_rows"),
        "null_rates": null_rates.withColumn(
            "label", concat("source", lit(": "), "monitored_column")
        ),
        "newest_null_rates": monitoring.newest_null_rates(null_rates),
    }


def _service_panels(request_log: DataFrame) -> dict[str, DataFrame]:
    return {
        "request_rate": traffic.request_rates(request_log),
        "latency": traffic.compute_histogram_percentile(request_log),
        "error_rate": traffic.compute_error_rates(request_log),
        "request_totals": traffic.count_requests_by_route(request_log),
    }
