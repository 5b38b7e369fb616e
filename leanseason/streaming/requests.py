"""Streaming request and error rates from a log with duplicate rows and rows that arrive hours late."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, transform

from leanseason.functions.dates import hour_start
from leanseason.schemas import API_REQUESTS, Field, Layout, Table
from leanseason.storage.layout import collect_periods
from leanseason.storage.store import Transaction
from leanseason.storage.writes import merge_batch, insert_new
from leanseason.streaming.runner import StreamJob
from leanseason.telemetry import traffic

_REQUEST_LOG = API_REQUESTS.only("request_id", "ts", "handler", "status_code")
_HOUR_FIELD = Field("hour_start", "timestamp")
_HOURLY_LAYOUT = Layout("hour_start", "hour")

# Duplicates of a request share its start time, so a batch is deduplicated only against the hourly partitions it touches.
SEEN_REQUESTS = Table(
    "seen_requests",
    (*_REQUEST_LOG.fields, _HOUR_FIELD),
    ("request_id",),
    _HOURLY_LAYOUT,
)
REQUEST_WINDOWS = Table(
    "request_windows",
    (
        Field("handler", "string"),
        Field("window_end", "timestamp"),
        Field("requests", "bigint"),
        Field("errors", "bigint"),
        Field("requests_per_second", "double"),
        Field("errors_per_second", "double"),
        _HOUR_FIELD,
    ),
    key=("handler", "window_end"),
    layout=_HOURLY_LAYOUT,
)


def request_rates() -> StreamJob:
    """Build a job that counts each request once in the stored sliding windows, despite duplicates and late arrivals."""

    def process_batch(transaction: Transaction, log_df: DataFrame) -> None:
        # A request is partitioned by its start hour, but its windows end up to five minutes later.
        time_bounds = array(
            "ts", col("ts") + lit(timedelta(seconds=traffic.WINDOW_SECONDS))
        )
        affected_hours = collect_periods(
            log_df.select(
                explode(transform(time_bounds, hour_start)).alias("hour_start")
            ),
            SEEN_REQUESTS,
        )
        requests = traffic.deduplicate_requests(log_df, "ts", "status_code").withColumn(
            "hour_start", hour_start("ts")
        )
        initial_snapshot = transaction.store.snapshot()
        if insert_new(transaction, SEEN_REQUESTS, requests):
            new_requests = transaction.read_appended(
                SEEN_REQUESTS, since=initial_snapshot
            )
            counts = traffic.count_per_sliding_window(
                new_requests, requests=lit(True), errors=traffic.is_server_error()
            )
            merge_batch(
                transaction,
                REQUEST_WINDOWS,
                _to_window_rows(counts),
                _sum_window_counts,
                affected_hours,
            )

    return StreamJob("request_rates", _REQUEST_LOG, process_batch)


def _sum_window_counts(windows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("requests", "errors"))
    return _to_window_rows(windows.groupBy(*REQUEST_WINDOWS.key).agg(*sums))


def _to_window_rows(counts: DataFrame) -> DataFrame:
    return traffic.with_per_second_rates(counts, "requests", "errors").withColumn(
        "hour_start", hour_start("window_end")
    )
