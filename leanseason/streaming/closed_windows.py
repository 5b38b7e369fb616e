"""Windowed counts over an unbounded request log. Each window is emitted once, when it closes.

A batch's watermark is the latest request start time in all earlier batches minus ``WATERMARK_DELAY_MINUTES``, and is
initially the epoch. Spark's state store holds only windows that end after the watermark, and the IDs of requests less
than one further delay behind it. A request that starts at or before the watermark is *late*. Spark would drop it, so a
second branch bypasses the stateful operators, and late requests go to a correction table in the same commit as the windows.

A row without a ``request_id`` is a heartbeat. It is not counted, but advances the watermark while the service is idle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    timestamp_millis,
    unix_millis,
)

from leanseason.functions.dates import SECONDS_PER_HOUR, hour_start, time_bucket
from leanseason.operators.execution import run_concurrently
from leanseason.schemas import API_REQUESTS, Field, Layout, Table
from leanseason.storage.store import Snapshot, Transaction
from leanseason.storage.writes import insert_new, filter_new_rows
from leanseason.streaming.runner import StreamJob
from leanseason.telemetry import traffic

WATERMARK_DELAY_MINUTES = 10

_REQUEST_LOG = API_REQUESTS.only("request_id", "ts", "handler", "status_code")
_HOUR_FIELD = Field("hour_start", "timestamp")
_HOURLY_LAYOUT = Layout("hour_start", "hour")
_COUNT_COLUMNS = ("requests", "errors")

CLOSED_WINDOWS = Table(
    "closed_request_windows",
    (
        Field("handler", "string"),
        Field("window_end", "timestamp"),
        *(Field(name, "bigint") for name in _COUNT_COLUMNS),
        _HOUR_FIELD,
    ),
    key=("handler", "window_end"),
    layout=_HOURLY_LAYOUT,
)
LATE_REQUESTS = Table(
    "late_requests",
    (*_REQUEST_LOG.fields, _HOUR_FIELD),
    ("request_id",),
    _HOURLY_LAYOUT,
)

# Used to distinguish late requests from late duplicates of counted ones. Only the hours of late rows are read.
ON_TIME_REQUEST_IDS = Table(
    "timely_request_ids",
    (_REQUEST_LOG.field("request_id"), _HOUR_FIELD),
    ("request_id",),
    _HOURLY_LAYOUT,
)

# Progress marker holding the next batch's watermark, in epoch milliseconds.
_CUTOFF_MARK = "closed_windows_cutoff"


def closed_request_windows() -> StreamJob:
    """Append each sliding window to ``CLOSED_WINDOWS`` when it closes, and each late request to ``LATE_REQUESTS``."""
    return StreamJob(
        "closed_request_windows",
        _REQUEST_LOG,
        _commit_batch,
        stateful=_union_windows_and_requests,
    )


def read_corrected_windows(snapshot: Snapshot) -> DataFrame:
    """Return each window's emitted counts, with late-data corrections as ``late_requests`` and ``late_errors``."""
    conditions = {"late_requests": lit(True), "late_errors": traffic.is_server_error()}
    corrections = traffic.count_per_sliding_window(
        snapshot.read(LATE_REQUESTS), **conditions
    )
    union_df = (
        snapshot.read(CLOSED_WINDOWS)
        .unionByName(corrections, allowMissingColumns=True)
        .fillna(0)
    )
    return union_df.groupBy(*CLOSED_WINDOWS.key).agg(
        *(F.sum(name).alias(name) for name in (*_COUNT_COLUMNS, *conditions))
    )


def prepare_log_for_replay(log: DataFrame, batch_hours: int) -> DataFrame:
    """Assign one ``batch`` per ``batch_hours`` of logging time, and add a final heartbeat that closes all windows."""
    batched_df = log.select(
        *_REQUEST_LOG.columns,
        time_bucket("logged_at", batch_hours * SECONDS_PER_HOUR).alias("batch"),
    )
    heartbeat_ts = F.max("ts") + lit(
        timedelta(minutes=WATERMARK_DELAY_MINUTES, seconds=traffic.WINDOW_SECONDS)
    )
    heartbeat = batched_df.agg(
        heartbeat_ts.alias("ts"), (F.max("batch") + 1).alias("batch")
    ).filter("ts IS NOT NULL")
    return batched_df.unionByName(heartbeat, allowMissingColumns=True)


def _union_windows_and_requests(log: DataFrame) -> DataFrame:
    """Union closed windows (with ``window_end`` set) and request log rows (with ``ts`` set) into one stream."""
    requests = log.select("request_id", "ts", traffic.route(), "status_code")
    on_time_df = requests.withWatermark(
        "ts", f"{WATERMARK_DELAY_MINUTES} minutes"
    ).dropDuplicatesWithinWatermark(["request_id"])
    window = F.window(
        "ts", f"{traffic.WINDOW_SECONDS} seconds", f"{traffic.STEP_SECONDS} seconds"
    )
    counts = on_time_df.groupBy("handler", window).agg(
        count("request_id").alias("requests"),
        count_if(traffic.is_server_error()).alias("errors"),
    )
    closed_windows = counts.select(
        "handler", col("window.end").alias("window_end"), *_COUNT_COLUMNS
    )
    return closed_windows.unionByName(requests, allowMissingColumns=True)


def _commit_batch(transaction: Transaction, rows: DataFrame) -> None:
    watermark_ms = int(transaction.mark(_CUTOFF_MARK) or 0)
    is_request = isnotnull("request_id")
    is_late = col("ts") <= timestamp_millis(lit(watermark_ms))

    def write_closed_windows(windows: DataFrame) -> None:
        transaction.append(CLOSED_WINDOWS, windows)

    def write_on_time_ids(on_time_df: DataFrame) -> None:
        transaction.append(
            ON_TIME_REQUEST_IDS,
            on_time_df.select(*ON_TIME_REQUEST_IDS.columns).distinct(),
        )

    def write_late_requests(late_df: DataFrame) -> None:
        uncounted_df = filter_new_rows(
            transaction,
            ON_TIME_REQUEST_IDS,
            late_df.select(*LATE_REQUESTS.columns).distinct(),
        )
        insert_new(transaction, LATE_REQUESTS, uncounted_df)

    writer_filters = {
        write_closed_windows: col("requests") > 0,
        write_on_time_ids: is_request & ~is_late,
        write_late_requests: is_request & is_late,
    }
    max_event_time_ms, *row_counts = rows.agg(
        F.max(unix_millis("ts")), *map(count_if, writer_filters.values())
    ).first()
    with_hour_df = rows.withColumn(
        "hour_start", hour_start(coalesce("window_end", "ts"))
    )
    active_writers = [
        write
        for write, row_count in zip(writer_filters, row_counts, strict=True)
        if row_count
    ]
    run_concurrently(
        rows.sparkSession,
        *(
            lambda write=write: write(with_hour_df.filter(writer_filters[write]))
            for write in active_writers
        ),
    )
    if max_event_time_ms is not None:
        transaction.set_mark(
            _CUTOFF_MARK,
            str(
                max(watermark_ms, max_event_time_ms - WATERMARK_DELAY_MINUTES * 60_000)
            ),
        )
