"""Tests for windowed request aggregation with a watermark."""

from __future__ import annotations

import os

from leanseason.schemas import API_REQUESTS
from leanseason.streaming.closed_windows import (
    CLOSED_WINDOWS,
    LATE_REQUESTS,
    closed_request_windows,
    read_corrected_windows,
)
from leanseason.streaming.runner import start
from leanseason.telemetry import traffic
from tests import build
from tests.build import create_df, request
from tests.compare import collect_sorted_rows

BATCHES = [
    [
        request(1, "12:00:00"),
        request(1, "12:00:00"),
        request(2, "12:30:00.000999", handler=None),
    ],
    # The watermark is 12:20:00. Both earlier requests are redelivered, one of them late.
    [
        *(
            request(3, "12:20:00", status_code=503),
            request(4, "12:20:00.000001", status_code=500),
        ),
        *(
            request(1, "12:00:00"),
            request(2, "12:30:00.000999", handler=None),
            request(5, "15:00:00"),
        ),
    ],
    [
        request(3, "12:20:00", status_code=503),
        request(6, "12:00:05"),
        request(None, "15:20:01", handler=None),
    ],
]


def test_emits_windows_once_deduplicates_late_requests_and_evicts_state(
    spark, store, tmp_path
):
    def write_and_process_batches(batch_ids):
        for batch_id in batch_ids:
            build.write_rows(
                tmp_path / "log" / f"{batch_id}.parquet",
                API_REQUESTS,
                BATCHES[batch_id],
            )
            os.utime(tmp_path / "log" / f"{batch_id}.parquet", (0, 1e9 + batch_id))
        query = start(
            closed_request_windows(), store, str(tmp_path / "log"), max_files=1
        )
        query.awaitTermination()
        return sorted(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    # The first two batches run without a no-data batch between them. Only request 5 and its windows remain in state.
    assert write_and_process_batches([0, 1]) == [1, 20]
    published = collect_sorted_rows(store.read(CLOSED_WINDOWS))
    assert len(published) == 3 * 20
    assert write_and_process_batches([2]) == [1, 20]
    closed = collect_sorted_rows(store.read(CLOSED_WINDOWS))
    assert (
        set(published) < set(closed)
        and len(closed) == len({row[:2] for row in closed}) == 4 * 20
    )
    assert collect_sorted_rows(store.read(LATE_REQUESTS), "request_id") == [(3,), (6,)]

    log = create_df(
        spark,
        API_REQUESTS,
        [row for batch in BATCHES for row in batch if row["request_id"]],
    )
    windows = read_corrected_windows(store.snapshot())
    for metric, rates in (
        ("requests", traffic.request_rates(log)),
        ("errors", traffic.compute_error_rates(log)),
    ):
        totals = windows.selectExpr(
            "handler", "window_end", f"{metric} + late_{metric} AS total"
        ).filter("total > 0")
        assert collect_sorted_rows(totals) == collect_sorted_rows(
            rates, "handler", "window_end", metric
        )
