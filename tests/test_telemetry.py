from __future__ import annotations

from datetime import datetime

import pytest

from leanseason.marts.prices import price_mart
from leanseason.schemas import API_REQUESTS
from leanseason.telemetry import logged_reads, traffic
from tests import build
from tests.build import create_df, month, request
from tests.compare import collect_rows, collect_sorted_rows


def test_request_is_counted_once_in_each_of_twenty_sliding_windows(spark):
    requests_df = create_df(
        spark, API_REQUESTS, [request(1, "13:00:00", handler=None)] * 2
    )
    windows = collect_sorted_rows(traffic.request_rates(requests_df))
    assert len(windows) == 20
    assert windows[0] == ("none", datetime(2024, 12, 6, 13, 0, 15), 1, 1 / 300)
    assert windows[-1][1] == datetime(2024, 12, 6, 13, 5)


def test_three_errors_in_window_trigger_alert(spark):
    rows = [
        request(n, f"13:0{n}:00", status_code=status)
        for n, status in enumerate((500, 599, 503, 600, None))
    ]
    rates_df = traffic.compute_error_rates(create_df(spark, API_REQUESTS, rows))
    assert set(collect_rows(rates_df, "errors", "alert")) == {
        (1, False),
        (2, False),
        (3, True),
    }


@pytest.mark.parametrize(
    ("durations", "expected"),
    [
        ([100], (95, "green")),
        ([0] * 14 + [101], (200, "yellow")),
        ([0] * 19 + [5000], (100, "green")),
        ([5000], (1000, "red")),
    ],
)
def test_p95_latency_is_interpolated_within_histogram_bucket(
    spark, durations, expected
):
    requests_df = create_df(
        spark,
        API_REQUESTS,
        [request(n, "13:00:00", duration_ms=ms) for n, ms in enumerate(durations)],
    )
    assert set(
        collect_rows(
            traffic.compute_histogram_percentile(requests_df), "p95_ms", "band"
        )
    ) == {expected}


def test_validate_requests_returns_first_matching_verdict(spark):
    cases = [
        ({"country_param": "xab", "start_param": "soon"}, "bad_country"),
        ({"handler": "/v1/compare", "country_param": None}, "ok"),
        ({"end_param": "2023-02-29"}, "bad_bound"),
        ({"start_param": "2024-02-01", "end_param": "2023-02-01"}, "ok"),
        (
            {"handler": "/v1/inflation", "start_param": "1999", "end_param": "2024 "},
            "bad_bound",
        ),
        ({"handler": "/v1/inflation", "end_param": "9" * 5000}, "out_of_range"),
        (
            {"handler": "/v1/inflation", "start_param": "+02000", "end_param": "-5"},
            "ok",
        ),
    ]
    requests_df = create_df(
        spark,
        API_REQUESTS,
        [request(n, "13:00:00", **params) for n, (params, _) in enumerate(cases)],
    )
    validated_df = logged_reads.validate_requests(
        requests_df, build.countries(spark, "XAB")
    )
    assert collect_sorted_rows(validated_df, "request_id", "verdict") == list(
        enumerate(verdict for _, verdict in cases)
    )


def test_summarise_price_reads_returns_row_count_and_date_range(spark):
    mart_df = price_mart(
        build.prices(
            spark,
            [*build.monthly_prices("2024-01", [1, None]), build.price("2024-05", 1)],
        )
    )
    request_params = [
        {},
        {"start_param": "2024-01-02", "end_param": "2024-04-30"},
        {"country_param": "XBE"},
    ]
    requests_df = create_df(
        spark,
        API_REQUESTS,
        [request(n, "13:00:00", **params) for n, params in enumerate(request_params)],
    )
    assert collect_sorted_rows(
        logged_reads.summarise_price_reads(
            requests_df, mart_df, build.countries(spark, "XAB", "XBE")
        )
    ) == [
        (0, 3, month("2024-01"), month("2024-05")),
        (1, 1, month("2024-02"), month("2024-02")),
        (2, 0, None, None),
    ]
