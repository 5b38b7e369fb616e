"""Tests that approximate quantiles and distinct counts stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, pmod, sequence

from leanseason.analysis.prices import market_coverage, price_spread
from leanseason.schemas import API_REQUESTS
from leanseason.telemetry.traffic import compute_hourly_latency
from tests import build
from tests.compare import collect_rows, collect_sorted_rows

LARGE_ROW_COUNT = 120_000


def assert_near_quantiles(values, estimates, probabilities, error):
    sorted_values = sorted(values)
    rank_tolerance = error * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        )


def copies(df):
    return df.withColumn(
        "id", explode(sequence(lit(1), lit(LARGE_ROW_COUNT)))
    ).repartition(8)


def test_price_quantiles_are_within_tolerance_for_large_and_small_groups(spark):
    value = (pmod(F.hash("id"), lit(9000)) / 10_000 - 0.1).cast("decimal(12,4)")
    large_df = (
        copies(build.prices(spark, [build.price("2023-01", 1)]))
        .withColumn("price_usd", value)
        .drop("id")
    )
    small_df = build.prices(
        spark, build.monthly_prices("2024-01", ["99999999.9999", None, -1, 0])
    )
    for prices, row in zip(
        (large_df, small_df),
        collect_sorted_rows(price_spread(large_df.union(small_df))),
        strict=True,
    ):
        values = [
            value for (value,) in collect_rows(prices, "price_usd") if value is not None
        ]
        assert row[4] == len(values)
        assert_near_quantiles(values, row[5:], (0.1, 0.5, 0.9), error=0.01)


def test_latency_quantiles_ignore_duplicates_and_invalid_durations(spark):
    overrides = {
        "request_id": col("id"),
        "duration_ms": exp(pmod(F.hash("id"), lit(10**6)) / 10**5),
    }
    valid_df = (
        copies(build.create_df(spark, API_REQUESTS, [build.request(0, "13:00:00")]))
        .withColumns(overrides)
        .drop("id")
    )
    invalid_rows = [
        build.request(-n, "13:59:59", duration_ms=ms)
        for n, ms in enumerate((None, float("nan"), -1.0))
    ]
    (row,) = collect_rows(
        compute_hourly_latency(
            valid_df.union(valid_df).union(
                build.create_df(spark, API_REQUESTS, invalid_rows)
            )
        )
    )
    assert row[2] == LARGE_ROW_COUNT
    assert_near_quantiles(
        [ms for (ms,) in collect_rows(valid_df, "duration_ms")],
        row[3:],
        (0.5, 0.95, 0.99),
        error=0.001,
    )


def test_coverage_spans_twelve_calendar_months(spark):
    large_df = copies(build.prices(spark, [build.price("2023-01", 1)]))
    rows = [
        build.price("2023-12", 1),
        build.price("2024-01", 1),
        build.price("2024-01", 1, country_code="XBE"),
        build.price("2024-01", None, market_name="Unpriced"),
    ]
    prices = (
        large_df.withColumn("market_name", col("id").cast("string"))
        .drop("id")
        .union(build.prices(spark, rows))
    )
    january, december, next_january = (
        row[2:] for row in collect_sorted_rows(market_coverage(prices))
    )
    assert (january[0], december[0], next_january) == (LARGE_ROW_COUNT, 1, (2, 2))
    assert all(
        abs(estimate - LARGE_ROW_COUNT) <= 0.05 * LARGE_ROW_COUNT
        for _, estimate in (january, december)
    )
