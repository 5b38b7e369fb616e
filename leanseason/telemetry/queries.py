"""Named queries on the request log. All of them deduplicate requests that were logged more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leanseason.marts.core import read_prices
from leanseason.marts.prices import price_mart
from leanseason.schemas import API_REQUESTS, COUNTRIES
from leanseason.sources.tables import read_table
from leanseason.telemetry import logged_reads, traffic


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per second per route over a sliding five-minute window."""
    return traffic.request_rates(read_table(spark, data_dir, API_REQUESTS))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return server errors per second per route over a sliding five-minute window, with the alert flag."""
    return traffic.compute_error_rates(read_table(spark, data_dir, API_REQUESTS))


def latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p95 latency per route over a sliding five-minute window from histogram buckets."""
    return traffic.compute_histogram_percentile(
        read_table(spark, data_dir, API_REQUESTS)
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per route and hour, at a finer resolution than the histogram allows."""
    return traffic.compute_hourly_latency(read_table(spark, data_dir, API_REQUESTS))


def request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total requests per route, busiest first."""
    return traffic.count_requests_by_route(read_table(spark, data_dir, API_REQUESTS))


def validate_read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged read requests per route and parameter validation result."""
    log_df = read_table(spark, data_dir, API_REQUESTS)
    return logged_reads.count_validation_results(
        log_df, read_table(spark, data_dir, COUNTRIES)
    )


def answer_logged_price_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range for each valid logged price request, to find empty and oversized responses."""
    log_df = read_table(spark, data_dir, API_REQUESTS)
    countries = read_table(spark, data_dir, COUNTRIES)
    return logged_reads.summarise_price_reads(
        log_df, price_mart(read_prices(spark, data_dir)), countries
    )
