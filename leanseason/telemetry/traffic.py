"""Request rates, error rates and latency per route.

Each request falls into twenty overlapping sliding windows. Requests are therefore pre-aggregated per 15-second
step, and only those counts are exploded into windows, which avoids replicating every request twenty times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnan,
    lit,
    percentile_approx,
    row_number,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from leanseason.functions.bands import latency_band
from leanseason.functions.dates import hour_start, time_bucket

WINDOW_SECONDS = 300
STEP_SECONDS = 15
ERROR_ALERT_PER_SECOND = 0.01

# Inclusive upper bounds of the service's latency histogram; slower requests fall into an overflow bucket.
LATENCY_BUCKETS_MS = (100, 500, 1000)

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def route() -> Column:
    """Return the ``handler`` column, defaulting to ``none`` for requests that matched no route."""
    return coalesce("handler", lit("none")).alias("handler")


def is_server_error() -> Column:
    return col("status_code").between(500, 599)


def deduplicate_requests(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id``, ``handler`` and ``columns`` once per request. Assumes repeated rows are exact duplicates."""
    return log_df.select("request_id", route(), *columns).distinct()


def count_per_sliding_window(requests: DataFrame, /, **conditions: Column) -> DataFrame:
    """Count the already deduplicated requests that meet each condition, per ``handler`` and ``window_end``."""
    step_counts = requests.groupBy(
        "handler", time_bucket("ts", STEP_SECONDS).alias("step")
    ).agg(*(count_if(condition).alias(name) for name, condition in conditions.items()))
    window_ends = sequence(
        col("step") + 1, col("step") + WINDOW_SECONDS // STEP_SECONDS
    )
    return (
        step_counts.withColumn("end", explode(window_ends))
        .groupBy(
            "handler", timestamp_seconds(col("end") * STEP_SECONDS).alias("window_end")
        )
        .agg(*(F.sum(name).alias(name) for name in conditions))
    )


def with_per_second_rates(counts: DataFrame, *count_cols: str) -> DataFrame:
    """Add a ``<name>_per_second`` column for each window count column."""
    return counts.withColumns(
        {f"{name}_per_second": col(name) / WINDOW_SECONDS for name in count_cols}
    )


def request_rates(log_df: DataFrame) -> DataFrame:
    """Compute the request rate for each route and window with at least one request."""
    return with_per_second_rates(
        count_per_sliding_window(
            deduplicate_requests(log_df, "ts"), requests=lit(True)
        ),
        "requests",
    )


def compute_error_rates(log_df: DataFrame) -> DataFrame:
    """Compute the error rate for each route and window with a server error, setting ``alert`` at or above the threshold."""
    errors = deduplicate_requests(log_df.filter(is_server_error()), "ts")
    rates = with_per_second_rates(
        count_per_sliding_window(errors, errors=lit(True)), "errors"
    )
    return rates.withColumn("alert", col("errors_per_second") >= ERROR_ALERT_PER_SECOND)


def count_requests_by_route(log_df: DataFrame) -> DataFrame:
    """Count requests per route over the whole log and rank the routes, busiest first."""
    totals = (
        deduplicate_requests(log_df)
        .groupBy("handler")
        .agg(count("*").alias("requests"))
    )
    # An unpartitioned window is safe here because there is only one row per route.
    return totals.withColumn(
        "position", row_number().over(Window.orderBy(desc("requests"), "handler"))
    )


def compute_histogram_percentile(log_df: DataFrame, percentile: int = 95) -> DataFrame:
    """Estimate a latency percentile per sliding window by interpolating within the histogram bucket that contains it."""
    bucket_conditions = {
        f"within_{bound}": col("duration_ms") <= bound for bound in LATENCY_BUCKETS_MS
    }
    counts = count_per_sliding_window(
        _requests_with_valid_duration(log_df), requests=lit(True), **bucket_conditions
    )
    # Ranks are scaled by 100 to stay in integer arithmetic until the final division.
    target_rank = col("requests") * percentile
    estimates, lower_ms, lower_rank = [], 0, lit(0)
    for upper_ms in LATENCY_BUCKETS_MS:
        upper_rank = col(f"within_{upper_ms}") * 100
        offset_ms = try_divide(
            (target_rank - lower_rank) * (upper_ms - lower_ms), upper_rank - lower_rank
        )
        estimates.append(when(upper_rank >= target_rank, lower_ms + offset_ms))
        lower_ms, lower_rank = upper_ms, upper_rank
    output_col = f"p{percentile}_ms"
    latency = coalesce(*estimates, lit(float(lower_ms))).alias(output_col)
    latency_df = counts.select("handler", "window_end", "requests", latency)
    return latency_df.withColumn("band", latency_band(col(output_col)))


def compute_hourly_latency(log_df: DataFrame) -> DataFrame:
    """Estimate median and tail latency per route and hour using mergeable quantile sketches of bounded size."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "duration_ms", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    hourly_groups = _requests_with_valid_duration(log_df).groupBy(
        "handler", hour_start("ts").alias("hour_start")
    )
    return hourly_groups.agg(
        count("*").alias("n"),
        *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
    )


def _requests_with_valid_duration(log_df: DataFrame) -> DataFrame:
    duration = col("duration_ms")
    return deduplicate_requests(
        log_df.filter((duration >= 0) & ~isnan(duration)), "ts", "duration_ms"
    )
