"""Audits of stored prices: collection gaps, late-arriving data and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, floor, row_number, when

from leanseason.functions.dates import month_number, utc_date
from leanseason.marts.core import PRICE_SERIES
from leanseason.operators.execution import checkpointed
from leanseason.operators.groups import join_groups
from leanseason.operators.ranking import find_median_bounds
from leanseason.operators.series import series_window, previous

# A price is on time if loaded by the following month. A month is complete once this percentage of rows is loaded.
MAX_ON_TIME_LAG_MONTHS = 1
COMPLETENESS_PERCENT = 95

# A price is an outlier if it is off its peer group's median by more than this factor, given at least MIN_PEERS prices.
OUTLIER_FACTOR = 5
MIN_PEERS = 3

_PEER_GROUP_KEY = ["time", "country_code", "commodity", "unit", "currency"]


def find_collection_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps between priced months in each series. ``null_rows`` counts a gap's stored null-price rows."""
    numbered = prices.withColumn("row", row_number().over(series_window(PRICE_SERIES)))
    with_previous = numbered.filter(col("price_local").isNotNull()).select(
        *PRICE_SERIES,
        "period",
        previous("period", PRICE_SERIES).alias("last_priced"),
        (col("row") - previous("row", PRICE_SERIES) - 1)
        .cast("bigint")
        .alias("null_rows"),
    )
    gap_months = month_number("period") - month_number("last_priced") - 1
    return with_previous.filter(gap_months > 0).select(
        *PRICE_SERIES,
        add_months("last_priced", 1).alias("gap_start"),
        add_months("period", -1).alias("gap_end"),
        gap_months.alias("months"),
        "null_rows",
    )


def compute_ingestion_lag(prices: DataFrame) -> DataFrame:
    """Compute the ingestion lag of prices, in calendar months, per country and month."""
    group_keys = ["country_code", "period"]
    lag = month_number(utc_date("ingested_at")) - month_number("period")
    histogram = prices.groupBy(*group_keys, lag.alias("lag")).count()
    window = Window.partitionBy(*group_keys)
    cumulative_rows = F.sum("count").over(window.orderBy("lag"))
    total_rows = F.sum("count").over(window)
    return (
        histogram.withColumn(
            "settled", cumulative_rows * 100 >= total_rows * COMPLETENESS_PERCENT
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(
                when(col("lag") > MAX_ON_TIME_LAG_MONTHS, col("count")).otherwise(0)
            ).alias("late_rows"),
            F.max("lag").alias("max_lag"),
            F.min(when(col("settled"), col("lag"))).alias("settled_lag"),
        )
    )


def find_price_outliers(raw_prices: DataFrame) -> DataFrame:
    """Find prices that are non-positive or far from the commodity's median across the country's markets."""
    price = col("price_local")
    non_null_prices = raw_prices.filter(price.isNotNull()).select(
        *_PEER_GROUP_KEY, "market_name", price
    )
    candidates = checkpointed(
        join_groups(
            non_null_prices, _find_candidate_groups(non_null_prices), _PEER_GROUP_KEY
        )
    )
    # A bucket width of 100 splits the price range into a million buckets of a million possible values each.
    medians = find_median_bounds(
        candidates.filter(price > 0),
        _PEER_GROUP_KEY,
        "price_local",
        [floor(price / 100)],
    )
    twice_median = col("low") + col("high")
    has_enough_peers = col("n") >= MIN_PEERS
    reason = (
        when(price <= 0, "not_positive")
        .when(
            has_enough_peers & (price * 2 > twice_median * OUTLIER_FACTOR), "too_high"
        )
        .when(has_enough_peers & (price * 2 * OUTLIER_FACTOR < twice_median), "too_low")
    )
    classified = join_groups(candidates, medians, _PEER_GROUP_KEY, "left").select(
        "time",
        *PRICE_SERIES,
        price,
        (twice_median.cast("double") / 2).alias("peer_median"),
        reason.alias("reason"),
    )
    return classified.filter(col("reason").isNotNull())


def _find_candidate_groups(prices: DataFrame) -> DataFrame:
    """Find the few peer groups that could contain an outlier, so medians are computed only for those."""
    ranges = prices.groupBy(*_PEER_GROUP_KEY).agg(
        F.min("price_local").alias("min"), F.max("price_local").alias("max")
    )
    return ranges.filter(
        (col("min") <= 0) | (col("max") > col("min") * OUTLIER_FACTOR)
    ).select(*_PEER_GROUP_KEY)
