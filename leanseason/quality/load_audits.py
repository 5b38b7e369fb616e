"""Audits of data dropped during loads: rejected records, conflicting prices, ignored revisions and key collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
)

from leanseason.functions.dates import utc_date
from leanseason.operators.keyed import last_per_key
from leanseason.schemas import RAW_INDICATORS, RAW_PRICES, SERVED_PRICES
from leanseason.sources.pages import ARRIVAL_ORDER


def count_daily_outcomes(validated: DataFrame, pages: DataFrame) -> DataFrame:
    """Count records per fetch date and outcome (``accepted`` or the rejection reason)."""
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    page_counts = validated.groupBy("page_id", outcome).count()
    with_fetch_date = page_counts.join(
        pages.select("page_id", utc_date("fetched_at").alias("fetch_date")), "page_id"
    )
    return with_fetch_date.groupBy("fetch_date", "outcome").agg(
        F.sum("count").alias("records")
    )


def find_conflicting_prices(records: DataFrame) -> DataFrame:
    """Find monthly keys that landed with different local prices, treating null as a distinct value."""
    key_stats = records.groupBy(*RAW_PRICES.key).agg(
        count("*").alias("record_count"),
        count("price_local").alias("priced"),
        min_by("price_local", struct(*ARRIVAL_ORDER)).alias("kept_price"),
        F.min("price_local").alias("min_price"),
        F.max("price_local").alias("max_price"),
    )
    is_partially_null = (col("priced") > 0) & (col("priced") < col("record_count"))
    return key_stats.filter(
        (col("min_price") < col("max_price")) | is_partially_null
    ).drop("priced")


def find_ignored_revisions(records: DataFrame, raw_indicators: DataFrame) -> DataFrame:
    """Find stored values that the source has since revised. An insert-only load never applies these updates."""
    key = list(RAW_INDICATORS.key)
    landed = last_per_key(
        records.select(*key, *ARRIVAL_ORDER, col("value").alias("landed_value")),
        key,
        ARRIVAL_ORDER,
    )
    stored = raw_indicators.select(*key, col("value").alias("stored_value"))
    old = col("stored_value")
    new = col("landed_value")
    change_type = (
        when(old.isNull(), "filled")
        .when(new.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return (
        stored.join(landed, key)
        .filter(~old.eqNullSafe(new))
        .select(*key, old, new, change_type.alias("kind"))
    )


def find_key_collisions(price_mart: DataFrame) -> DataFrame:
    """Find serving keys with multiple units or currencies. The variant that a sync keeps is listed first."""
    ranked_variant = struct(
        (-col("market_count")).alias("rank"), "unit", "currency", "market_count"
    )
    variants_by_key = price_mart.groupBy(*SERVED_PRICES.key).agg(
        count("*").alias("variant_count"),
        collect_list(ranked_variant).alias("variants"),
    )
    variants = transform(
        sort_array("variants"), lambda variant: variant.dropFields("rank")
    )
    return variants_by_key.filter(col("variant_count") > 1).withColumn(
        "variants", variants
    )
