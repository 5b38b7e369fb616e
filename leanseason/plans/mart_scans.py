"""Compare rows scanned with rows returned for single-country reads of a stored mart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    when,
)

from leanseason.functions.dates import within
from leanseason.marts.indicators import MACRO_INDICATORS_ANNUAL
from leanseason.marts.prices import PRICES_MONTHLY
from leanseason.marts.risk import RISK_SCORE_MONTHLY
from leanseason.storage.clustering import blocks

MEASURES = {
    PRICES_MONTHLY: "avg_price_local",
    MACRO_INDICATORS_ANNUAL: "indicator_value",
    RISK_SCORE_MONTHLY: "risk_score",
}


def compute_scan_stats(
    mart: DataFrame, measure: str, start: date | None, end: date | None
) -> DataFrame:
    """Return each country's ``measure`` total and its matched and scanned row counts, with and without a date filter.

    A read scans the blocks whose min country code is at or before its country, minus those whose max is before it.
    Computing this as a running total over country codes avoids a range join between blocks and countries.
    """
    country_totals = mart.groupBy("country_code").agg(
        count("*").alias("row_count"),
        count_if(within("period", start, end)).alias("range_rows"),
        F.sum(measure).cast("double").alias("measure_sum"),
    )
    bounds = posexplode(array("min_country_code", "max_country_code")).alias(
        "end", "country_code"
    )
    overlaps_range = within("max_period", start, None) & within("min_period", None, end)
    scan_filters = {"scanned_rows": lit(True), "range_scanned_rows": overlaps_range}

    def sum_rows_at(bound_index: int, condition: Column) -> Column:
        return F.sum(when(condition & (col("end") == bound_index), col("rows")))

    boundary_counts = (
        blocks(mart, ["country_code", "period"])
        .select("*", bounds)
        .groupBy("country_code")
        .agg(
            *(
                array(sum_rows_at(0, cond), sum_rows_at(1, cond)).alias(name)
                for name, cond in scan_filters.items()
            )
        )
    )

    def running_sum(row_count: Column, frame_end: int) -> Column:
        window = Window.orderBy("country_code").rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        return coalesce(F.sum(row_count).over(window), lit(0))

    scan_counts = {
        c: running_sum(col(c)[0], frame_end=0) - running_sum(col(c)[1], frame_end=-1)
        for c in scan_filters
    }
    return (
        country_totals.join(boundary_counts, "country_code", "full")
        .withColumns(scan_counts)
        .filter("row_count IS NOT NULL")
    )
