"""Validate logged read requests against the service's parameter rules and compute their response sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_prepend,
    col,
    collect_list,
    count_distinct,
    date_sub,
    expr,
    get,
    isnull,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from leanseason.functions.dates import month_number, parse_iso_date
from leanseason.functions.numbers import clamp
from leanseason.operators.groups import join_groups
from leanseason.operators.series import series_window
from leanseason.serving.reads import MAX_END_YEAR, MIN_START_YEAR

# The routes that take parameters.
PRICES_ROUTE = "/v1/food-prices"
RISK_ROUTE = "/v1/risk-score"
INFLATION_ROUTE = "/v1/inflation"
COMPARE_ROUTE = "/v1/compare"


def validate_requests(log_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the log rows for the routes above, with ``verdict`` set to ``ok`` or the first failed parameter rule."""
    handler = col("handler")
    uses_year_bounds = handler == INFLATION_ROUTE

    def is_malformed(col_name: str) -> Column:
        bound = col(col_name)
        parse_failed = when(uses_year_bounds, _parse_year(bound).isNull()).otherwise(
            parse_iso_date(bound).isNull()
        )
        return bound.isNotNull() & parse_failed

    too_early = _parse_year(col("start_param")) < MIN_START_YEAR
    too_late = _parse_year(col("end_param")) > MAX_END_YEAR
    validation_result = (
        when((handler != COMPARE_ROUTE) & col("country_code").isNull(), "bad_country")
        .when(is_malformed("start_param") | is_malformed("end_param"), "bad_bound")
        .when(uses_year_bounds & (too_early | too_late), "out_of_range")
        .otherwise("ok")
    )
    read_requests = log_df.filter(
        handler.isin(PRICES_ROUTE, RISK_ROUTE, INFLATION_ROUTE, COMPARE_ROUTE)
    )
    join_condition = col("country_param") == col("country_code")
    return read_requests.join(
        countries.select("country_code"), join_condition, "left"
    ).withColumn("verdict", validation_result)


def _parse_year(text: Column) -> Column:
    """Parse an integer of any length as a double, which is precise enough to compare with a year."""
    return when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("double"))


def count_validation_results(log_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Count distinct requests per route and validation result."""
    validated_df = validate_requests(log_df, countries)
    return validated_df.groupBy("handler", "verdict").agg(
        count_distinct("request_id").alias("requests")
    )


def summarise_price_reads(
    log_df: DataFrame, price_mart: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the row count and the first and last month that each valid price request would return.

    Joining requests to mart rows would materialise every response in full. Instead, each request's two bounds are
    looked up in its country's cumulative row counts.
    """
    validated_df = validate_requests(
        log_df.filter(col("handler") == PRICES_ROUTE), countries
    )
    valid_requests = validated_df.filter(col("verdict") == "ok").select(
        "request_id",
        "country_code",
        date_sub(parse_iso_date(col("start_param")), 1).alias("day_before"),
        parse_iso_date(col("end_param")).alias("last_day"),
    )

    def count_periods_through(date_col: str) -> Column:
        month_index = month_number(date_col) - month_number(get("periods", 0)) + 1
        return get(
            "periods_by_month", clamp(month_index, 0, size("periods_by_month") - 1)
        )

    # The response covers the slice of ``periods`` from ``skipped`` (inclusive) to ``reached`` (exclusive).
    slices_df = join_groups(
        valid_requests.distinct(),
        _cumulative_row_counts(price_mart),
        ["country_code"],
        "left",
    ).withColumns(
        {
            "skipped": when(isnull("day_before"), 0).otherwise(
                count_periods_through("day_before")
            ),
            "reached": when(isnull("last_day"), size("periods")).otherwise(
                count_periods_through("last_day")
            ),
        }
    )
    has_rows = col("reached") > col("skipped")
    return slices_df.select(
        "request_id",
        when(has_rows, get("totals", "reached") - get("totals", "skipped"))
        .otherwise(0)
        .alias("row_count"),
        when(has_rows, get("periods", "skipped")).alias("first_period"),
        when(has_rows, get("periods", col("reached") - 1)).alias("last_period"),
    )


def _cumulative_row_counts(price_mart: DataFrame) -> DataFrame:
    """Return each country's sorted ``periods``, row count in the first n periods and period count in the first n months."""
    monthly_counts = price_mart.groupBy("country_code", "period").count()
    running_totals = monthly_counts.withColumn(
        "total", F.sum("count").over(series_window(["country_code"]))
    )
    country_totals = running_totals.groupBy("country_code").agg(
        sort_array(collect_list("period")).alias("periods"),
        array_prepend(sort_array(collect_list("total")), 0).alias("totals"),
        sequence(
            F.min("period"), add_months(F.max("period"), 1), expr("INTERVAL 1 MONTH")
        ).alias("months"),
    )
    prior_period_counts = transform(
        "months", lambda month: size(F.filter("periods", lambda period: period < month))
    )
    return country_totals.withColumn("periods_by_month", prior_period_counts).drop(
        "months"
    )
