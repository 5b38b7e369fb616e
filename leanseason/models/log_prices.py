"""Log price preprocessing shared by all price models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log, when

from leanseason.functions.dates import month_number
from leanseason.functions.numbers import clamp
from leanseason.marts.core import PRICE_SERIES
from leanseason.operators.execution import dealt_out

# The unit is part of the series key because prices in different units are not comparable.
UNIT_SERIES = (*PRICE_SERIES, "unit")


def to_log_prices(prices: DataFrame) -> DataFrame:
    """Convert positive USD prices to ``log_price``, with ``month`` counted from January of year 0."""
    return prices.filter(col("price_usd") > 0).select(
        *UNIT_SERIES,
        month_number("period").alias("month"),
        log("price_usd").alias("log_price"),
    )


def partition_log_prices_by_series(prices: DataFrame) -> DataFrame:
    """Return :func:`to_log_prices` in bounded-size partitions of whole series. Triggers a count of ``prices``."""
    return dealt_out(to_log_prices(prices), UNIT_SERIES, prices.count())


def clip_change(change: Column, limit: float) -> Column:
    """Clip a log price change so that one misplaced decimal point cannot dominate. Nulls are preserved."""
    return when(change.isNotNull(), clamp(change, -limit, limit))
