"""A food price index that is robust to markets and commodities entering or leaving the sample.

Per country, the fixed-effects model ``log price = series effect + month effect`` is fitted by least squares.
Series effects can be eliminated exactly, leaving one normal equation per month whose terms are sums over series.
Spark aggregates those terms, so the size of the system depends on the number of months, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from leanseason.functions.dates import month_start
from leanseason.models.log_prices import UNIT_SERIES, to_log_prices
from leanseason.operators.execution import portable

_TERMS_SCHEMA = "country_code string, month int, other_month int, tie double, observations bigint, deviation double"
_INDEX_SCHEMA = (
    "country_code string, month int, observations bigint, price_index double"
)


def compute_balanced_index(prices: DataFrame) -> DataFrame:
    """Compute each country's monthly index: 100 in the first month, null if no chain of series links to it."""
    # A series has at most one price per month, so each collected list is bounded by the number of months.
    series = (
        to_log_prices(prices)
        .groupBy(*UNIT_SERIES)
        .agg(collect_list(struct("month", "log_price")).alias("points"))
        .select("country_code", "points.month", "points.log_price")
    )
    terms = (
        series.sortWithinPartitions("country_code")
        .mapInPandas(_compute_equation_terms, _TERMS_SCHEMA)
        .groupBy("country_code", "month", "other_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("tie", "observations", "deviation"))
        )
    )
    index = terms.groupBy("country_code").applyInPandas(_solve, _INDEX_SCHEMA)
    return index.select(
        "country_code",
        month_start(col("month")).alias("period"),
        "observations",
        "price_index",
    )


@portable
def _compute_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's partial sums for the normal equations, per country.

    ``tie`` sums 1 / length over the series that have both months. Diagonal entries also hold the month's
    count of ``observations`` and their summed ``deviation`` from the series means.
    """
    for batch in batches:
        for country, series in batch.groupby("country_code"):
            lengths = series["month"].map(len).to_numpy()
            series_idx = np.repeat(np.arange(len(series)), lengths)
            months, month_idx = np.unique(
                np.concatenate(series["month"].to_list()), return_inverse=True
            )
            values = np.concatenate(series["log_price"].to_list())
            deviations = (
                values - (np.bincount(series_idx, values) / lengths)[series_idx]
            )
            incidence = np.zeros((len(series), len(months)))
            incidence[series_idx, month_idx] = 1
            adjacency = np.triu((incidence.T / lengths) @ incidence)
            i, j = np.nonzero(adjacency)
            yield pd.DataFrame(
                {
                    "country_code": country,
                    "month": months[i],
                    "other_month": months[j],
                    "tie": adjacency[i, j],
                    "observations": np.bincount(month_idx)[i] * (i == j),
                    "deviation": np.bincount(month_idx, deviations)[i] * (i == j),
                }
            )


@portable
def _solve(terms: pd.DataFrame) -> pd.DataFrame:
    """Solve one country's normal equations and return its monthly price index."""
    months = terms[terms["month"] == terms["other_month"]].sort_values("month")
    i, j = (
        np.searchsorted(months["month"], terms[name])
        for name in ("month", "other_month")
    )
    adjacency = np.zeros((len(months), len(months)))
    adjacency[i, j] = adjacency[j, i] = terms["tie"]

    connected = adjacency[0] > 0
    while not np.array_equal(connected, reachable := adjacency[connected].any(axis=0)):
        connected = reachable

    # Fixing the first month's effect at 0 makes the solution unique within its connected component.
    free_idx = np.flatnonzero(connected)[1:]
    laplacian = np.diag(adjacency.sum(axis=1)) - adjacency
    effects = np.full(len(months), np.nan)
    effects[0] = 0
    effects[free_idx] = np.linalg.solve(
        laplacian[np.ix_(free_idx, free_idx)], months["deviation"].to_numpy()[free_idx]
    )
    return months[["country_code", "month", "observations"]].assign(
        price_index=100 * np.exp(effects)
    )
