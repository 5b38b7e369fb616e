"""Annual price seasonality: per-series seasonal models and clustering of markets by seasonal profile."""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    covar_pop,
    exp,
    expm1,
    forall,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from leanseason.functions.dates import month_start
from leanseason.marts.risk import PER_MARKET
from leanseason.models.log_prices import (
    UNIT_SERIES,
    to_log_prices,
    partition_log_prices_by_series,
)
from leanseason.operators.execution import checkpointed, run_concurrently

# Minimum observations and distinct calendar months required to fit a seasonal model to a series.
MIN_OBSERVATIONS = 24
MIN_MONTHS_OF_YEAR = 6

# The trend counts months from January of this year.
ORIGIN_YEAR = 2019

_COEFFICIENTS = ("trend", "sin_weight", "cos_weight")

# A price is a shock if it exceeds its fitted value by both this multiple of the RMSE and this percentage.
SHOCK_STD_ERRORS = 2
SHOCK_PCT = 10

DEFAULT_NUM_CLUSTERS = 3
_RESTARTS = 8


def fit_seasonal_models(prices: DataFrame) -> DataFrame:
    """Fit a linear trend plus an annual harmonic to each series' log prices by least squares.

    A single aggregation computes each series' means, such as ``t``, and covariances, such as ``ty``. The
    coefficients are solved in closed form from those moments.
    """
    variables = _regressors() | {"y": col("log_price")}
    month_bit = call_function("shiftleft", lit(1), col("month") % 12)
    moments = (
        partition_log_prices_by_series(prices)
        .withColumns(variables)
        .groupBy(*UNIT_SERIES)
        .agg(
            count("*").alias("observations"),
            bit_count(bit_or(month_bit)).alias("months_of_year"),
            *(avg(name).alias(name) for name in variables),
            *(
                covar_pop(a, b).alias(a + b)
                for a, b in combinations_with_replacement(variables, 2)
            ),
        )
        .filter(
            (col("observations") >= MIN_OBSERVATIONS)
            & (col("months_of_year") >= MIN_MONTHS_OF_YEAR)
        )
    )
    cov_xx = [
        [col(name) for name in row.split()]
        for row in ("tt ts tc", "ts ss sc", "tc sc cc")
    ]
    cov_xy = [col(name) for name in ("ty", "sy", "cy")]
    means = [col(name) for name in "tsc"]
    weights = [col(name) for name in _COEFFICIENTS]
    return moments.withColumns(
        dict(zip(_COEFFICIENTS, _solve(cov_xx, cov_xy), strict=True))
    ).select(
        *UNIT_SERIES,
        "observations",
        (col("y") - _dot(weights, means)).alias("intercept"),
        *weights,
        sqrt(greatest(col("yy") - _dot(weights, cov_xy), lit(0.0))).alias("rmse"),
    )


def detect_shocks(prices: DataFrame) -> DataFrame:
    """Return prices that exceed their series' fitted trend and seasonality by both shock thresholds."""
    fitted = _dot(
        [col(name) for name in _COEFFICIENTS], list(_regressors().values())
    ) + col("intercept")
    residual = col("log_price") - col("explained")
    # With a shuffle hash join, each task holds only its own series' models and streams the prices without sorting.
    models = fit_seasonal_models(prices).hint("shuffle_hash")
    comparison = (
        partition_log_prices_by_series(prices)
        .join(models, list(UNIT_SERIES))
        .withColumn("explained", fitted)
    )
    return comparison.filter(
        (residual > col("rmse") * SHOCK_STD_ERRORS)
        & (expm1(residual) * 100 > SHOCK_PCT)
    ).select(
        month_start(col("month")).alias("period"),
        *UNIT_SERIES,
        exp("explained").alias("expected_usd"),
        (expm1(residual) * 100).alias("excess_pct"),
    )


def _regressors() -> dict[str, Column]:
    """Return the regressors: time ``t`` in months, and the sine ``s`` and cosine ``c`` of the month of year."""
    month_of_year = col("month") % 12
    angles = [math.tau * month / 12 for month in range(1, 13)]
    return {
        "t": (col("month") - ORIGIN_YEAR * 12).cast("double"),
        "s": lit([math.sin(angle) for angle in angles])[month_of_year],
        "c": lit([math.cos(angle) for angle in angles])[month_of_year],
    }


def _solve(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve a symmetric system of three equations by Cramer's rule."""
    cofactors = [
        _cross(matrix[(row + 1) % 3], matrix[(row + 2) % 3]) for row in range(3)
    ]
    determinant = _dot(matrix[0], cofactors[0])
    return [_dot(row, rhs) / determinant for row in cofactors]


def _cross(a: list[Column], b: list[Column]) -> list[Column]:
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]


def _dot(a: list[Column], b: list[Column]) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def compute_seasonal_profiles(prices: DataFrame) -> DataFrame:
    """Average log price deviations from the series mean by calendar month, for markets priced in all twelve."""
    months = range(12)
    log_price_by_month = [
        when(col("month") % 12 == month, col("log_price")) for month in months
    ]
    series_stats = (
        to_log_prices(prices)
        .groupBy(*UNIT_SERIES)
        .agg(
            avg("log_price").alias("mean"),
            *(
                F.sum(log_price_by_month[month]).alias(f"total_{month}")
                for month in months
            ),
            *(
                count(log_price_by_month[month]).alias(f"count_{month}")
                for month in months
            ),
        )
    )
    deviations = (
        try_divide(
            F.sum(col(f"total_{m}") - col(f"count_{m}") * col("mean")),
            F.sum(f"count_{m}"),
        )
        for m in months
    )
    profiles = series_stats.groupBy(*PER_MARKET).agg(
        array(*deviations).alias("profile")
    )
    return profiles.filter(forall("profile", lambda deviation: deviation.isNotNull()))


def cluster_seasonal_profiles(
    profiles: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Add ``group_id`` by k-means, keeping the best of several restarts to avoid poor local minima."""
    points = checkpointed(profiles.withColumn("features", array_to_vector("profile")))
    if points.isEmpty():
        return points.drop("features").withColumn("group_id", lit(0))
    k_means = partial(
        KMeans, k=num_clusters, predictionCol="group_id", maxIter=100, tol=1e-5
    )
    fit_tasks = [
        partial(k_means(seed=seed).fit, points.select("features"))
        for seed in range(_RESTARTS)
    ]
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(points).drop("features")
