"""Calibrate the weights of the risk score's two components against recorded crises.

The fit is unregularized maximum likelihood by Newton's method, with one aggregation per iteration.
MLlib's regression returns coefficients even when no unique finite optimum exists; this one detects that case.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log1p,
    map_from_arrays,
    trunc,
    when,
)

from leanseason.marts.risk import PER_MARKET
from leanseason.operators.execution import checkpointed

COMPONENTS = {"trend": "price_trend_score", "inflation": "inflation_score"}

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-6

# Above this condition number, the coefficients are not identifiable from the data.
_MAX_CONDITION_NUMBER = 1e12


def fit_risk_weights(market_scores: DataFrame, reports: DataFrame) -> DataFrame:
    """Fit a logistic regression of crisis labels on the score components for the same market and month."""
    labelled = reports.filter(col("in_crisis").isNotNull()).select(
        "report_id", *PER_MARKET, trunc("period", "month").alias("period"), "in_crisis"
    )
    label_counts = checkpointed(
        labelled.distinct()
        .join(market_scores, ["period", *PER_MARKET])
        .groupBy(*COMPONENTS.values())
        .agg(
            count_if("in_crisis").alias("positives"),
            count_if(~col("in_crisis")).alias("negatives"),
        )
    )
    terms = ["intercept", *COMPONENTS]
    coefficients = fit_logistic(label_counts, list(COMPONENTS.values())) or [
        None
    ] * len(terms)
    coefficient_map = map_from_arrays(
        lit(terms), lit(coefficients).cast("array<double>")
    )
    example_count = coalesce(F.sum(col("positives") + col("negatives")), lit(0)).alias(
        "examples"
    )
    return label_counts.agg(example_count).select(
        explode(coefficient_map).alias("term", "coefficient"), "examples"
    )


def fit_logistic(
    label_counts: DataFrame, features: Sequence[str]
) -> list[float] | None:
    """Fit an intercept and one coefficient per feature from counts of ``positives`` and ``negatives``.

    Return None if there is no unique finite solution: collinear features make the Hessian singular, and
    linearly separable classes prevent convergence.
    """
    weights = np.zeros(len(features) + 1)
    step = np.zeros(len(features) + 1)
    evaluate = _build_objective(label_counts, features)
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, neg_gradient, hessian = evaluate(weights + step)
        if loss > best_loss * (1 + 1e-10):
            step = step / 2
            continue
        if _is_ill_conditioned(hessian):
            return None
        weights, best_loss = weights + step, loss
        step = np.linalg.solve(hessian, neg_gradient)
        if np.abs(step).max() <= _TOLERANCE:
            return (weights + step).tolist()
    return None


def _build_objective(
    label_counts: DataFrame, features: Sequence[str]
) -> Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]:
    """Return a function that maps weights to the negative log-likelihood, its negative gradient and its Hessian."""
    inputs = [lit(1.0), *map(col, features)]
    num_weights = len(features) + 1
    logit = col("logit")
    positives = col("positives")
    negatives = col("negatives")
    p_positive = 1 / (1 + exp(-logit))
    p_negative = 1 / (1 + exp(logit))
    misclassified = when(logit > 0, negatives).otherwise(positives)
    loss = (positives + negatives) * log1p(exp(-F.abs(logit))) + misclassified * F.abs(
        logit
    )
    residual = positives * p_negative - negatives * p_positive
    variance = (positives + negatives) * p_positive * p_negative
    terms = [
        loss,
        *(residual * x for x in inputs),
        *(variance * x_i * x_j for x_i in inputs for x_j in inputs),
    ]
    aggregations = [F.sum(term) for term in terms]

    def evaluate(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        linear_predictor = sum(
            x * float(weight) for x, weight in zip(inputs, weights, strict=True)
        )
        row = (
            label_counts.withColumn("logit", linear_predictor)
            .agg(*aggregations)
            .first()
        )
        sums = np.array([value or 0.0 for value in row])
        return (
            sums[0],
            sums[1 : num_weights + 1],
            sums[num_weights + 1 :].reshape(num_weights, num_weights),
        )

    return evaluate


def _is_ill_conditioned(hessian: np.ndarray) -> bool:
    scale = np.sqrt(np.diag(hessian))
    return (
        not scale.all()
        or np.linalg.cond(hessian / np.outer(scale, scale)) > _MAX_CONDITION_NUMBER
    )
