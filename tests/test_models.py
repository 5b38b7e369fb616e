"""Test the models against brute-force reference fits and held-out data."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log

from leanseason.marts.core import PRICE_SERIES, read_prices
from leanseason.marts.risk import PER_MARKET, read_risk
from leanseason.models import calibration, forecast, price_index, queries, seasons
from leanseason.schemas import CRISIS_REPORTS, RAW_INDICATORS, RAW_PRICES
from leanseason.sources.tables import read_table
from tests import awkward, build
from tests.build import at, create_df, month, price, monthly_prices
from tests.compare import collect_rows, collect_sorted_rows


def test_price_index_matches_regression_on_series_and_month_effects(spark):
    rng = random.Random(5)
    calendar = build.months("2023-01", 14)
    cells = [
        (s, m) for s, m in product(range(20), range(14)) if s == 0 or rng.random() < 0.5
    ]
    values = [round(rng.uniform(1, 2) * (s + 1), 4) for s, _ in cells]
    rows = [
        price(calendar[m], value, market_name=str(s), unit=f"{s % 2} KG")
        for (s, m), value in zip(cells, values, strict=True)
    ]
    invalid_rows = monthly_prices("2022-12", [0, -1, None], market_name="Unpriced")
    design = np.array(
        [[*(np.arange(1, 14) == m), *(np.arange(20) == s)] for s, m in cells],
        dtype=float,
    )
    effects = np.linalg.lstsq(design, np.log(values))[0][:13]
    index = collect_sorted_rows(
        price_index.compute_balanced_index(build.prices(spark, rows + invalid_rows))
    )
    assert [value for *_, value in index] == pytest.approx(
        [100, *(100 * np.exp(effects))], rel=1e-10
    )
    assert sum(observations for _, _, observations, _ in index) == len(rows)


def test_price_index_chains_overlapping_series_and_is_null_for_disconnected_months(
    spark,
):
    rows = [
        *monthly_prices("2024-01", [1, 2], market_name="A"),
        *monthly_prices("2024-02", [10, 15], market_name="B"),
        *monthly_prices("2024-04", [3, 4], market_name="A", unit="Sack"),
        price("2024-12", 7, country_code="XBE"),
    ]
    index = collect_sorted_rows(
        price_index.compute_balanced_index(build.prices(spark, rows)),
        "period",
        "price_index",
    )
    assert [value and round(value, 9) for _, value in index] == [
        100,
        200,
        300,
        None,
        None,
        100,
    ]
    assert index[-1][0] == month("2024-12")


def test_seasonal_fits_match_least_squares_and_require_enough_months(spark):
    rng = random.Random(6)
    steps = np.array(sorted(rng.sample(range(-6, 60), 30)))
    values = [round(rng.uniform(0.5, 3), 4) for _ in steps]
    calendar = build.months("2018-07", 66)
    rows = [
        *(
            price(calendar[t + 6], value)
            for t, value in zip(steps, values, strict=True)
        ),
        *monthly_prices("2020-01", [2.5] * 24, market_name="Flat"),
        *monthly_prices("2020-01", [1] * 23 + [0, None], market_name="Short"),
        *(
            price(f"{y}-0{m}", 1, market_name="Seasonal")
            for y, m in product(range(2019, 2025), range(1, 6))
        ),
    ]
    angles = 2 * np.pi * (steps % 12 + 1) / 12
    design = np.column_stack([np.ones(30), steps, np.sin(angles), np.cos(angles)])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, np.log(values))
    flat_fit, noisy_fit = collect_sorted_rows(
        seasons.fit_seasonal_models(build.prices(spark, rows))
    )
    assert flat_fit[4:] == pytest.approx((24, math.log(2.5), 0, 0, 0, 0), abs=1e-10)
    assert noisy_fit[4:] == pytest.approx(
        (30, *coefficients, math.sqrt(rss / 30)), abs=1e-10
    )


def test_shock_detection_ignores_seasonal_peaks_and_flags_lower_off_season_spike(spark):
    values = [
        math.exp(0.5 * math.sin(math.tau * (step + 1) / 12)) for step in range(48)
    ]
    values[20] *= 1.5
    assert values[20] < max(values)
    prices = build.prices(
        spark,
        monthly_prices("2020-01", values)
        + monthly_prices("2020-01", [2] * 48, market_name="Flat"),
    )
    assert collect_rows(seasons.detect_shocks(prices), "period", "excess_pct") == [
        (month("2021-09"), pytest.approx(46, abs=1))
    ]


def test_seasonal_profile_averages_deviations_from_each_series_mean(spark):
    rows = [
        *monthly_prices("2023-01", [1] * 12),
        *monthly_prices("2023-01", [1, 4], commodity="Yam"),
        *monthly_prices("2023-01", [1] * 11 + [0], market_name="Incomplete"),
    ]
    ((_, _, profile),) = collect_rows(
        seasons.compute_seasonal_profiles(build.prices(spark, rows))
    )
    assert profile == pytest.approx([-math.log(2) / 2, math.log(2) / 2] + [0] * 10)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == g] - points[labels == g].mean(axis=0)) ** 2).sum()
        for g in set(labels)
    )


def cluster_points(spark, points: np.ndarray) -> np.ndarray:
    rows = [{"id": n, "profile": list(point)} for n, point in enumerate(points)]
    clusters = seasons.cluster_seasonal_profiles(
        create_df(spark, "id int, profile array<double>", rows)
    )
    return np.array(
        [label for _, label in collect_sorted_rows(clusters, "id", "group_id")]
    )


def test_seasonal_clusters_are_close_to_brute_force_optimum(spark):
    points = np.random.default_rng(8).normal(size=(8, 12))
    min_cost = min(
        within_cluster_sum_of_squares(points, np.array(assignment))
        for assignment in product(range(3), repeat=8)
    )
    labels = cluster_points(spark, points)
    assert set(labels) == {0, 1, 2}
    assert within_cluster_sum_of_squares(points, labels) <= 1.1 * min_cost


@pytest.mark.parametrize("distinct", [1, 2, 3])
def test_cluster_count_equals_distinct_profile_count_up_to_k(spark, distinct):
    points = np.eye(12)[[0] * 40 + list(range(distinct))]
    assert len(set(cluster_points(spark, points))) == distinct


@pytest.mark.parametrize("year", [2022, 2024])
def test_forecasts_beat_naive_baseline_on_held_out_months(spark, data_root, year):
    data_dir = str(data_root / "sf0.1")
    actuals = read_prices(spark, data_dir).where("price_usd > 0")
    april = actuals.where(f"period = '{year}-04-01'").select(
        *PRICE_SERIES, col("price_usd").alias("april")
    )
    forecasts = queries.forecast_prices(spark, data_dir, date(year, 5, 1))
    joined = forecasts.join(actuals, [*PRICE_SERIES, "period"]).join(
        april, list(PRICE_SERIES)
    )
    errors = (
        avg(F.abs(log(name) - log("price_usd"))) for name in ("forecast_usd", "april")
    )
    model_error, naive_error = joined.agg(*errors).first()
    assert forecasts.count() == 6 * april.count()
    assert model_error <= 0.97 * naive_error


def test_forecasts_ignore_future_data_and_decimal_point_errors(spark):
    def run_forecast(rows):
        return collect_sorted_rows(
            forecast.forecasts(build.prices(spark, rows), date(2024, 5, 1))
        )

    history = [
        *monthly_prices("2023-12", [2, 2, 2, 2, 20]),
        price("2024-04", 2, market_name="New", country_code="XBE"),
        *monthly_prices("2024-03", [2, 0], market_name="Stopped"),
    ]
    assert [value for *_, value in run_forecast(history)] == pytest.approx([2] * 12)
    assert run_forecast(history + monthly_prices("2024-05", [99, 1])) == run_forecast(
        history
    )


def test_backtest_compares_only_months_with_positive_prices(spark):
    prices = build.prices(
        spark, monthly_prices("2024-01", [2, 2, 2, 20, 4, None, 0, 2])
    )
    assert collect_sorted_rows(
        forecast.backtest(prices, date(2024, 5, 1)).drop("country_code")
    ) == [
        (month("2024-05"), 1, pytest.approx(math.log(2)), pytest.approx(math.log(5))),
        (month("2024-08"), 1, pytest.approx(0), pytest.approx(math.log(10))),
    ]


def test_calibration_matches_mllib_unregularised_logistic_regression(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    reports = (
        read_table(spark, data_dir, CRISIS_REPORTS)
        .distinct()
        .where("in_crisis IS NOT NULL")
    )
    examples = reports.join(
        read_risk(spark, data_dir, PER_MARKET), ["period", *PER_MARKET]
    )
    assembler = VectorAssembler(
        inputCols=list(calibration.COMPONENTS.values()), outputCol="features"
    )
    labelled = assembler.transform(examples).withColumn(
        "label", col("in_crisis").cast("double")
    )
    model = GeneralizedLinearRegression(family="binomial", tol=1e-12).fit(labelled)
    fitted = collect_rows(queries.calibrate_risk_weights(spark, data_dir))
    assert [term for term, _, _ in fitted] == ["intercept", "trend", "inflation"]
    assert [value for _, value, _ in fitted] == pytest.approx(
        [model.intercept, *model.coefficients], rel=1e-9
    )
    assert {count for _, _, count in fitted} == {examples.count()}


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([(0, 1, 3), (100, 10**6, 1)], [-math.log(3), math.log(3e6) / 100]),
        ([(0, 0, 5), (50, 5, 0)], None),
        ([(0, 0, 5), (20, 2, 3), (50, 5, 0)], None),
        ([(0, 0, 5), (50, 0, 5)], None),
        ([(30, 2, 5)], None),
    ],
    ids=["steep", "separated", "touching", "one-class", "constant-feature"],
)
def test_fit_logistic_returns_coefficients_only_when_unique_solution_exists(
    spark, examples, expected
):
    rows = [
        dict(zip(("x", "positives", "negatives"), example, strict=True))
        for example in examples
    ]
    fitted = calibration.fit_logistic(
        create_df(spark, "x double, positives bigint, negatives bigint", rows), ["x"]
    )
    assert fitted == (expected and pytest.approx(expected, rel=1e-7))


def test_early_warning_meets_minimum_auc_on_held_out_reports(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out = (
        read_table(spark, data_dir, CRISIS_REPORTS)
        .where("period >= '2024-01-01'")
        .distinct()
    )
    predictions = queries.crisis_early_warning(spark, data_dir).join(
        held_out, "report_id", "full"
    )
    pdf = predictions.select("probability", col("in_crisis").cast("double")).toPandas()
    assert len(pdf) == held_out.count()
    assert pdf["probability"].between(0, 1).all()
    positive_scores, negative_scores = (
        pdf["probability"][pdf["in_crisis"] == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() >= 0.68


def test_early_warning_does_not_leak_future_data(spark, tmp_path):
    def predict(name, tables):
        data_dir = build.create_data_dir(tmp_path / name, tables)
        return dict(collect_rows(queries.crisis_early_warning(spark, str(data_dir))))

    tables = awkward.tables()
    cutoff = at("2024-01-01")
    training = [
        report for report in tables[CRISIS_REPORTS] if report["reported_at"] < cutoff
    ]
    held_out = [build.report(-1, "2024-01", True), build.report(-2, "2024-01", False)]
    late_report = build.report(-3, "2023-12", True, reported_at=cutoff)
    full_scores = predict(
        "knowing", tables | {CRISIS_REPORTS: [*training, *held_out, late_report]}
    )
    history = {
        t: [row for row in tables[t] if row["time"] < cutoff]
        for t in (RAW_PRICES, RAW_INDICATORS)
    }
    history_scores = predict(
        "blind",
        history | {CRISIS_REPORTS: [*training, build.report(-1, "2024-01", None)]},
    )
    assert (
        full_scores[-1]
        == full_scores[-2]
        == pytest.approx(history_scores[-1], abs=1e-9)
    )
