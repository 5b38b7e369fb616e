"""Predict one month ahead which markets will be reported as in crisis.

The model is a logistic regression on three groups of features: market and country price changes lagged
by one month, the previous year's inflation, and target encodings of the crisis rate in the training
reports, both by market and by country and month of year.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, avg, col, count, lit, month, year

from leanseason.functions.dates import month_number, start_of_day
from leanseason.marts.indicators import inflation_rates
from leanseason.marts.risk import PER_MARKET, inflation_score
from leanseason.models.log_prices import UNIT_SERIES, clip_change, to_log_prices
from leanseason.operators.execution import checkpointed, run_concurrently
from leanseason.operators.groups import join_groups
from leanseason.operators.series import series_window

# A price is compared with the mean of this many earlier prices of its series.
_LOOKBACK_MONTHS = (1, 3, 12)
_PRICE_CHANGE_COLUMNS = [f"rise_{months}" for months in _LOOKBACK_MONTHS]
_MAX_LOG_CHANGE = 0.4

# Grouping keys and smoothing per target encoding. Smoothing is the weight, in reports, of the overall crisis rate.
_TARGET_ENCODINGS = {
    "market_record": (list(PER_MARKET), 8),
    "season_record": (["country_code", "month_of_year"], 20),
}

FEATURES = [
    *_PRICE_CHANGE_COLUMNS,
    *(f"country_{name}" for name in _PRICE_CHANGE_COLUMNS),
    "inflation",
    *_TARGET_ENCODINGS,
]


def compute_price_signals(prices: DataFrame) -> DataFrame:
    """Compute each market's mean log price changes, keyed by the ``month`` after they were observed."""
    window = series_window(UNIT_SERIES, "month")
    price_changes = {
        name: col("log_price") - avg("log_price").over(window.rowsBetween(-months, -1))
        for name, months in zip(_PRICE_CHANGE_COLUMNS, _LOOKBACK_MONTHS, strict=True)
    }
    return (
        to_log_prices(prices)
        .withColumns(price_changes)
        .groupBy(*PER_MARKET, (col("month") + 1).alias("month"))
        .agg(
            *(
                avg(clip_change(col(name), _MAX_LOG_CHANGE)).alias(name)
                for name in _PRICE_CHANGE_COLUMNS
            )
        )
    )


def with_signals(
    reports: DataFrame, prices: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Deduplicate reports and add lagged price signals and the previous year's inflation score."""
    market_signals = checkpointed(compute_price_signals(prices))
    country_signals = market_signals.groupBy("country_code", "month").agg(
        *(avg(name).alias(f"country_{name}") for name in _PRICE_CHANGE_COLUMNS)
    )
    inflation = inflation_rates(indicators).select(
        "country_code",
        (col("year") + 1).alias("year"),
        inflation_score(col("inflation_rate")).cast("double").alias("inflation"),
    )
    calendar_cols = {
        "month": month_number("period"),
        "year": year("period"),
        "month_of_year": month("period"),
    }
    enriched_reports = (
        reports.distinct()
        .withColumns(calendar_cols)
        .join(market_signals, [*PER_MARKET, "month"], "left")
    )
    enriched_reports = join_groups(
        enriched_reports, country_signals, ["country_code", "month"], "left"
    )
    return join_groups(enriched_reports, inflation, ["country_code", "year"], "left")


def train(enriched_reports: DataFrame, cutoff: date, model_dir: str) -> None:
    """Fit on labelled reports whose period and report time precede ``cutoff``, and save to a new directory."""
    is_label_known = col("in_crisis").isNotNull() & (
        col("reported_at") < start_of_day(cutoff)
    )
    examples = enriched_reports.filter(is_label_known & (col("period") < cutoff))
    examples = examples.withColumn("label", col("in_crisis").cast("double"))
    residual = col("label") - (examples.agg(avg("label")).first()[0] or 0.0)

    def save_target_encoding(name: str, keys: list[str]) -> None:
        encoding = examples.groupBy(*keys).agg(
            F.sum(residual).alias("surplus"), count("*").alias("reports")
        )
        encoding.write.parquet(f"{model_dir}/{name}")

    spark = enriched_reports.sparkSession
    run_concurrently(
        spark,
        *(
            partial(save_target_encoding, name, keys)
            for name, (keys, _) in _TARGET_ENCODINGS.items()
        ),
    )
    # Use leave-one-out encoding so that an example's own label does not leak into its features.
    training_data = _with_features(examples, model_dir, own_surplus=residual).select(
        "label", "features"
    )
    # One all-zero example per class keeps the fit defined when the reports have only one class or are empty.
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(FEATURES)))
    pseudo_examples = spark.range(2, numPartitions=1).select(
        col("id").cast("double"), zero_vector
    )
    classifier = LogisticRegression(regParam=0.001).fit(
        checkpointed(training_data.union(pseudo_examples))
    )
    classifier.save(f"{model_dir}/classifier")


def predict(enriched_reports: DataFrame, model_dir: str) -> DataFrame:
    """Predict each report's crisis ``probability`` with the saved model, ignoring any input labels."""
    classifier = LogisticRegressionModel.load(f"{model_dir}/classifier")
    predictions = classifier.transform(_with_features(enriched_reports, model_dir))
    return predictions.select(
        "report_id", vector_to_array("probability")[1].alias("probability")
    )


def _with_features(
    enriched_reports: DataFrame, model_dir: str, own_surplus: Column | None = None
) -> DataFrame:
    """Join the saved target encodings and assemble ``features``, imputing missing values with a neutral 0."""
    residual_sum = col("surplus")
    report_count = col("reports")
    if own_surplus is not None:
        residual_sum = residual_sum - own_surplus
        report_count = report_count - 1
    df = enriched_reports
    for name, (keys, smoothing) in _TARGET_ENCODINGS.items():
        encoding = enriched_reports.sparkSession.read.parquet(f"{model_dir}/{name}")
        encoded = join_groups(df, encoding, keys, "left").withColumn(
            name, residual_sum / (report_count + smoothing)
        )
        df = encoded.drop("surplus", "reports")
    return df.fillna(0.0, subset=FEATURES).withColumn(
        "features", array_to_vector(array(*FEATURES))
    )
