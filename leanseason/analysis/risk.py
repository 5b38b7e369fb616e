"""Risk score analyses: market rankings, stressed markets, trend variants, restatements and alert episodes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    min_by,
    row_number,
    struct,
    when,
)

from leanseason.functions.bands import CRITICAL_RISK, HIGH_RISK, risk_level
from leanseason.functions.dates import as_utc, month_number
from leanseason.functions.numbers import price_mean, relative_change, settled
from leanseason.marts import risk
from leanseason.marts.risk import PER_COUNTRY, PER_MARKET
from leanseason.operators.execution import checkpointed
from leanseason.operators.ranking import with_rank
from leanseason.operators.series import series_window
from leanseason.schemas import SCORE

# A market is stressed if its price exceeds its baseline by more than this percentage.
STRESS_PCT = 5

# Stressed markets at most this far apart belong to the same cluster.
ZONE_LINK_KM = 25.0

_COUNTRY_MONTH = ["period", "country_code"]


def rank_markets(market_scores: DataFrame) -> DataFrame:
    """Return market scores with their risk level and their rank within each country and month."""
    scores = market_scores.select(
        "period", *PER_MARKET, "price_trend_score", "inflation_score", "risk_score"
    )
    classified_df = checkpointed(scores).withColumn(
        "risk_level", risk_level(col("risk_score"))
    )
    return with_rank(classified_df, _COUNTRY_MONTH, "risk_score", "country_rank")


def stressed_markets(prices: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the registered markets with valid coordinates that are stressed in the dataset's latest month."""
    baseline_df = risk.with_baseline(
        risk.monthly_prices(prices, PER_MARKET), PER_MARKET
    )
    change_pct = relative_change(col("avg_price_usd"), col("baseline_3m")) * 100
    stressed_df = baseline_df.filter(
        (col("period") == prices.agg(F.max("period")).scalar())
        & (col("baseline_3m") > 0)
        & (settled(change_pct) > STRESS_PCT)
    )
    geolocated_markets = markets.filter(
        col("latitude").between(-90, 90) & col("longitude").between(-180, 180)
    )
    return geolocated_markets.join(stressed_df.select(*PER_MARKET), list(PER_MARKET))


def compare_trend_variants(prices: DataFrame) -> DataFrame:
    """Compute the warehouse and direct trends on the same prices, and their difference in risk score points."""
    trend = col("trend")
    warehouse_df = _compute_trend_scores(prices, PER_COUNTRY, "price_usd").select(
        *_COUNTRY_MONTH, trend.alias("warehouse_trend")
    )
    direct_df = (
        _compute_trend_scores(prices, ("country_code", "commodity"), "price_local")
        .filter(col("baseline_3m") != 0)
        .groupBy(*_COUNTRY_MONTH)
        .agg(avg(trend).alias("direct_trend"))
    )
    score_gap = (col("direct_trend") - col("warehouse_trend")) * float(
        risk.TREND_WEIGHT
    )
    return warehouse_df.join(direct_df, _COUNTRY_MONTH, "full").withColumn(
        "score_gap", score_gap
    )


def _compute_trend_scores(
    prices: DataFrame, series_cols: Sequence[str], price_col: str
) -> DataFrame:
    non_null_prices = prices.filter(col(price_col).isNotNull())
    monthly_df = non_null_prices.groupBy("period", *series_cols).agg(
        price_mean(col(price_col)).alias("mean")
    )
    baseline_df = risk.with_baseline(monthly_df, series_cols, "mean")
    return baseline_df.withColumn(
        "trend", risk.trend_score(col("mean"), col("baseline_3m"))
    )


def compute_restatements(
    prices: DataFrame, indicators: DataFrame, published_at: datetime
) -> DataFrame:
    """Compare the scores computed from rows ingested before ``published_at`` with the current scores."""
    is_published = col("ingested_at") < as_utc(published_at)
    price = col("price_usd")
    versions = {"then": when(is_published, price), "now": price}
    measures = (
        struct(*risk.month_measures(F.sum(usd), count(usd))).alias(name)
        for name, usd in versions.items()
    )
    monthly_df = checkpointed(prices.groupBy(*_COUNTRY_MONTH).agg(*measures))

    def score_version(version: str, known_indicators: DataFrame) -> DataFrame:
        priced_df = monthly_df.select(*_COUNTRY_MONTH, f"{version}.*").filter(
            "usd_count > 0"
        )
        scored_df = risk.score_months(priced_df, known_indicators, PER_COUNTRY)
        return scored_df.select(
            *_COUNTRY_MONTH, col("risk_score").alias(f"score_{version}")
        )

    joined_df = score_version("then", indicators.filter(is_published)).join(
        score_version("now", indicators), _COUNTRY_MONTH
    )
    old_score = col("score_then")
    new_score = col("score_now")
    return joined_df.withColumns(
        {
            "change": (new_score - old_score).cast(SCORE),
            "level_changed": risk_level(old_score) != risk_level(new_score),
        }
    )


def find_alert_episodes(risk_mart: DataFrame) -> DataFrame:
    """Group consecutive calendar months of high or critical risk into episodes. An unscored month ends an episode."""
    score = col("risk_score")
    # Gaps and islands: month number minus row number is constant within an episode, so it serves as the group key.
    episode_id = month_number("period") - row_number().over(series_window(PER_COUNTRY))
    episodes = (
        risk_mart.filter(score >= HIGH_RISK)
        .withColumn("run", episode_id)
        .groupBy("country_code", "run")
    )
    return episodes.agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        count("*").cast("int").alias("months"),
        F.max(score).alias("peak_score"),
        min_by("period", struct(-score, "period")).alias("peak_period"),
        count_if(score >= CRITICAL_RISK).cast("int").alias("critical_months"),
    ).drop("run")
