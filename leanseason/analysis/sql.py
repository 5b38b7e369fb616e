"""DuckDB SQL for what this package's queries return with their defaults; the tests compare the two."""

from leanseason.marts.sql import (
    INDICATORS,
    RISK_SCORES_WITH_LEVEL,
    PRICES,
    PRICES_MONTHLY,
    price_baselines_sql,
    risk_scores,
    utc,
)

EDITS = f"(SELECT * REPLACE ({utc('time')} AS time, {utc('edited_at')} AS edited_at) FROM indicator_edits)"

REAL_PRICES = f"""
    WITH mart AS ({PRICES_MONTHLY}), deflators AS (
        SELECT y.country_code, y.year,
            CASE WHEN count(value) = y.year - 2019 THEN coalesce(product(1 + value::DOUBLE / 100), 1) END
                AS deflator
        FROM (SELECT DISTINCT country_code, year(period) AS year FROM mart) AS y
        LEFT JOIN {INDICATORS} AS i ON i.country_code = y.country_code AND indicator_code = 'FP.CPI.TOTL.ZG'
            AND year(i.period) BETWEEN 2020 AND y.year AND value > -100
        GROUP BY y.country_code, y.year
    )
    SELECT period, mart.country_code, commodity, unit, currency, avg_price_local, deflator,
        avg_price_local / deflator AS real_price
    FROM mart JOIN deflators AS d ON d.country_code = mart.country_code AND d.year = year(period)
"""

FILL_USD_PRICES = f"""
    SELECT time, country_code, market_name, commodity, currency, price_local, rate,
        price_local::DOUBLE / rate AS estimated_usd
    FROM {PRICES} LEFT JOIN (
        SELECT currency, time, median(price_local::DOUBLE / price_usd::DOUBLE) AS rate
        FROM {PRICES} WHERE price_local > 0 AND price_usd > 0 GROUP BY ALL
    ) USING (currency, time)
    WHERE price_local IS NOT NULL AND price_usd IS NULL
"""

PRICE_CALENDAR_FILL = f"""
    WITH calendar AS (
        SELECT country_code, market_name, commodity,
            unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
        FROM {PRICES} GROUP BY country_code, market_name, commodity
    )
    SELECT country_code, market_name, commodity, period,
        CASE WHEN datediff('month', time, period) <= 3 THEN price_local END AS price_local,
        CASE WHEN time = period THEN 'observed' WHEN datediff('month', time, period) <= 3 THEN 'carried'
            ELSE 'missing' END AS origin
    FROM calendar ASOF LEFT JOIN (SELECT * FROM {PRICES} WHERE price_local IS NOT NULL)
        USING (country_code, market_name, commodity, period)
"""

MARKET_RISK_SCORES = f"""
    SELECT period, country_code, market_name, price_trend_score, inflation_score, risk_score, risk_level,
        rank() OVER (PARTITION BY period, country_code ORDER BY risk_score DESC)::INT AS country_rank
    FROM ({risk_scores(series="country_code, market_name")})
"""

STRESSED_MARKET_CLUSTERS = f"""
    WITH RECURSIVE stressed AS MATERIALIZED (
        SELECT market_id, radians(latitude) AS lat, radians(longitude) AS lon
        FROM ({price_baselines_sql(series="country_code, market_name")}) JOIN markets USING (country_code, market_name)
        WHERE period = (SELECT max(period) FROM {PRICES}) AND bottom > 0 AND 100 * top > 105 * bottom
            AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ), links AS MATERIALIZED (
        SELECT a.market_id AS one, b.market_id AS other FROM stressed AS a JOIN stressed AS b
        ON sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
            <= sin(25 / 6371 / 2) ** 2
    ), reached AS (
        SELECT one, other FROM links
        UNION SELECT reached.one, links.other FROM reached JOIN links ON links.one = reached.other
    )
    SELECT one AS market_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY one
"""

RISK_VARIANT_GAP = f"""
    SELECT period, country_code, trend AS warehouse_trend, direct_trend,
        0.6 * (direct_trend - trend) AS score_gap
    FROM ({price_baselines_sql()}) FULL JOIN (
        SELECT period, country_code, avg(trend) AS direct_trend
        FROM ({price_baselines_sql(series="country_code, commodity", price="price_local")})
        WHERE bottom <> 0 GROUP BY ALL
    ) USING (period, country_code)
"""

_PUBLISHED = (
    f"(FROM {table} WHERE ingested_at < TIMESTAMP '2024-07-02')"
    for table in (PRICES, INDICATORS)
)

RISK_RESTATEMENTS = f"""
    SELECT period, country_code, old.risk_score AS score_then, new.risk_score AS score_now,
        (score_now - score_then)::DECIMAL(6, 2) AS change, old.risk_level <> new.risk_level AS level_changed
    FROM ({risk_scores(*_PUBLISHED)}) AS old JOIN ({RISK_SCORES_WITH_LEVEL}) AS new USING (period, country_code)
"""

ALERT_EPISODES = f"""
    WITH alerts AS (
        SELECT *, datediff('month', lag(period) OVER (PARTITION BY country_code ORDER BY period), period)
            IS DISTINCT FROM 1 AS starts
        FROM ({RISK_SCORES_WITH_LEVEL}) WHERE risk_score >= 50
    )
    SELECT country_code, min(period) AS first_period, max(period) AS last_period, count(*)::INT AS months,
        max(risk_score) AS peak_score, first(period ORDER BY risk_score DESC, period) AS peak_period,
        count(*) FILTER (risk_score >= 75)::INT AS critical_months
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY country_code ORDER BY period) AS run FROM alerts)
    GROUP BY country_code, run
"""


def corrected_indicators(day: str) -> str:
    """The stored indicators under the edits made up to the start of a day."""
    return f"""
        SELECT time, country_code, indicator_code, value, edit_id FROM (
            SELECT *, false AS deleted FROM {INDICATORS}
            UNION ALL BY NAME SELECT * FROM {EDITS} WHERE edited_at <= TIMESTAMP '{day}'
        )
        QUALIFY NOT deleted AND row_number() OVER (
            PARTITION BY time, country_code, indicator_code ORDER BY edited_at DESC NULLS LAST, edit_id DESC
        ) = 1
    """


INDICATORS_AS_OF = corrected_indicators("2025-01-15")
