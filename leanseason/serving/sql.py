"""DuckDB SQL for what this package's queries return with their defaults; the tests compare the two."""

from leanseason.marts.sql import (
    RISK_SCORES_WITH_LEVEL,
    MACRO_INDICATORS_ANNUAL,
    PRICES,
    PRICES_MONTHLY,
    round_fraction,
    scaled_integer,
)
from leanseason.serving.situation import ADVICE

_SCORES = f"""(
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY period DESC)::INT AS recency,
        (risk_score - lag(risk_score) OVER (PARTITION BY country_code ORDER BY period))::DECIMAL(6, 2) AS delta
    FROM ({RISK_SCORES_WITH_LEVEL})
)"""
_LATEST_SCORES = f"(SELECT * FROM {_SCORES} WHERE recency = 1)"


def _round_half_even(value: str, places: int) -> str:
    return round_fraction(
        scaled_integer(value, places), f"{10**places}::HUGEINT", 2, half_even=True
    )


def _recent_prices_sql(since: str = "0001-01-01") -> str:
    return f"""(
        SELECT *, datediff('month', period, max(period) OVER (PARTITION BY country_code)) AS age
        FROM ({PRICES_MONTHLY}) WHERE period >= DATE '{since}'
    )"""


READ_FOOD_PRICES = f"""
    SELECT * EXCLUDE (last_ingested_at) FROM ({PRICES_MONTHLY})
    WHERE country_code = 'XAB' AND period BETWEEN DATE '2022-03-15' AND DATE '2024-06-01'
    ORDER BY period DESC, commodity
"""

READ_MACRO_INDICATORS = f"""
    SELECT * EXCLUDE (prev_year_value, ingested_at) FROM ({MACRO_INDICATORS_ANNUAL})
    WHERE country_code = 'XAB' AND year(period) >= 2010 ORDER BY period DESC, indicator_code
"""

READ_RISK_SCORES = f"""
    SELECT period, country_code, price_trend_score, inflation_score, risk_score, risk_level
    FROM ({RISK_SCORES_WITH_LEVEL}) WHERE country_code = 'XAB' AND period >= DATE '2022-12-08' ORDER BY period DESC
"""

LIST_COUNTRIES = """
    SELECT country_code, country_name, currency FROM countries
    WHERE country_code IN (SELECT country_code FROM raw_prices UNION SELECT country_code FROM raw_indicators)
    ORDER BY country_code
"""

COMPARE_RISK = f"""
    SELECT country_code, coalesce(
        list(
            struct_pack(period, price_trend_score, inflation_score, risk_score, risk_level)
            ORDER BY period DESC
        ) FILTER (period BETWEEN DATE '2023-01-01' AND DATE '2024-12-08'), []
    ) AS scores
    FROM countries LEFT JOIN ({RISK_SCORES_WITH_LEVEL}) USING (country_code) GROUP BY country_code
"""

SITUATION_CARDS = f"""
    SELECT country_code, period, price_trend_score, inflation_score, risk_score, risk_level, delta,
        CASE sign(delta) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END AS direction,
        CASE WHEN round(price_trend_score - inflation_score, 10) > 5 THEN 'prices'
            WHEN round(inflation_score - price_trend_score, 10) > 5 THEN 'inflation'
            WHEN risk_score < 10 THEN 'none' WHEN risk_score >= 10 THEN 'balanced' END AS driver,
        CASE risk_level {" ".join(f"WHEN '{level}' THEN '{text}'" for level, text in ADVICE.items())}
            END AS advice
    FROM countries LEFT JOIN {_LATEST_SCORES} USING (country_code)
"""

RISK_ALERTS = f"""
    SELECT country_code, period, risk_score, risk_level, coalesce(delta, 0)::DECIMAL(6, 2) AS delta,
        CASE WHEN max(risk_score) OVER () >= 75 THEN 'critical' ELSE 'high' END AS overall_severity
    FROM countries JOIN {_LATEST_SCORES} USING (country_code) WHERE risk_score >= 50
"""

RISK_HISTORY = f"""
    SELECT country_code, period, recency, price_trend_score, inflation_score, risk_score, delta
    FROM {_SCORES} WHERE recency <= 36
"""

RISK_PIVOT_LATEST = f"""
    SELECT max(period) AS period,
        max(risk_score) FILTER (country_code = 'XAB') AS xab_score,
        max(risk_score) FILTER (country_code = 'XBE') AS xbe_score,
        max(risk_score) FILTER (country_code = 'XJM') AS xjm_score
    FROM (SELECT * FROM ({RISK_SCORES_WITH_LEVEL}) QUALIFY period = max(period) OVER ())
"""

RISK_DECOMPOSITION = f"""
    SELECT period, country_code, 0.6 * price_trend_score AS price_points,
        0.4 * inflation_score AS inflation_points, risk_score
    FROM ({RISK_SCORES_WITH_LEVEL}) WHERE period BETWEEN DATE '2022-12-08' AND DATE '2024-12-08'
"""

MAP_FEATURES = f"""
    SELECT 'country' AS kind, country_code, country_name AS name, latitude, longitude, period, risk_score,
        risk_level,
        CASE WHEN risk_score IS NULL THEN 30 ELSE least(greatest(risk_score::DOUBLE / 1.5, 28), 55) END
            AS radius
    FROM countries LEFT JOIN {_LATEST_SCORES} USING (country_code)
    UNION ALL
    SELECT 'market', country_code, market_name, latitude, longitude, NULL, NULL, NULL, 5
    FROM markets SEMI JOIN countries USING (country_code)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

PRICE_STATUS = f"""
    WITH mart AS {_recent_prices_sql()}, earlier AS (
        SELECT country_code, commodity, avg(avg_price_local) AS baseline
        FROM mart WHERE age BETWEEN 1 AND 4 GROUP BY ALL
    )
    SELECT period, country_code, commodity, unit, currency, avg_price_local AS current_price, baseline,
        CASE WHEN round(baseline, 12) > 0 THEN (avg_price_local / baseline - 1) * 100 END AS change_pct,
        CASE WHEN change_pct IS NULL THEN 'insufficient' WHEN round(change_pct, 10) > 10 THEN 'strong_rise'
            WHEN round(change_pct, 10) > 5 THEN 'moderate_rise' WHEN round(change_pct, 10) < -5 THEN 'fall'
            ELSE 'stable' END AS status
    FROM mart LEFT JOIN earlier USING (country_code, commodity)
    WHERE age = 0 AND avg_price_local IS NOT NULL AND country_code IN (SELECT country_code FROM earlier)
"""

TOP_PRICE_MOVER = f"""
    WITH mart AS {_recent_prices_sql("2024-06-11")}, changes AS (
        SELECT country_code, commodity, avg(avg_price_local) FILTER (age BETWEEN 1 AND 4) AS base,
            (avg(avg_price_local) FILTER (age = 0) / nullif(base, 0) - 1) * 100 AS change_pct
        FROM mart GROUP BY country_code, commodity
    ), top AS (
        SELECT * FROM changes WHERE round(base, 12) > 0 AND change_pct IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY country_code ORDER BY round(abs(change_pct), 10) DESC, commodity
        ) = 1
    )
    SELECT country_code, commodity, change_pct,
        CASE WHEN round(change_pct, 10) > 10 THEN 'rise' WHEN round(change_pct, 10) > 5 THEN 'slight_rise'
            WHEN round(change_pct, 10) < -5 THEN 'fall' WHEN change_pct IS NOT NULL THEN 'stable'
            WHEN country_code NOT IN (SELECT country_code FROM mart) THEN 'no_data'
            WHEN country_code NOT IN (SELECT country_code FROM mart WHERE age BETWEEN 1 AND 4)
                THEN 'no_baseline'
            ELSE 'not_computable' END AS headline
    FROM countries LEFT JOIN top USING (country_code)
"""

PRICE_SERIES = f"""
    SELECT period, country_code, commodity, unit, currency, avg_price_local FROM ({PRICES_MONTHLY})
    WHERE country_code = 'XAB' AND commodity IN ('Barley', 'Lentils', 'Yam', 'Sugar, brown')
        AND period BETWEEN DATE '2022-12-09' AND DATE '2024-12-08'
    QUALIFY count(avg_price_local) OVER (PARTITION BY commodity) > 0
"""

AVERAGE_PRICE_SERIES = f"""
    SELECT period, country_code, avg(avg_price_usd) AS mean_price_usd, count(avg_price_usd) AS priced_groups
    FROM ({PRICES_MONTHLY}) WHERE period BETWEEN DATE '2022-12-08' AND DATE '2024-12-08' GROUP BY ALL
"""

MARKET_ACTIVITY = f"""
    SELECT country_code, max(period) AS latest_period,
        count(DISTINCT (commodity, unit, currency, market_name)) FILTER (is_latest) AS active_markets,
        count(DISTINCT market_name) FILTER (is_latest) AS distinct_markets,
        count(DISTINCT commodity) AS commodity_count, max(ingested_at) AS last_ingested_at
    FROM (SELECT *, period = max(period) OVER (PARTITION BY country_code) AS is_latest FROM {PRICES})
    GROUP BY country_code
"""

LATEST_INDICATORS = f"""
    WITH mart AS ({MACRO_INDICATORS_ANNUAL})
    SELECT * FROM (
        SELECT DISTINCT ON (country_code, indicator_code) country_code, indicator_code,
            year(period)::INT AS value_year, indicator_value AS latest_value
        FROM mart WHERE indicator_value IS NOT NULL ORDER BY period DESC
    ) LEFT JOIN (
        SELECT DISTINCT ON (country_code, indicator_code) country_code, indicator_code,
            year(period)::INT AS yoy_year, yoy_change_pct AS latest_yoy_pct
        FROM mart WHERE yoy_change_pct IS NOT NULL ORDER BY period DESC
    ) USING (country_code, indicator_code)
"""

INFLATION_HISTORY = f"""
    SELECT country_code, year(period)::INT AS year, indicator_value, prev_year_value, yoy_change_pct
    FROM ({MACRO_INDICATORS_ANNUAL}) WHERE indicator_code = 'FP.CPI.TOTL.ZG'
"""

EXPORT_RISK_COMPARISON = f"""
    SELECT country_code, country_name, period,
        ({_round_half_even("price_trend_score", 10)})::DECIMAL(6, 2) AS price_trend_score,
        ({_round_half_even("inflation_score", 10)})::DECIMAL(6, 2) AS inflation_score, risk_score, risk_level
    FROM countries JOIN ({RISK_SCORES_WITH_LEVEL}) USING (country_code)
    WHERE period BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
    QUALIFY period = max(period) OVER (PARTITION BY country_code)
"""

EXPORT_INFLATION_COMPARISON = f"""
    WITH years AS (
        SELECT *, ({_round_half_even("indicator_value", 4)})::DECIMAL(15, 2) AS inflation
        FROM ({INFLATION_HISTORY}) WHERE year BETWEEN 2010 AND 2024
    )
    SELECT year, a.inflation AS xab_inflation, a.yoy_change_pct AS xab_yoy_pct,
        b.inflation AS xbe_inflation, b.yoy_change_pct AS xbe_yoy_pct
    FROM (SELECT * FROM years WHERE country_code = 'XAB') AS a
    FULL JOIN (SELECT * FROM years WHERE country_code = 'XBE') AS b USING (year)
    ORDER BY year DESC
"""

EXPORT_LATEST_PRICES = f"SELECT * EXCLUDE (last_ingested_at, age) FROM {_recent_prices_sql()} WHERE age = 0"
