"""DuckDB reference SQL that the tests compare against this package's queries.

Rounded values are computed as fractions of 128-bit integers, so rounding ties are resolved exactly.
"""

from leanseason.sources.sql import (
    PICK_CSV_RESOURCE,
    USABLE_MACRO_RECORDS,
    USABLE_PRICE_LINES,
)


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def scaled_integer(expr: str, places: int = 4) -> str:
    """Return SQL that converts a decimal to an integer scaled by ``10**places``."""
    return f"(({expr})::DECIMAL(38, {places}) * {10**places})::HUGEINT"


def round_fraction(
    numerator: str, denominator: str, places: int, half_even: bool = False
) -> str:
    """Return SQL that rounds a ratio of integers to ``places`` decimals, or gives null for a zero denominator."""
    dividend = f"(abs({numerator})::HUGEINT * {10**places})"
    divisor = f"nullif(abs({denominator}), 0)"
    rounded = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        rounded += f" - ((2 * {dividend}) % (4 * {divisor}) = {divisor})::INT"
    return f"(sign({numerator}) * sign({denominator}) * ({rounded}))::DECIMAL(30, 0) * {10**-places:.{places}f}"


STORED_PRICES = f"SELECT * REPLACE ({utc('time')} AS time, {utc('ingested_at')} AS ingested_at) FROM raw_prices"
STORED_INDICATORS = STORED_PRICES.replace("raw_prices", "raw_indicators")

# Subqueries that add a ``period`` column to the raw tables, for use in a FROM clause.
PRICES = f"(SELECT *, time::DATE AS period FROM ({STORED_PRICES}))"
INDICATORS = f"(SELECT *, time::DATE AS period FROM ({STORED_INDICATORS}))"

PRICES_MONTHLY = f"""
    SELECT period, country_code, commodity, unit, currency,
        sum(price_local)::DOUBLE / count(price_local) AS avg_price_local,
        sum(price_usd)::DOUBLE / count(price_usd) AS avg_price_usd,
        count(DISTINCT market_name) AS market_count, count(*) - count(price_local) AS null_price_count,
        max(ingested_at) AS last_ingested_at
    FROM {PRICES} GROUP BY ALL
"""

MACRO_INDICATORS_ANNUAL = f"""
    SELECT period, country_code, indicator_code, indicator_name, value AS indicator_value, prev_year_value,
        ({round_fraction(f"100 * {scaled_integer('value - prev_year_value')}", scaled_integer("prev_year_value"), 2)})::DECIMAL(20, 2)
            AS yoy_change_pct,
        ingested_at
    FROM (
        SELECT *, lag(value) OVER (PARTITION BY country_code, indicator_code ORDER BY time) AS prev_year_value
        FROM {INDICATORS}
    )
"""

MACRO_YEAR_DIFFERENCE = f"""
    SELECT period, country_code, indicator_code, indicator_value,
        (indicator_value - prev_year_value)::DECIMAL(16, 4) AS difference
    FROM ({MACRO_INDICATORS_ANNUAL})
"""


def price_baselines_sql(
    prices: str = PRICES, series: str = "country_code", price: str = "price_usd"
) -> str:
    """Return SQL for each month's ``mean`` price and ``baseline``, with their exact ratio as ``top / bottom``."""
    lag_columns = ", ".join(
        f"lag(s, {i}, 0) OVER w AS s{i}, lag(n, {i}, 1) OVER w AS n{i}"
        for i in (1, 2, 3)
    )
    return f"""
        SELECT period, {series}, s / 1e4 / n AS mean, k * s * n1 * n2 * n3 AS top,
            n * (s1 * n2 * n3 + s2 * n1 * n3 + s3 * n1 * n2) AS bottom,
            bottom / 1e4 / (k * n * n1 * n2 * n3) AS baseline,
            greatest(abs(bottom), 1) AS whole,
            least(greatest(5 * (top - bottom) * sign(bottom), 0), whole) AS part,
            100 * (part::DOUBLE / whole) AS trend
        FROM (
            SELECT *, {lag_columns}, least(row_number() OVER w - 1, 3) AS k
            FROM (
                SELECT period, {series}, {scaled_integer(f"sum({price})")} AS s, count(*)::HUGEINT AS n
                FROM {prices} WHERE {price} IS NOT NULL GROUP BY ALL
            )
            WINDOW w AS (PARTITION BY {series} ORDER BY period)
        )
        WHERE k > 0
    """


def risk_scores(
    prices: str = PRICES, indicators: str = INDICATORS, series: str = "country_code"
) -> str:
    """Return SQL for the risk mart over the given prices and indicators, including ``risk_level``."""
    score = round_fraction(
        f"6000000 * part + 4 * {scaled_integer('inflation')} * whole",
        "100000 * whole",
        2,
    )
    return f"""
        SELECT period, {series}, mean AS avg_price_usd, baseline AS baseline_3m, trend AS price_trend_score,
            inflation_rate, inflation::DOUBLE AS inflation_score, ({score})::DECIMAL(6, 2) AS risk_score,
            CASE WHEN risk_score < 25 THEN 'low' WHEN risk_score < 50 THEN 'medium'
                WHEN risk_score < 75 THEN 'high' ELSE 'critical' END AS risk_level
        FROM (
            SELECT b.*, i.value AS inflation_rate,
                least(greatest(5 * coalesce(i.value, 0), 0), 100) AS inflation
            FROM ({price_baselines_sql(prices, series)}) AS b
            LEFT JOIN {indicators} AS i ON i.indicator_code = 'FP.CPI.TOTL.ZG'
                AND i.country_code = b.country_code AND year(i.period) = year(b.period)
        )
    """


RISK_SCORES_WITH_LEVEL = risk_scores()
RISK_SCORE_MONTHLY = f"SELECT * EXCLUDE (risk_level) FROM ({RISK_SCORES_WITH_LEVEL})"

LATEST_MACRO_RECORDS = f"""
    SELECT *, time::DATE AS period FROM ({USABLE_MACRO_RECORDS}) WHERE year(time) BETWEEN 2000 AND 2024
    QUALIFY row_number() OVER (
        PARTITION BY time, country_code, indicator_code ORDER BY page_id DESC, position DESC
    ) = 1
"""

RISK_INFLATION_ONLY = f"""
    SELECT period, country_code, 0::DECIMAL(6, 2) AS price_trend_score,
        ({round_fraction("score", "1000000000000", 2, half_even=True)})::DECIMAL(6, 2) AS inflation_score,
        ({round_fraction("4 * score", "10000000000000", 2, half_even=True)})::DECIMAL(6, 2) AS risk_score
    FROM (
        SELECT *, {scaled_integer("least(greatest(5 * written_value, 0), 100)", 12)} AS score
        FROM ({LATEST_MACRO_RECORDS})
    )
    WHERE indicator_code = 'FP.CPI.TOTL.ZG' AND value IS NOT NULL
"""

PRICES_MONTHLY_DIRECT = f"""
    SELECT period, country_code, commodity,
        first(unit ORDER BY file_id, line_no) AS unit, first(currency ORDER BY file_id, line_no) AS currency,
        ({round_fraction(scaled_integer("sum(price_local)"), "10000 * count(*)", 4, half_even=True)})::DECIMAL(12, 4)
            AS avg_price_local,
        NULL::DECIMAL(12, 4) AS avg_price_usd, count(*)::INT AS market_count, 0 AS null_price_count
    FROM ({USABLE_PRICE_LINES}) WHERE url IN (SELECT url FROM ({PICK_CSV_RESOURCE}))
    GROUP BY period, country_code, commodity
"""

COMMODITY_TREND_DIRECT = f"""
    SELECT period, country_code, commodity, avg_price_local, total / 1e4 / months AS baseline_3m,
        CASE WHEN total <> 0 THEN least(greatest(
            {round_fraction(f"500 * (months * {scaled_integer('avg_price_local')} - total)", "total", 2, half_even=True)},
        0), 100)::DECIMAL(6, 2) END AS price_trend_score
    FROM (
        SELECT *, {scaled_integer("sum(avg_price_local) OVER w")} AS total, count(*) OVER w AS months
        FROM ({PRICES_MONTHLY_DIRECT})
        WINDOW w AS (
            PARTITION BY country_code, commodity ORDER BY period ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
        )
    )
"""

RISK_SCORE_DIRECT = f"""
    SELECT period, country_code,
        ({round_fraction("total", "10000 * n", 2, half_even=True)})::DECIMAL(6, 2) AS price_trend_score,
        ({round_fraction("inflation", "10000", 2, half_even=True)})::DECIMAL(6, 2) AS inflation_score,
        ({round_fraction("6 * total + 4 * inflation * n", "100000 * n", 2, half_even=True)})::DECIMAL(6, 2)
            AS risk_score
    FROM (
        SELECT t.*, {scaled_integer("least(greatest(5 * coalesce(i.value, 0), 0), 100)")} AS inflation
        FROM (
            SELECT period, country_code, {scaled_integer("sum(price_trend_score)")} AS total, count(*) AS n
            FROM ({COMMODITY_TREND_DIRECT}) WHERE price_trend_score IS NOT NULL GROUP BY ALL
        ) AS t
        LEFT JOIN ({LATEST_MACRO_RECORDS}) AS i ON i.indicator_code = 'FP.CPI.TOTL.ZG'
            AND i.country_code = t.country_code AND year(i.period) = year(t.period)
    )
"""
