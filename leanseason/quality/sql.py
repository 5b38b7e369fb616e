"""DuckDB reference SQL for this package's queries with default arguments. Tests compare the two results."""

from leanseason.marts.sql import (
    INDICATORS,
    PRICES,
    PRICES_MONTHLY,
    RISK_SCORE_MONTHLY,
    round_fraction,
    utc,
)
from leanseason.sources.sql import (
    MACRO_REJECTION_REASONS,
    PARSE_MACRO_PAGES,
    PARSE_PRICE_PAGES,
    PRICE_REJECTION_REASONS,
)

_BOTH_SOURCES = f"""(
    SELECT 'prices' AS source, 'price_local' AS monitored_column, period, country_code,
        price_local IS NULL AS is_null
    FROM {PRICES}
    UNION ALL
    SELECT 'indicators', 'value', period, country_code, value IS NULL FROM {INDICATORS}
)"""

SOURCE_FRESHNESS = f"""
    WITH loads AS (
        SELECT 'raw_prices' AS source_table, count(*) AS total_rows, max(ingested_at) AS last_ingested_at
        FROM {PRICES}
        UNION ALL SELECT 'raw_indicators', count(*), max(ingested_at) FROM {INDICATORS}
    )
    SELECT source_table, total_rows, last_ingested_at,
        ({round_fraction("age", "3600000000", 1)})::DECIMAL(12, 1) AS age_hours,
        CASE WHEN age IS NULL OR age > 40 * 86400000000 THEN 'error'
            WHEN age > 35 * 86400000000 THEN 'warn' ELSE 'pass' END AS status,
        CASE WHEN age_hours < 36 THEN 'green' WHEN age_hours < 72 THEN 'orange' ELSE 'red' END AS age_band,
        TIMESTAMP '2025-01-01 06:00:00' AS next_run, 24 AS days_until
    FROM (SELECT *, epoch_us(TIMESTAMP '2024-12-08') - epoch_us(last_ingested_at) AS age FROM loads)
"""

NULL_RATES = f"""
    SELECT source, monitored_column, period, count(*) AS total_rows, count(*) FILTER (is_null) AS null_count,
        ({round_fraction("100 * null_count", "total_rows", 2)})::DECIMAL(5, 2) AS null_rate_pct
    FROM {_BOTH_SOURCES} GROUP BY source, monitored_column, period
"""

NULL_RATES_LATEST = f"""
    SELECT row_number() OVER (ORDER BY period DESC, source)::INT AS position, *,
        CASE WHEN null_rate_pct < 5 THEN 'green' WHEN null_rate_pct < 15 THEN 'yellow'
            WHEN null_rate_pct < 30 THEN 'orange' ELSE 'red' END AS band
    FROM ({NULL_RATES}) ORDER BY position LIMIT 24
"""

ROW_COUNTS = f"""
    SELECT source, period, country_code, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY source, period)::BIGINT AS source_total
    FROM {_BOTH_SOURCES} GROUP BY source, period, country_code
"""

RECENT_SCORE_COVERAGE = f"""
    SELECT country_code, count(period) AS months_with_score, count(country_name) > 0 AS listed
    FROM (SELECT * FROM ({RISK_SCORE_MONTHLY}) WHERE period >= DATE '2024-06-08')
    FULL JOIN countries USING (country_code)
    GROUP BY country_code HAVING count(period) < 3
"""

MISSING_PERIODS = f"""
    WITH calendars AS (
        SELECT source, unnest(generate_series(
            min(period), max(period), to_months(CASE source WHEN 'prices' THEN 1 ELSE 12 END)
        ))::DATE AS period
        FROM {_BOTH_SOURCES} GROUP BY source
    )
    SELECT source, period, unnest((SELECT list(country_code) FROM countries)) AS country_code FROM calendars
    EXCEPT SELECT source, period, country_code FROM {_BOTH_SOURCES}
"""

COLLECTION_GAPS = f"""
    WITH counted AS (
        SELECT *, count(*) FILTER (price_local IS NULL) OVER (
            PARTITION BY country_code, market_name, commodity ORDER BY period
        ) AS nulls_so_far
        FROM {PRICES}
    )
    SELECT country_code, market_name, commodity, (period + INTERVAL 1 MONTH)::DATE AS gap_start,
        (lead(period) OVER w - INTERVAL 1 MONTH)::DATE AS gap_end,
        (datediff('month', period, lead(period) OVER w) - 1)::INT AS months,
        lead(nulls_so_far) OVER w - nulls_so_far AS null_rows
    FROM counted WHERE price_local IS NOT NULL
    WINDOW w AS (PARTITION BY country_code, market_name, commodity ORDER BY period)
    QUALIFY months > 0
"""

INGESTION_LAG = f"""
    SELECT country_code, period, count(*) AS total_rows, count(*) FILTER (lag > 1) AS late_rows,
        max(lag) AS max_lag, list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS settled_lag
    FROM (SELECT *, datediff('month', time, ingested_at)::INT AS lag FROM {PRICES})
    GROUP BY country_code, period
"""

PRICE_OUTLIERS = f"""
    WITH peers AS (
        SELECT time, country_code, commodity, unit, currency, count(*) AS n,
            median(price_local::DECIMAL(18, 5)) AS middle
        FROM {PRICES} WHERE price_local > 0 GROUP BY ALL
    )
    SELECT time, country_code, market_name, commodity, price_local, middle::DOUBLE AS peer_median,
        CASE WHEN price_local <= 0 THEN 'not_positive'
            WHEN n >= 3 AND price_local > 5 * middle THEN 'too_high'
            WHEN n >= 3 AND 5 * price_local < middle THEN 'too_low' END AS reason
    FROM {PRICES} LEFT JOIN peers USING (time, country_code, commodity, unit, currency)
    WHERE reason IS NOT NULL
"""

LANDING_OUTCOMES = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, {utc("fetched_at")}::DATE AS fetch_date, outcome, count(*) AS records
    FROM (
        SELECT page_id, 'accepted' AS outcome FROM ({accepted}) UNION ALL SELECT page_id, reason FROM ({rejected})
    ) JOIN {pages_table} USING (page_id) GROUP BY ALL
    """
    for source, pages_table, accepted, rejected in (
        ("prices", "price_pages", PARSE_PRICE_PAGES, PRICE_REJECTION_REASONS),
        ("indicators", "macro_pages", PARSE_MACRO_PAGES, MACRO_REJECTION_REASONS),
    )
)

PRICE_KEY_CONFLICTS = f"""
    SELECT time, country_code, market_name, commodity, count(*) AS record_count,
        first(price_local ORDER BY page_id, position) AS kept_price,
        min(price_local) AS min_price, max(price_local) AS max_price
    FROM ({PARSE_PRICE_PAGES}) GROUP BY ALL HAVING count(DISTINCT [price_local]) > 1
"""

IGNORED_MACRO_REVISIONS = f"""
    SELECT time, country_code, indicator_code, value AS stored_value, landed_value,
        CASE WHEN value IS NULL THEN 'filled' WHEN landed_value IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS kind
    FROM {INDICATORS} JOIN (
        SELECT time, country_code, indicator_code, last(value ORDER BY page_id, position) AS landed_value
        FROM ({PARSE_MACRO_PAGES}) GROUP BY ALL
    ) USING (time, country_code, indicator_code)
    WHERE value IS DISTINCT FROM landed_value
"""

SYNC_KEY_COLLISIONS = f"""
    SELECT period, country_code, commodity, count(*) AS variant_count,
        list(struct_pack(unit, currency, market_count) ORDER BY market_count DESC, unit, currency) AS variants
    FROM ({PRICES_MONTHLY}) GROUP BY ALL HAVING count(*) > 1
"""
