"""DuckDB SQL for what this package's queries return; the tests compare the two."""

from leanseason.marts.sql import PRICES_MONTHLY

_REQUESTS = "(SELECT DISTINCT * REPLACE (coalesce(handler, 'none') AS handler) FROM api_requests)"

# Each request once for every window that holds it.
_WINDOWED = f"""(
    SELECT *, make_timestamp((epoch_us(ts) // 15000000 + unnest(range(1, 21))) * 15000000) AS window_end
    FROM {_REQUESTS}
)"""

WINDOW_RATES = f"""
    SELECT handler, window_end, count(*) AS requests,
        count(*) FILTER (status_code BETWEEN 500 AND 599) AS errors,
        requests / 300 AS requests_per_second, errors / 300 AS errors_per_second
    FROM {_WINDOWED} GROUP BY handler, window_end
"""

REQUEST_RATE = (
    f"SELECT handler, window_end, requests, requests_per_second FROM ({WINDOW_RATES})"
)

ERROR_RATE = f"""
    SELECT handler, window_end, errors, errors_per_second, errors >= 3 AS alert
    FROM ({WINDOW_RATES}) WHERE errors > 0
"""

REQUEST_TOTALS = f"""
    SELECT handler, count(*) AS requests, row_number() OVER (ORDER BY count(*) DESC, handler)::INT AS position
    FROM {_REQUESTS} GROUP BY handler ORDER BY position
"""

LATENCY_P95 = f"""
    WITH buckets AS (
        SELECT handler, window_end, count(*) AS own,
            CASE WHEN duration_ms <= 100 THEN [0, 100] WHEN duration_ms <= 500 THEN [100, 500]
                WHEN duration_ms <= 1000 THEN [500, 1000] ELSE [1000, 1000] END AS bounds
        FROM {_WINDOWED} WHERE duration_ms >= 0 AND NOT isnan(duration_ms) GROUP BY ALL
    ), cumulative AS (
        SELECT *, sum(own) OVER (PARTITION BY handler, window_end)::BIGINT AS requests,
            sum(own) OVER (PARTITION BY handler, window_end ORDER BY bounds) AS through
        FROM buckets
    )
    SELECT handler, window_end, requests,
        bounds[1] + (bounds[2] - bounds[1]) * (19 * requests - 20 * (through - own)) / (20 * own) AS p95_ms,
        CASE WHEN p95_ms < 200 THEN 'green' WHEN p95_ms < 1000 THEN 'yellow' ELSE 'red' END AS band
    FROM cumulative WHERE 20 * through >= 19 * requests AND 20 * (through - own) < 19 * requests
"""


def _is_date(text: str) -> str:
    return f"""({text} IS NULL OR regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {text} >= '0001' AND TRY_CAST({text} AS DATE) IS NOT NULL)"""


def _is_year(text: str) -> str:
    return f"({text} IS NULL OR regexp_full_match({text}, '[+-]?[0-9]+'))"


_VALIDATED = f"""(
    SELECT *, CASE
        WHEN handler <> '/v1/compare'
            AND (country_param IN (SELECT country_code FROM countries)) IS NOT true THEN 'bad_country'
        WHEN handler <> '/v1/inflation'
            THEN CASE WHEN {_is_date("start_param")} AND {_is_date("end_param")} THEN 'ok' ELSE 'bad_bound' END
        WHEN NOT ({_is_year("start_param")} AND {_is_year("end_param")}) THEN 'bad_bound'
        WHEN TRY_CAST(start_param AS DOUBLE) < 2000 OR TRY_CAST(end_param AS DOUBLE) > 2100
            THEN 'out_of_range'
        ELSE 'ok' END AS verdict
    FROM {_REQUESTS} WHERE handler IN ('/v1/food-prices', '/v1/risk-score', '/v1/inflation', '/v1/compare')
)"""

VALIDATE_READ_REQUESTS = (
    f"SELECT handler, verdict, count(*) AS requests FROM {_VALIDATED} GROUP BY ALL"
)

ANSWER_LOGGED_PRICE_READS = f"""
    SELECT request_id, count(period) AS row_count, min(period) AS first_period, max(period) AS last_period
    FROM (
        SELECT request_id, country_param, coalesce(TRY_CAST(start_param AS DATE), '-infinity') AS first_day,
            coalesce(TRY_CAST(end_param AS DATE), 'infinity') AS last_day
        FROM {_VALIDATED} WHERE handler = '/v1/food-prices' AND verdict = 'ok'
    )
    LEFT JOIN ({PRICES_MONTHLY}) ON country_code = country_param AND period BETWEEN first_day AND last_day
    GROUP BY request_id
"""
