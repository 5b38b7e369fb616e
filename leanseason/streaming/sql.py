"""DuckDB SQL for the state that this package's jobs end in; the tests compare the two."""

from leanseason.analysis.sql import EDITS
from leanseason.marts.sql import (
    INDICATORS,
    PRICES_MONTHLY,
    RISK_SCORE_MONTHLY,
    STORED_INDICATORS,
    STORED_PRICES,
)
from leanseason.plans.sql import (
    ADDED_STAGED_PRICES,
    INDICATOR_KEY,
    PRICE_KEY,
    inserted,
    versions_sql,
)
from leanseason.sources.sql import (
    MACRO_REJECTION_REASONS,
    PARSE_MACRO_PAGES,
    PARSE_PRICE_PAGES,
    PRICE_REJECTION_REASONS,
)
from leanseason.telemetry.sql import WINDOW_RATES

STREAM_PRICE_INGEST = inserted(PARSE_PRICE_PAGES, STORED_PRICES, PRICE_KEY)

STREAM_MACRO_UPSERT = f"""
    SELECT {INDICATOR_KEY}, indicator_name, value, page_id FROM ({PARSE_MACRO_PAGES})
    QUALIFY row_number() OVER (PARTITION BY {INDICATOR_KEY} ORDER BY page_id DESC, position DESC) = 1
"""

STREAM_PRICES_MONTHLY = PRICES_MONTHLY

STREAM_CRITICAL_ALERTS = f"""
    SELECT period, country_code, risk_score FROM ({RISK_SCORE_MONTHLY}) WHERE risk_score >= 75
"""

STREAM_INDICATOR_HISTORY = versions_sql(f"""
    WITH edits AS (
        SELECT {INDICATOR_KEY}, value, edited_at AS valid_from FROM {EDITS} WHERE NOT deleted
        QUALIFY edit_id = max(edit_id) OVER (PARTITION BY {INDICATOR_KEY}, edited_at)
    )
    SELECT * FROM edits
    UNION ALL SELECT {INDICATOR_KEY}, value, NULL FROM {INDICATORS} SEMI JOIN edits USING ({INDICATOR_KEY})
""")

STREAM_REQUEST_RATES = WINDOW_RATES

STREAM_CLOSED_REQUEST_WINDOWS = """
    WITH log AS (
        SELECT DISTINCT request_id, coalesce(handler, 'none') AS handler, status_code BETWEEN 500 AND 599 AS failed,
            epoch_us(ts) AS began, epoch_us(logged_at) // 21600000000 AS batch
        FROM api_requests
    ), cutoffs AS (
        SELECT batch, max(max(began)) OVER earlier // 1000 * 1000 - 600000000 AS cutoff FROM log GROUP BY batch
        WINDOW earlier AS (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ), windowed AS (
        SELECT *, coalesce(began <= cutoff, false) AS late,
            make_timestamp((began // 15000000 + unnest(range(1, 21))) * 15000000) AS window_end
        FROM log JOIN cutoffs USING (batch)
    )
    SELECT handler, window_end, count(*) FILTER (NOT late) AS requests, count(*) FILTER (failed AND NOT late) AS errors,
        count(*) FILTER (late) AS late_requests, count(*) FILTER (failed AND late) AS late_errors
    FROM windowed GROUP BY handler, window_end
"""


def _file_registry_sql(
    pages: str, records: str, rejections: str, stored: str, key: str
) -> str:
    def per_page(rows: str, name: str) -> str:
        return f"LEFT JOIN (SELECT page_id, count(*) AS {name} FROM ({rows}) GROUP BY page_id) USING (page_id)"

    firsts = f"SELECT min(page_id) AS page_id FROM ({records}) ANTI JOIN ({stored}) USING ({key}) GROUP BY {key}"
    return f"""
        SELECT '{pages}' AS source, page_id, coalesce(strlen(payload), 0) AS size_bytes, coalesce(usable, 0) AS kept,
            coalesce(unusable, 0) AS rejected, coalesce(added, 0) AS inserted
        FROM {pages} {per_page(records, "usable")} {per_page(rejections, "unusable")} {per_page(firsts, "added")}
    """


STREAM_SAVED_PAGES = f"""
    {_file_registry_sql("price_pages", PARSE_PRICE_PAGES, PRICE_REJECTION_REASONS, STORED_PRICES, PRICE_KEY)}
    UNION ALL
    {_file_registry_sql("macro_pages", PARSE_MACRO_PAGES, MACRO_REJECTION_REASONS, STORED_INDICATORS, INDICATOR_KEY)}
"""

# Every row that the raw prices may hold after the concurrent writers. Of a key that both offer, either row may.
POSSIBLE_SHARED_PRICES = f"""
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY {PRICE_KEY}) > 1, 'both', origin) AS origin) FROM (
        SELECT * EXCLUDE (ingested_at), 'stored' AS origin FROM ({STORED_PRICES})
        UNION ALL SELECT *, 'stream' FROM ({STREAM_PRICE_INGEST})
        UNION ALL SELECT * EXCLUDE (ingested_at), 'staged' FROM ({ADDED_STAGED_PRICES})
    )
"""
