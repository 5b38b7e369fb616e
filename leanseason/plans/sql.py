"""DuckDB reference queries for the expected results of this package's jobs, used by the tests for comparison."""

from leanseason.analysis.sql import corrected_indicators
from leanseason.marts.sql import (
    INDICATORS,
    LATEST_MACRO_RECORDS,
    RISK_SCORES_WITH_LEVEL,
    MACRO_INDICATORS_ANNUAL,
    PRICES,
    PRICES_MONTHLY,
    PRICES_MONTHLY_DIRECT,
    RISK_INFLATION_ONLY,
    RISK_SCORE_DIRECT,
    RISK_SCORE_MONTHLY,
    STORED_INDICATORS,
    STORED_PRICES,
    risk_scores,
    round_fraction,
    scaled_integer,
    utc,
)
from leanseason.quality.sql import (
    NULL_RATES,
    RECENT_SCORE_COVERAGE,
    ROW_COUNTS,
    SOURCE_FRESHNESS,
)
from leanseason.sources.sql import (
    ALL_PRICE_LINES,
    PARSE_MACRO_PAGES,
    PARSE_PRICE_CSV,
    PARSE_PRICE_PAGES,
    PICK_CSV_RESOURCE,
    USABLE_PRICE_LINES,
    USABLE_PRICE_RECORDS,
)

PRICE_KEY = "time, country_code, market_name, commodity"
INDICATOR_KEY = "time, country_code, indicator_code"

_SERVING_KEY = "period, country_code, commodity"
_LOADED_AT = "TIMESTAMP '2024-12-04'"
_IN_WINDOW = "time BETWEEN TIMESTAMP '2023-01-01' AND TIMESTAMP '2024-12-01'"
_SUBMITTED_PRICES = f"SELECT * FROM ({PARSE_PRICE_PAGES}) WHERE {_IN_WINDOW}"
_SUBMITTED_INDICATORS = f"SELECT * FROM ({PARSE_MACRO_PAGES}) WHERE {_IN_WINDOW}"


def inserted(records: str, existing: str, key: str) -> str:
    """Build SQL that selects the first record for each key not already in ``existing``."""
    return f"""
        SELECT * EXCLUDE (page_id, position) FROM ({records}) ANTI JOIN ({existing}) USING ({key})
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY page_id, position) = 1
    """


def _load_sql(records: str, existing: str, key: str) -> str:
    return f"{existing} UNION ALL SELECT *, {_LOADED_AT} FROM ({inserted(records, existing, key)})"


def _quality_gate_sql(source: str, records: str, existing: str, key: str) -> str:
    return f"""
        SELECT '{source}' AS source, (SELECT count(*) FROM ({records})) AS submitted,
            (SELECT count(*) FROM ({inserted(records, existing, key)})) AS inserted,
            (SELECT count(*) FROM ({_load_sql(records, existing, key)}) WHERE year(time) >= 2023) AS rows_since
    """


def _with_period(query: str) -> str:
    return f"(SELECT *, time::DATE AS period FROM ({query}))"


INGEST_PRICES_MONTHLY = _load_sql(_SUBMITTED_PRICES, STORED_PRICES, PRICE_KEY)
INGEST_MACRO_MONTHLY = _load_sql(
    _SUBMITTED_INDICATORS, STORED_INDICATORS, INDICATOR_KEY
)

INGEST_MONTHLY_WITH_GATE = f"""
    SELECT source, submitted, inserted, submitted - inserted AS skipped, rows_since, rows_since > 0 AS passed,
        0::BIGINT AS replay_inserted
    FROM (
        {_quality_gate_sql("prices", _SUBMITTED_PRICES, STORED_PRICES, PRICE_KEY)}
        UNION ALL {_quality_gate_sql("indicators", _SUBMITTED_INDICATORS, STORED_INDICATORS, INDICATOR_KEY)}
    )
"""

WAREHOUSE_RUN_MONTHLY = f"""
    SELECT period, country_code, price_trend_score, inflation_score, risk_score
    FROM ({risk_scores(_with_period(INGEST_PRICES_MONTHLY), _with_period(INGEST_MACRO_MONTHLY))})
"""

TRANSFORM_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{relation}' AS relation, count(*) AS row_count FROM ({query})"
    for layer, relation, query in (
        ("core", "core_prices", STORED_PRICES),
        ("core", "core_indicators", STORED_INDICATORS),
        ("marts", "prices_monthly", PRICES_MONTHLY),
        ("marts", "macro_indicators_annual", MACRO_INDICATORS_ANNUAL),
        ("marts", "risk_score_monthly", RISK_SCORE_MONTHLY),
        ("monitoring", "indicator_history", STORED_INDICATORS),
        ("monitoring", "source_freshness", SOURCE_FRESHNESS),
        ("monitoring", "null_rates", NULL_RATES),
        ("monitoring", "row_counts", ROW_COUNTS),
    )
)

MART_TESTS = " UNION ALL ".join(
    f"SELECT '{name}' AS test_name, count(*) AS failures, count(*) = 0 AS passed FROM {failing_rows}"
    for name, failing_rows in {
        "market_count_not_null": f"({PRICES_MONTHLY}) WHERE market_count IS NULL",
        "macro_country_not_null": f"{INDICATORS} WHERE country_code IS NULL",
        "macro_country_accepted": f"(SELECT country_code FROM {INDICATORS} EXCEPT SELECT country_code FROM countries)",
        "risk_score_not_null": f"({RISK_SCORE_MONTHLY}) WHERE risk_score IS NULL",
        "risk_score_in_bounds": f"({RISK_SCORE_MONTHLY}) WHERE risk_score NOT BETWEEN 0 AND 100",
        "risk_recent_coverage": f"({RECENT_SCORE_COVERAGE}) WHERE months_with_score > 0",
    }.items()
)

BACKFILL_PRICES = f"""
    WITH records AS (SELECT *, {utc("fetched_at")}::DATE AS batch_date FROM ({USABLE_PRICE_RECORDS})),
    new_keys AS (
        SELECT min(batch_date) AS batch_date FROM records ANTI JOIN {PRICES} USING ({PRICE_KEY})
        GROUP BY {PRICE_KEY}
    )
    SELECT *, submitted - inserted AS skipped FROM (
        SELECT day AS batch_date, (SELECT count(*) FROM records WHERE batch_date = day) AS submitted,
            (SELECT count(*) FROM new_keys WHERE batch_date = day) AS inserted
        FROM (SELECT DISTINCT {utc("fetched_at")}::DATE AS day FROM price_pages)
    )
"""

UPSERT_PRICE_REVISIONS = f"""
    WITH landed AS (
        SELECT * FROM ({PARSE_PRICE_PAGES})
        QUALIFY row_number() OVER (PARTITION BY {PRICE_KEY} ORDER BY page_id DESC, position DESC) = 1
    ), merged AS (
        SELECT {PRICE_KEY}, coalesce(old.unit, new.unit) AS unit,
            coalesce(old.currency, new.currency) AS currency,
            if(page_id IS NULL, old.price_local, new.price_local) AS price_local,
            if(page_id IS NULL, old.price_usd, new.price_usd) AS price_usd, ingested_at,
            CASE WHEN ingested_at IS NULL THEN 'inserted' WHEN page_id IS NULL THEN 'unchanged'
                WHEN old.price_local IS DISTINCT FROM new.price_local
                    OR old.price_usd IS DISTINCT FROM new.price_usd THEN 'updated'
                ELSE 'unchanged' END AS outcome
        FROM {PRICES} AS old FULL JOIN landed AS new USING ({PRICE_KEY})
    )
    SELECT * REPLACE (if(outcome = 'unchanged', ingested_at, {_LOADED_AT}) AS ingested_at) FROM merged
"""

CORE_PRICES_ROLLING_WINDOW = f"""
    SELECT period, * EXCLUDE (time, period) FROM {PRICES}
    WHERE period BETWEEN DATE '2023-01-01' AND DATE '2024-06-01'
"""

_SNAPSHOTS = " UNION ALL ".join(
    f"SELECT *, TIMESTAMP '{day}' AS valid_from FROM ({corrected_indicators(day)})"
    for day in ("2024-12-01", "2025-01-01", "2025-02-01", "2025-03-01")
)


def versions_sql(records: str) -> str:
    """Build SQL that keeps each key's first record and later value changes, adding ``version`` and ``valid_to``."""
    window_clause = (
        f"WINDOW w AS (PARTITION BY {INDICATOR_KEY} ORDER BY valid_from NULLS FIRST)"
    )
    return f"""
        SELECT {INDICATOR_KEY}, row_number() OVER w::INT AS version, value, valid_from,
            lead(valid_from) OVER w AS valid_to
        FROM (
            SELECT * FROM ({records}) {window_clause}
            QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
        ) {window_clause}
    """


INDICATOR_HISTORY_SNAPSHOT = f"""
    SELECT concat_ws('_', time::DATE, country_code, indicator_code) AS snap_id, time::DATE AS period,
        country_code, indicator_code, value AS indicator_value, valid_from, valid_to
    FROM ({versions_sql(_SNAPSHOTS)})
"""

DIRECT_MACRO_LOAD = f"""
    SELECT period, country_code, indicator_code, requested_name AS indicator_name, value AS indicator_value,
        TRY_CAST({round_fraction("100 * (this - last)", "last", 4, half_even=True)} AS DECIMAL(10, 4))
            AS yoy_change_pct
    FROM (
        SELECT *, {scaled_integer("written_value", 12)} AS this,
            lag(this) OVER (PARTITION BY country_code, indicator_code ORDER BY period) AS last
        FROM ({LATEST_MACRO_RECORDS})
    )
"""

DIRECT_PRICE_LOAD = f"""
    SELECT {_SERVING_KEY}, coalesce(old.unit, new.unit) AS unit,
        coalesce(old.currency, new.currency) AS currency,
        coalesce(new.avg_price_local, old.avg_price_local) AS avg_price_local,
        CASE WHEN new.market_count IS NULL THEN old.avg_price_usd END AS avg_price_usd,
        coalesce(new.market_count, old.market_count) AS market_count,
        coalesce(old.null_price_count, 0) AS null_price_count
    FROM served_prices AS old FULL JOIN ({PRICES_MONTHLY_DIRECT}) AS new USING ({_SERVING_KEY})
"""

DIRECT_RUN_MONTHLY = f"""
    WITH full_scores AS ({RISK_SCORE_DIRECT})
    SELECT * FROM full_scores
    UNION ALL SELECT * FROM ({RISK_INFLATION_ONLY}) ANTI JOIN full_scores USING (period, country_code)
"""


def _rounded_mean(price: str) -> str:
    return f"({round_fraction(scaled_integer(f'sum({price})'), f'10000 * count({price})', 4)})::DECIMAL(12, 4)"


_SYNCED_PRICES = f"""
    SELECT {_SERVING_KEY}, unit, currency, {_rounded_mean("price_local")} AS avg_price_local,
        {_rounded_mean("price_usd")} AS avg_price_usd, count(DISTINCT market_name)::INT AS market_count,
        (count(*) - count(price_local))::INT AS null_price_count
    FROM {PRICES} GROUP BY {_SERVING_KEY}, unit, currency
    QUALIFY row_number() OVER (PARTITION BY {_SERVING_KEY} ORDER BY market_count DESC, unit, currency) = 1
"""

SYNC_MARTS = f"""
    WITH synced AS ({_SYNCED_PRICES})
    SELECT * FROM synced UNION ALL SELECT * FROM served_prices ANTI JOIN synced USING ({_SERVING_KEY})
"""

_DIFFERENCES = ", ".join(
    f"if(shown.{name} IS DISTINCT FROM due.{name}, '{name}', NULL)"
    for name in (
        "unit",
        "currency",
        "avg_price_local",
        "avg_price_usd",
        "market_count",
        "null_price_count",
    )
)

RECONCILE_SERVED_PRICES = f"""
    SELECT {_SERVING_KEY},
        CASE WHEN shown.unit IS NULL THEN 'missing' WHEN due.unit IS NULL THEN 'orphan'
            WHEN coalesce({_DIFFERENCES}) IS NULL THEN 'current' ELSE 'outdated' END AS status,
        [name FOR name IN [{_DIFFERENCES}] IF name IS NOT NULL AND status = 'outdated'] AS differing_columns,
        shown.avg_price_local AS served_price, due.avg_price_local AS warehouse_price
    FROM ({_SYNCED_PRICES}) AS due FULL JOIN served_prices AS shown USING ({_SERVING_KEY})
"""

REFRESH_PRICE_MART_INCREMENTALLY = f"""
    SELECT * EXCLUDE (last_ingested_at) FROM ({PRICES_MONTHLY}) JOIN (
        SELECT {_SERVING_KEY}, unit, currency,
            CASE count(*) FILTER (ingested_at >= TIMESTAMP '2024-11-01')
                WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS outcome
        FROM {PRICES} GROUP BY ALL
    ) USING ({_SERVING_KEY}, unit, currency)
"""

_STAGED_BATCHES = f"""
    WITH staged AS (
        SELECT * REPLACE ({utc("time")} AS time, {utc("ingested_at")} AS ingested_at) FROM staged_prices
    ), batches AS (
        SELECT batch_id, count(*) AS submitted, count(*) FILTER ((
            time = date_trunc('month', time) AND length(country_code) <= 3 AND length(market_name) <= 100
            AND length(commodity) <= 100 AND length(unit) <= 50 AND length(currency) <= 3 AND ingested_at IS NOT NULL
            AND abs(coalesce(price_local, 0)) < 100000000 AND abs(coalesce(price_usd, 0)) < 100000000
        ) IS NOT true) AS faulty
        FROM staged GROUP BY batch_id
    ), added AS (
        SELECT staged.* FROM staged JOIN batches USING (batch_id) ANTI JOIN ({STORED_PRICES}) USING ({PRICE_KEY})
        WHERE faulty = 0 QUALIFY row_number() OVER (PARTITION BY {PRICE_KEY} ORDER BY batch_id, row_id) = 1
    )
"""

ADDED_STAGED_PRICES = (
    f"{_STAGED_BATCHES} SELECT * EXCLUDE (row_id, batch_id) FROM added"
)

LOAD_STAGED_PRICES = f"""
    {_STAGED_BATCHES}
    SELECT batch_id, if(faulty > 0, 'refused', 'committed') AS status, submitted, faulty, coalesce(n, 0) AS inserted,
        if(faulty > 0, 0, submitted - inserted) AS skipped
    FROM batches LEFT JOIN (SELECT batch_id, count(*) AS n FROM added GROUP BY batch_id) USING (batch_id)
"""

HARMONISE_PRICE_NAMES = f"""
    WITH places AS (
        SELECT p.*, m.market_id, coalesce(m.market_name, p.market_name) AS place
        FROM (SELECT DISTINCT country_code, market_name FROM raw_prices) p
        LEFT JOIN markets m ON m.country_code = p.country_code
            AND nfc_normalize(lower(trim(m.market_name, ' '))) = nfc_normalize(lower(trim(p.market_name, ' ')))
        QUALIFY row_number() OVER (
            PARTITION BY p.country_code, p.market_name ORDER BY m.market_name <> p.market_name, m.market_id
        ) = 1
    ), goods AS (
        SELECT commodity, first_value(commodity) OVER (
            PARTITION BY nfc_normalize(lower(trim(commodity, ' '))) ORDER BY count(*) DESC, commodity
        ) AS good
        FROM raw_prices GROUP BY commodity
    ), kept AS (
        SELECT *, place <> market_name OR good <> commodity AS renamed
        FROM ({STORED_PRICES}) JOIN places USING (country_code, market_name) JOIN goods USING (commodity)
        QUALIFY row_number() OVER (
            PARTITION BY time, country_code, place, good ORDER BY ingested_at, market_name, commodity
        ) = 1
    )
    SELECT time, country_code, place AS market_name, good AS commodity, market_id, unit, currency,
        price_local, price_usd, ingested_at, renamed
    FROM kept
"""

ORDERED_REPORT_TABLES = f"""
    SELECT 'prices' AS report, country_code,
        row_number() OVER (PARTITION BY country_code ORDER BY period, commodity, unit, currency)::INT AS position,
        period, commodity AS label, unit, currency, avg_price_local AS value
    FROM ({PRICES_MONTHLY}) WHERE period BETWEEN DATE '2022-12-08' AND DATE '2024-12-08'
    UNION ALL
    SELECT 'inflation', country_code, row_number() OVER (PARTITION BY country_code ORDER BY period DESC)::INT,
        period, indicator_code, NULL, NULL, value::DOUBLE
    FROM {INDICATORS} WHERE indicator_code = 'FP.CPI.TOTL.ZG'
    UNION ALL
    SELECT 'sources', 'all', 1, max(ingested_at)::DATE, 'raw_indicators', NULL, NULL, count(*) FROM {INDICATORS}
    UNION ALL
    SELECT 'sources', 'all', 2, max(ingested_at)::DATE, 'raw_prices', NULL, NULL, count(*) FROM {PRICES}
"""


def _page_manifest_sql(pages: str, records: str, existing: str, key: str) -> str:
    return f"""
        SELECT '{pages}' AS source, page_id AS source_id, strlen(payload) AS size_bytes,
            coalesce(usable, 0) AS kept, coalesce(added, 0) AS loaded
        FROM {pages}
        LEFT JOIN (SELECT page_id, count(*) AS usable FROM ({records}) GROUP BY page_id) USING (page_id)
        LEFT JOIN (
            SELECT page_id, count(*) AS added FROM (
                SELECT min(page_id) AS page_id FROM ({records}) ANTI JOIN ({existing}) USING ({key})
                WHERE {_IN_WINDOW} GROUP BY {key}
            ) GROUP BY page_id
        ) USING (page_id)
        WHERE payload IS NOT NULL
    """


LOAD_SAVED_FILES = f"""
    {_page_manifest_sql("price_pages", PARSE_PRICE_PAGES, STORED_PRICES, PRICE_KEY)}
    UNION ALL {_page_manifest_sql("macro_pages", PARSE_MACRO_PAGES, STORED_INDICATORS, INDICATOR_KEY)}
    UNION ALL
    SELECT 'price_files', file_id, strlen(content), coalesce(usable, 0),
        if(url IN (SELECT url FROM ({PICK_CSV_RESOURCE})), coalesce(usable, 0), 0)
    FROM price_files
    LEFT JOIN (SELECT file_id, count(*) AS usable FROM ({PARSE_PRICE_CSV}) GROUP BY file_id) USING (file_id)
    WHERE content IS NOT NULL
"""

_BUILT_PRICES = f"(SELECT * FROM {PRICES} WHERE ingested_at < TIMESTAMP '2024-11-01')"
_BUILT_INDICATORS = (
    f"(SELECT * FROM {INDICATORS} WHERE ingested_at < TIMESTAMP '2024-11-01')"
)

SERVE_STORED_WAREHOUSE = f"""
    SELECT country_code, coalesce(p.n, 0) AS price_rows, coalesce(i.n, 0) AS indicator_rows,
        coalesce(r.n, 0) AS risk_rows, p.latest AS price_period, r.period AS risk_period, risk_score, risk_level,
        i.rate AS inflation_rate, coalesce(cp.n, 0) AS core_price_rows, coalesce(ci.n, 0) AS core_indicator_rows,
        cp.latest AS core_price_period
    FROM countries
    LEFT JOIN (
        SELECT country_code, count(DISTINCT (period, commodity, unit, currency)) AS n, max(period) AS latest
        FROM {_BUILT_PRICES} GROUP BY ALL
    ) p USING (country_code)
    LEFT JOIN (
        SELECT country_code, count(*) AS n,
            arg_max(value, period) FILTER (indicator_code = 'FP.CPI.TOTL.ZG' AND value IS NOT NULL) AS rate
        FROM {_BUILT_INDICATORS} GROUP BY ALL
    ) i USING (country_code)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY country_code) AS n FROM ({risk_scores(_BUILT_PRICES, _BUILT_INDICATORS)})
        QUALIFY period = max(period) OVER (PARTITION BY country_code)
    ) r USING (country_code)
    LEFT JOIN (
        SELECT country_code, count(*) AS n, max(period) AS latest FROM {PRICES} GROUP BY ALL
    ) cp USING (country_code)
    LEFT JOIN (SELECT country_code, count(*) AS n FROM {INDICATORS} GROUP BY ALL) ci USING (country_code)
"""


def _stage_metrics_sql(stage: int, raw_stage: int, mart_stage: int) -> str:
    """Build SQL for the warehouse metrics with the raw tables as of ``raw_stage`` and marts as of ``mart_stage``."""
    sources = (
        ("prices", "price_local", "period, country_code, commodity, unit, currency"),
        ("indicators", "value", INDICATOR_KEY),
    )
    return " UNION ALL ".join(f"""
        SELECT {stage} AS stage, '{source}' AS source, count(*) AS raw_rows, count(*) AS core_rows,
            count(*) AS total_rows, max(ingested_at) AS last_ingested_at, count(*) - count({measure}) AS null_count,
            count(DISTINCT (period, country_code)) AS country_periods,
            (SELECT count(DISTINCT ({grain})) FROM {source}_{mart_stage}) AS mart_rows,
            (SELECT count(*) FROM ({risk_scores(f"prices_{mart_stage}", f"indicators_{mart_stage}")})) AS risk_rows
        FROM {source}_{raw_stage}
        """ for source, measure, grain in sources)


MONITOR_LOADS_LIVE = f"""
    WITH with_staged AS ({STORED_PRICES} UNION ALL SELECT * FROM ({ADDED_STAGED_PRICES})),
    prices_0 AS {_with_period(STORED_PRICES)}, prices_1 AS {_with_period("FROM with_staged")},
    prices_2 AS {_with_period(_load_sql(_SUBMITTED_PRICES, "FROM with_staged", PRICE_KEY))},
    indicators_0 AS {_with_period(STORED_INDICATORS)}, indicators_1 AS (FROM indicators_0),
    indicators_2 AS {_with_period(INGEST_MACRO_MONTHLY)}
    {_stage_metrics_sql(0, 0, 0)} UNION ALL {_stage_metrics_sql(1, 1, 0)} UNION ALL {_stage_metrics_sql(2, 2, 0)} UNION ALL {_stage_metrics_sql(3, 2, 2)}
"""

LOAD_LARGE_CSV_FILES = f"""
    SELECT file_id, line_no - 2 AS position, line.country_code,
        CASE WHEN kept.period IS NOT NULL THEN 'kept'
            WHEN (year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12) IS NOT true THEN 'bad_date'
            WHEN year < 2020 THEN 'too_old'
            WHEN '' IN (line.commodity, line.market_name, written_price) THEN 'missing_field'
            ELSE 'bad_number' END AS outcome,
        kept.period, kept.commodity, kept.market_name, kept.unit, kept.currency, kept.price_local
    FROM ({ALL_PRICE_LINES}) AS line LEFT JOIN ({USABLE_PRICE_LINES}) AS kept USING (file_id, line_no)
"""

# The stored marts report, excluding scanned row counts because they depend on the file layout.
MART_ROWS_PER_COUNTRY = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS mart, country_code, count(*) AS row_count,
        count(*) FILTER (period BETWEEN DATE '2022-12-08' AND DATE '2024-12-08') AS range_rows,
        sum({measure})::DOUBLE AS measure_sum
    FROM ({mart}) GROUP BY country_code
    """
    for name, mart, measure in (
        ("prices_monthly", PRICES_MONTHLY, "avg_price_local"),
        ("macro_indicators_annual", MACRO_INDICATORS_ANNUAL, "indicator_value"),
        ("risk_score_monthly", RISK_SCORE_MONTHLY, "risk_score"),
    )
)

SERVE_READS_IN_SQL = f"""
    SELECT * FROM (
        SELECT 'prices' AS read_name, country_code, period, commodity AS label, unit, currency,
            avg_price_local AS value, avg_price_usd AS detail
        FROM ({PRICES_MONTHLY}) WHERE period BETWEEN DATE '2022-03-15' AND DATE '2024-06-01'
        UNION ALL
        SELECT 'indicators', country_code, period, indicator_code, '', '', indicator_value, yoy_change_pct
        FROM ({MACRO_INDICATORS_ANNUAL}) WHERE year(period) >= 2010
        UNION ALL
        SELECT 'risk', country_code, period, risk_level, '', '', risk_score, price_trend_score
        FROM ({RISK_SCORES_WITH_LEVEL}) WHERE period <= DATE '2024-06-01'
    ) SEMI JOIN countries USING (country_code)
"""

# Saving pages and downloads as files and reading them in splits does not affect the scores.
DIRECT_RUN_FROM_SAVED_FILES = DIRECT_RUN_MONTHLY
