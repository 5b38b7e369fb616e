"""DuckDB reference SQL for this package's queries; the tests compare their results.

Each statement is self-contained and can be used as a subquery. Timestamps are timezone-naive and represent UTC.
"""


def _json_to_decimal(json_expr: str, decimal_type: str) -> str:
    """Build SQL that casts a JSON number to a decimal, returning null for non-numbers and on overflow."""
    is_number = f"json_type({json_expr}) IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(({json_expr})::VARCHAR AS {decimal_type}) END"


def _is_not_json_null(json_expr: str) -> str:
    return f"coalesce(json_type({json_expr}) <> 'NULL', false)"


def _parse_payloads(pages_table: str) -> str:
    return f"SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM {pages_table}"


def _unnest_records(pages_table: str, json_path: str) -> str:
    return f"""
        SELECT * EXCLUDE (list, payload, document),
            unnest(list) AS record, (generate_subscripts(list, 1) - 1)::INT AS position
        FROM (SELECT *, json_extract(document, '{json_path}[*]') AS list FROM ({_parse_payloads(pages_table)}))
    """


_VALIDATED_PRICE_RECORDS = f"""
    SELECT page_id, position, country_code, fetched_at,
        (record ->> 'date') AS written_date,
        (record ->> 'mktName') AS market_name,
        (record ->> 'cmName') AS commodity,
        (record ->> 'umName') AS unit,
        (record ->> 'currName') AS currency,
        CASE WHEN regexp_matches(written_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND written_date >= '0001'
            THEN date_trunc('month', TRY_CAST(left(written_date, 10) AS DATE))::TIMESTAMP END AS time,
        {_json_to_decimal("record -> 'price'", "DECIMAL(12, 4)")} AS price_local,
        {_json_to_decimal("record -> 'usdprice'", "DECIMAL(12, 4)")} AS price_usd,
        CASE
            WHEN ('' IN (written_date, market_name, commodity, unit, currency)) IS NOT false
                THEN 'missing_field'
            WHEN time IS NULL THEN 'bad_date'
            WHEN length(market_name) > 100 OR length(commodity) > 100 OR length(unit) > 50
                OR length(currency) > 3 THEN 'too_long'
            WHEN ({_is_not_json_null("record -> 'price'")} AND price_local IS NULL)
                OR ({_is_not_json_null("record -> 'usdprice'")} AND price_usd IS NULL) THEN 'bad_number'
        END AS reason
    FROM ({_unnest_records("price_pages", "$.records")})
"""

_VALIDATED_MACRO_RECORDS = f"""
    SELECT page_id, position, page.indicator_name AS requested_name,
        (record ->> 'date') AS written_year,
        (record ->> 'countryiso3code') AS country_code,
        coalesce(record ->> '$.indicator.id', '') AS code,
        coalesce(record ->> '$.indicator.value', '') AS name,
        CASE WHEN regexp_full_match(written_year, ' *[+]?[0-9]+ *')
            THEN TRY_CAST(written_year AS INT) END AS year,
        {_json_to_decimal("record -> 'value'", "DECIMAL(15, 4)")} AS value,
        {_json_to_decimal("record -> 'value'", "DECIMAL(23, 12)")} AS written_value,
        CASE
            WHEN ('' IN (written_year, country_code)) IS NOT false THEN 'missing_field'
            WHEN (year BETWEEN 1 AND 9999) IS NOT true THEN 'bad_year'
            WHEN length(country_code) > 3 OR length(code) > 50 OR length(name) > 200 THEN 'too_long'
            WHEN {_is_not_json_null("record -> 'value'")} AND value IS NULL THEN 'bad_number'
        END AS reason
    FROM ({_unnest_records("macro_pages", "$[1]")}) AS page
"""

USABLE_PRICE_RECORDS = (
    f"SELECT * FROM ({_VALIDATED_PRICE_RECORDS}) WHERE reason IS NULL"
)

USABLE_MACRO_RECORDS = f"""
    SELECT page_id, position, make_date(year, 1, 1)::TIMESTAMP AS time, country_code,
        code AS indicator_code, name AS indicator_name, value, written_value, requested_name
    FROM ({_VALIDATED_MACRO_RECORDS}) WHERE reason IS NULL
"""

PARSE_PRICE_PAGES = f"""
    SELECT page_id, position, time, country_code, market_name, commodity, unit, currency,
        price_local, price_usd
    FROM ({USABLE_PRICE_RECORDS})
"""

PARSE_MACRO_PAGES = (
    f"SELECT * EXCLUDE (written_value, requested_name) FROM ({USABLE_MACRO_RECORDS})"
)

# The quarantine tables, excluding ``raw_text`` because its format is unspecified.
PRICE_REJECTION_REASONS = f"""
    SELECT page_id, position, reason FROM ({_VALIDATED_PRICE_RECORDS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT page_id, -1, 'unreadable_page' FROM ({_parse_payloads("price_pages")})
    WHERE json_type(document) IS DISTINCT FROM 'OBJECT'
"""

MACRO_REJECTION_REASONS = f"""
    SELECT page_id, position, reason FROM ({_VALIDATED_MACRO_RECORDS}) WHERE reason IS NOT NULL
    UNION ALL
    SELECT page_id, -1, 'unreadable_page' FROM ({_parse_payloads("macro_pages")})
    WHERE coalesce(json_array_length(document), 0) < 2
"""

PRICE_PAGE_GAPS = f"""
    WITH counted AS (
        SELECT fetch_id, country_code, (document ->> 'total_count')::BIGINT AS announced,
            json_array_length(document, '$.records') AS held
        FROM ({_parse_payloads("price_pages")})
        WHERE json_type(document, '$.records') = 'ARRAY'
            AND json_type(document, '$.total_count') IN ('UBIGINT', 'BIGINT')
        QUALIFY page_id = min(page_id) OVER (PARTITION BY fetch_id, country_code, page_no)
    )
    SELECT fetch_id, country_code, iso2, max(announced) AS expected_records,
        coalesce(sum(held), 0)::BIGINT AS received_records,
        coalesce(sum(held) >= max(announced), false) AS complete
    FROM (SELECT DISTINCT fetch_id, country_code FROM price_pages)
    LEFT JOIN counted USING (fetch_id, country_code) LEFT JOIN countries USING (country_code)
    GROUP BY fetch_id, country_code, iso2
"""

MACRO_PAGE_GAPS = f"""
    WITH announced AS (
        SELECT *, CASE WHEN json_type(document, '$[0].pages') IN ('UBIGINT', 'BIGINT')
            THEN (document ->> '$[0].pages')::INT END AS page_count
        FROM ({_parse_payloads("macro_pages")})
    ), fetches AS (
        SELECT fetch_id, indicator_code, max(page_count) AS expected_pages,
            coalesce(list(DISTINCT page_no) FILTER (page_count IS NOT NULL), []) AS received
        FROM announced GROUP BY ALL
    ), missing AS (
        SELECT fetch_id, indicator_code, list(page_no ORDER BY page_no) AS numbers FROM (
            SELECT fetch_id, indicator_code, unnest(range(1, expected_pages + 1))::INT AS page_no FROM fetches
            EXCEPT SELECT fetch_id, indicator_code, unnest(received) FROM fetches
        ) GROUP BY ALL
    )
    SELECT fetch_id, indicator_code, expected_pages, len(received) AS received_pages,
        coalesce(numbers, []) AS missing_pages, expected_pages IS NOT NULL AND numbers IS NULL AS complete
    FROM fetches LEFT JOIN missing USING (fetch_id, indicator_code)
"""

PICK_CSV_RESOURCE = """
    SELECT dataset_id, country_code, place IS NOT NULL AS found, (place - 1)::INT AS position,
        resources[place].url AS url
    FROM (SELECT *, list_position([upper(r.format) FOR r IN resources], 'CSV') AS place FROM catalog_datasets)
"""

_CELL_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'


def _first_non_empty_cell(*headers: str, default: str = "") -> str:
    """Build SQL that selects the first non-empty value among the ``headers`` columns and trims it."""
    candidates = ", ".join(
        f"nullif(cells[list_position(header, '{name}')], '')" for name in headers
    )
    return rf"regexp_replace(coalesce({candidates}, '{default}'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


ALL_PRICE_LINES = rf"""
    WITH files AS (
        SELECT file_id, url, country_code,
            regexp_extract_all(ltrim(content, chr(65279)) || chr(10), '({_CELL_PATTERN}(?:,{_CELL_PATTERN})*)[\r\n]+', 1)
                AS records
        FROM price_files
    ), lines AS (
        SELECT file_id, url, country_code, line_no,
            [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                FOR cell IN regexp_extract_all(',' || record, ',({_CELL_PATTERN})', 1)] AS cells
        FROM (
            SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS line_no
            FROM files
        )
    ), texts AS (
        SELECT file_id, url, line_no, country_code, nullif(cells[list_position(header, 'date')], '') AS day,
            TRY_CAST(coalesce(day[1:4], {_first_non_empty_cell("mp_year")}) AS INT) AS year,
            TRY_CAST(coalesce(day[6:7], {_first_non_empty_cell("mp_month")}) AS INT) AS month,
            {_first_non_empty_cell("cm_name", "cmName")} AS commodity,
            {_first_non_empty_cell("mkt_name", "mktName")} AS market_name,
            {_first_non_empty_cell("um_name", "umName")} AS unit,
            {_first_non_empty_cell("cur_name", "currName", default="XOF")} AS currency,
            {_first_non_empty_cell("mp_price", "price")} AS written_price, TRY_CAST(written_price AS DECIMAL(12, 4)) AS price_local
        FROM lines JOIN (SELECT file_id, cells AS header FROM lines WHERE line_no = 1) USING (file_id)
        WHERE line_no > 1
    )
    SELECT * FROM texts
"""

USABLE_PRICE_LINES = f"""
    SELECT file_id, make_date(year, month, 1) AS period, country_code, commodity, market_name, unit,
        currency, price_local, url, line_no
    FROM ({ALL_PRICE_LINES})
    WHERE year BETWEEN 2020 AND 9999 AND month BETWEEN 1 AND 12 AND commodity <> '' AND market_name <> ''
        AND price_local IS NOT NULL
"""

PARSE_PRICE_CSV = f"SELECT * EXCLUDE (url, line_no) FROM ({USABLE_PRICE_LINES})"
