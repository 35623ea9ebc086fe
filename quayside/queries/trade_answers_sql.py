"""DuckDB reference SQL for the trade response queries."""

from quayside.queries.customs_sql import COUNTRIES
from quayside.queries.tariff_sql import FOOD_CHAPTERS, MASTER
from quayside.queries.text_sql import clean_machine_text, non_blank, number

COUNTRY_ATTRIBUTES = """
    country_name, country_name_th, country_name_en, iso_region, iso_sub_region, region_cia"""
PRODUCE_CODES = f"""
SELECT * EXCLUDE (first_seen_revision, latest_revision, is_active_2022)
FROM ({MASTER}) WHERE hs_2_code IN ('07', '08', '20')
"""

_QUERY_KEY = "strftime(period_date, '%Y-%m') || '_' || hs_11_code AS query_key"


def _parse_amount(field: str) -> str:
    """Build SQL that parses a JSON amount to four decimal places using half-even rounding."""
    exact = number(f"replace(element ->> '{field}', ',', '')", 34, 18)
    rounded = (
        f"if(abs({exact}) % 0.0002 = 0.00005, trunc({exact}, 4), round({exact}, 4))"
    )
    return f"coalesce(TRY_CAST({rounded} AS DECIMAL(18, 4)), 0)"


ATTEMPTS = f"""
SELECT *, coalesce(http_status = 200 AND ({non_blank("body")} IS NULL OR json_valid(body)), false)
              AS good,
       coalesce(error_text, if(http_status = 200, 'Invalid JSON', 'HTTP ' || http_status),
                'No answer') AS message,
       CASE WHEN run_kind = 'import' THEN 'import'
            WHEN run_kind IN ('backfill', 'monthly', 'retry') THEN 'export' END AS flow,
       row_number() OVER (ORDER BY fetched_at, response_id) AS turn
FROM trade_responses
"""

RESPONSE_ROWS = f"""
WITH documents AS MATERIALIZED (FROM trade_responses WHERE http_status = 200 AND json_valid(body)),
lists AS (
    SELECT *, if(json_type(body) = 'ARRAY', body -> '$[*]', body -> '$.data[*]') AS elements
    FROM documents
), exploded AS (
    SELECT *, generate_subscripts(elements, 1)::INTEGER AS row_no, unnest(elements) AS element
    FROM lists
)
SELECT response_id, row_no, run_kind, period_date, hs_11_code,
       upper({clean_machine_text("(element ->> 'country_code')", 10)}) AS country_code,
       {clean_machine_text("(element ->> 'country_name_th')")} AS country_name_th,
       {clean_machine_text("(element ->> 'country_name_en')")} AS country_name_en,
       {_parse_amount("quantity")} AS quantity, {_parse_amount("acc_quantity")} AS acc_quantity,
       {_parse_amount("value_usd")} AS value_usd, {_parse_amount("acc_value_usd")} AS acc_value_usd,
       {_parse_amount("value_baht")} AS value_thb, {_parse_amount("acc_value_baht")} AS acc_value_thb,
       {clean_machine_text("(element ->> 'unit_code')")} AS unit_code
FROM exploded WHERE country_code IS NOT NULL
"""

ORDERED_ROWS = f"""
SELECT r.*, (turn, row_no) AS arrival, quantity > 0 OR value_usd > 0 OR value_thb > 0 AS trades
FROM ({RESPONSE_ROWS}) r JOIN ({ATTEMPTS}) USING (response_id)
"""

FETCH_STATUS = f"""
SELECT flow, period_date, hs_11_code, {_QUERY_KEY}, count(*) AS attempts,
       count(*) FILTER (NOT good) AS failed_attempts,
       if(arg_min(good, turn), 'OK', if(bool_or(good), 'RECOVERED', 'FAILED')) AS status,
       if(bool_or(good), NULL, arg_max(message, turn)) AS error_msg
FROM ({ATTEMPTS}) WHERE flow IS NOT NULL GROUP BY flow, period_date, hs_11_code
"""

FAILURE_COUNTS = f"""
WITH failed AS (FROM ({ATTEMPTS}) WHERE flow = 'export' AND NOT good), tallies AS (
    SELECT 'reason' AS tally_kind, message AS tally_key, count(*) AS failures
    FROM failed GROUP BY message
    UNION ALL SELECT 'month', strftime(period_date, '%Y-%m'), count(*) FROM failed GROUP BY 2
)
SELECT *, row_number() OVER (
    PARTITION BY tally_kind ORDER BY failures DESC, tally_key)::INTEGER AS rank_no
FROM tallies QUALIFY tally_kind = 'month' OR rank_no <= 10
"""


def is_active_food_code(year: str) -> str:
    """Build a SQL predicate matching master food codes that were in force in `year`."""
    return f"""hs_2_code IN {FOOD_CHAPTERS} AND CASE WHEN {year} <= 2016 THEN first_seen_revision <= 2012
        WHEN {year} <= 2021 THEN first_seen_revision <= 2017 AND latest_revision >= 2017
        ELSE latest_revision >= 2022 END"""


def _select_pending_requests(flow: str, last_month: str, condition: str) -> str:
    return f"""
    WITH work AS (
        SELECT month::DATE AS period_date, hs_11_code
        FROM ({MASTER}),
             generate_series(DATE '2016-01-01', DATE '{last_month}', INTERVAL 1 MONTH) m(month)
        WHERE {condition}
    )
    SELECT period_date, hs_11_code, {_QUERY_KEY}, coalesce(failed_attempts, 0) AS failed_attempts,
           error_msg
    FROM work LEFT JOIN (FROM ({FETCH_STATUS}) WHERE flow = '{flow}') USING (period_date, hs_11_code)
    WHERE coalesce(status, 'FAILED') = 'FAILED'
    """


PENDING_BACKFILL = f"""
SELECT * EXCLUDE (error_msg) FROM ({_select_pending_requests("export", "2017-12-01", is_active_food_code("year(month)"))})
"""
PENDING_IMPORTS = _select_pending_requests(
    "import", "2026-07-01", "hs_2_code IN ('07', '08', '20')"
)

SYNCED_COUNTRIES = f"""
WITH answered AS (
    SELECT country_code,
           arg_min(coalesce(country_name_th, country_code), arrival) AS country_name_th,
           arg_min(coalesce(country_name_en, country_code), arrival) AS country_name_en
    FROM ({ORDERED_ROWS}) WHERE run_kind IN ('backfill', 'retry') GROUP BY country_code
)
SELECT country_code, alpha_3, numeric_code, coalesce(country_name, country_name_en) AS country_name,
       country_name_th, country_name_en, country_name_cia, region_cia, iso_region, iso_sub_region,
       iso_intermediate_region, iso_3166_2
FROM answered FULL JOIN ({COUNTRIES}) USING (country_code)
"""

IMPORT_EXTRACT = f"""
WITH completing AS (
    SELECT arg_min(response_id, turn) AS response_id FROM ({ATTEMPTS})
    WHERE good AND flow = 'import' AND period_date BETWEEN '2016-01-01' AND '2026-07-01'
    GROUP BY period_date, hs_11_code
), described AS (
    SELECT response_id, row_no, period_date, country_code, {COUNTRY_ATTRIBUTES}, p.*,
           quantity, value_usd, value_thb
    FROM (SELECT * EXCLUDE (country_name_th, country_name_en) FROM ({ORDERED_ROWS}) WHERE trades)
    JOIN completing USING (response_id) JOIN ({PRODUCE_CODES}) p USING (hs_11_code)
    LEFT JOIN ({SYNCED_COUNTRIES}) USING (country_code)
)
SELECT response_id, row_no, period_date, year(period_date)::INTEGER AS period_year,
       month(period_date)::INTEGER AS period_month,
       concat(COLUMNS('^(country|iso|region|hs|unit)_'), ''),
       quantity, value_usd, value_thb AS value_baht
FROM described
"""

HOURLY_HEALTH = f"""
SELECT run_kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (NOT good) AS failed_responses,
       count(*) FILTER (http_status IN (403, 429)) AS rate_limited,
       failed_responses / responses AS failure_share,
       failed_responses >= 10 AND failure_share > 0.5 AS is_alert
FROM ({ATTEMPTS}) GROUP BY run_kind, hour_start
"""
