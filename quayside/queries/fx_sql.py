"""DuckDB SQL equivalents of the exchange-rate queries."""

from quayside.queries.text_sql import (
    SPACE,
    clean,
    parse_date,
    parse_integer,
    non_blank,
    number,
    trim,
)

_UNIT_PATTERN = r"\(([0-9๐-๙,]+)[^0-9๐-๙,)][^)]*\)"
_UNITS = parse_integer(f"replace(regexp_extract(rest, '{_UNIT_PATTERN}', 1), ',', '')")
_WITHOUT_CODE = rf"regexp_replace(rest, '{SPACE}*\([A-Z]{{3}}\)$', '')"
_NAME = trim(f"regexp_replace({_WITHOUT_CODE}, '{SPACE}*{_UNIT_PATTERN}', '', 'g')")

CURRENCIES = f"""
WITH labelled AS (
    SELECT {non_blank("currency_id")} AS code, {clean("currency_label")} AS label, line_id
    FROM fx_lines WHERE file_kind = 'history'
), firsts AS (
    SELECT code, string_split(arg_min(label, line_id), ' : ') AS pieces
    FROM labelled WHERE code IS NOT NULL AND label IS NOT NULL GROUP BY code
)
SELECT code AS currency_code, {trim("pieces[1]")} AS country_name, {_NAME} AS currency_name,
       greatest({_UNITS}, 1) AS unit_multiplier
FROM (SELECT *, {trim("coalesce(pieces[2], pieces[1])")} AS rest FROM firsts)
"""

LONG_LINES = f"""
SELECT line_id, {parse_date("date_text", "m/d/y")} AS rate_date,
       {non_blank("currency_id")} AS currency_code, {number("value_text", 12, 4)} AS rate,
       CASE WHEN type_label = 'ซื้อตั๋วเงิน' THEN 'sight'
            WHEN type_label IN ('ซื้อเงินโอน', 'ซื้อเงินโอน 1/', 'ซื้อ') THEN 'transfer'
            WHEN type_label = 'ขาย' THEN 'selling' END AS kind
FROM fx_lines WHERE file_kind = 'history'
"""

WIDE_LINES = f"""
SELECT file_kind, file_name, line_id, {parse_date("date_text", "d/m/y")} AS rate_date,
       {non_blank("currency_id")} AS currency_code,
       {number("sight_text", 12, 4)} AS buying_sight_bill,
       {number("transfer_text", 12, 4)} AS buying_transfer,
       {number("selling_text", 12, 4)} AS selling,
       rate_date IS NOT NULL AND currency_code IS NOT NULL AS keyed,
       {trim("currency_id")} IN (SELECT c.currency_code FROM ({CURRENCIES}) c) AS known
FROM fx_lines WHERE file_kind IN ('recent', 'monthly')
"""

_RATE_COLUMNS = "rate_date, currency_code, buying_sight_bill, buying_transfer, selling"
_QUALIFY_LATEST_LINE = """QUALIFY row_number() OVER (
    PARTITION BY rate_date, currency_code
    ORDER BY file_kind = 'monthly' DESC, file_name DESC, line_id DESC) = 1"""

HISTORY_RATES = f"""
WITH history AS (
    SELECT rate_date, currency_code,
           arg_min(rate, line_id) FILTER (kind = 'sight') AS buying_sight_bill,
           arg_min(rate, line_id) FILTER (kind = 'transfer') AS buying_transfer,
           arg_min(rate, line_id) FILTER (kind = 'selling') AS selling
    FROM ({LONG_LINES}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
), recent AS (
    SELECT {_RATE_COLUMNS} FROM ({WIDE_LINES}) WHERE file_kind = 'recent' AND keyed
    QUALIFY line_id = max(line_id) OVER (PARTITION BY rate_date, currency_code)
)
SELECT * FROM history ANTI JOIN recent USING (rate_date, currency_code)
UNION ALL SELECT * FROM recent
"""

DAILY_RATES = f"""
WITH monthly AS (
    SELECT {_RATE_COLUMNS}, file_name AS source_file
    FROM ({WIDE_LINES}) WHERE file_kind = 'monthly' AND keyed AND known {_QUALIFY_LATEST_LINE}
)
SELECT * FROM monthly
UNION ALL SELECT *, NULL FROM ({HISTORY_RATES}) ANTI JOIN monthly USING (rate_date, currency_code)
"""

STREAMED_RATES = f"""
SELECT {_RATE_COLUMNS}, file_name, line_id FROM ({WIDE_LINES}) WHERE keyed AND known {_QUALIFY_LATEST_LINE}
"""

MONTHLY_FILE_COUNTS = f"""
SELECT file_name, 'monthly_batch' AS dataset_name, 'SUCCESS' AS status, count(*) AS lines_read,
       count(*) FILTER (NOT keyed) AS dropped_rows,
       count(*) FILTER (keyed AND NOT known) AS unknown_rows,
       count(*) FILTER (keyed AND known) AS total_rows,
       coalesce(string_agg(DISTINCT currency_code, ',' ORDER BY currency_code)
                FILTER (keyed AND NOT known), '') AS unknown_codes,
       min(rate_date) FILTER (keyed AND known) AS period_start,
       max(rate_date) FILTER (keyed AND known) AS period_end
FROM ({WIDE_LINES}) WHERE file_kind = 'monthly' GROUP BY file_name
"""

UNKNOWN_CURRENCIES = f"""
SELECT currency_code, count(*) AS line_count, min(rate_date) AS first_date,
       max(rate_date) AS last_date, min(file_name) AS first_file
FROM ({WIDE_LINES}) WHERE file_kind = 'monthly' AND keyed AND NOT known GROUP BY ALL
"""

VERIFICATION = f"""
SELECT (SELECT count(*) FROM ({CURRENCIES})) AS currency_count, count(*) AS fact_rows,
       min(rate_date) AS first_date, max(rate_date) AS last_date,
       count(DISTINCT rate_date) AS trading_days,
       count(*) - count(coalesce(buying_sight_bill, buying_transfer, selling)) AS all_null_rows,
       all_null_rows = 0 AS passed
FROM ({DAILY_RATES})
"""

CURRENCY_STATS = f"""
SELECT c.*, count(rate_date) AS total_records, min(rate_date) AS first_date,
       max(rate_date) AS last_date, avg(buying_transfer) AS avg_transfer_rate,
       avg(selling) AS avg_selling_rate
FROM ({CURRENCIES}) c LEFT JOIN ({DAILY_RATES}) r USING (currency_code) GROUP BY ALL
"""

LATEST_RATES = f"""
SELECT row_number() OVER (ORDER BY rate_date DESC, currency_code)::INTEGER AS rank_no, rate_date,
       currency_code, country_name, currency_name, buying_sight_bill, buying_transfer, selling
FROM ({DAILY_RATES}) JOIN ({CURRENCIES}) USING (currency_code) QUALIFY rank_no <= 5
"""

MONTHLY_MID_RATES = f"""
WITH mids AS (
    SELECT currency_code, rate_date, coalesce(unit_multiplier, 1) AS unit_multiplier,
           ((buying_transfer + selling) * 0.5)::DECIMAL(13, 5) AS mid,
           (mid::DECIMAL(28, 5) * 1000000)::HUGEINT AS millionths
    FROM ({DAILY_RATES}) LEFT JOIN ({CURRENCIES}) USING (currency_code)
)
SELECT currency_code, date_trunc('month', rate_date)::DATE AS rate_month, unit_multiplier,
       count(*) AS quoted_days, min(mid) AS min_mid, max(mid) AS max_mid,
       arg_max(mid, rate_date) AS closing_mid,
       (((2 * sum(millionths) + sign(sum(millionths)) * count(*)) // (2 * count(*)))::BIGINT
        * 0.000001)::DECIMAL(14, 6) AS avg_mid
FROM mids WHERE mid IS NOT NULL GROUP BY ALL
"""

CALENDAR_RATES = f"""
WITH quotes AS (
    SELECT currency_code, rate_date AS quote_date,
           (buying_transfer + selling) / 2 / coalesce(unit_multiplier, 1) AS thb_per_unit
    FROM ({DAILY_RATES}) LEFT JOIN ({CURRENCIES}) USING (currency_code)
    WHERE buying_transfer > 0 AND selling > 0
), calendar AS (
    SELECT currency_code,
           unnest(generate_series(min(quote_date), max(quote_date), INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM quotes GROUP BY currency_code
), carried AS (
    SELECT c.*, quote_date, (calendar_date - quote_date)::INTEGER AS age_days, thb_per_unit
    FROM calendar c
    ASOF JOIN quotes q ON c.currency_code = q.currency_code AND calendar_date >= quote_date
)
SELECT c.*, c.thb_per_unit / d.thb_per_unit AS usd_per_unit
FROM carried c
LEFT JOIN carried d ON d.currency_code = 'USD' AND d.calendar_date = c.calendar_date
"""
