"""DuckDB SQL reference implementations of the customs queries."""

from quayside.queries.text_sql import (
    SPACE,
    clean,
    clean_machine_text,
    parse_integer,
    number,
    pad_code,
    trim,
)

_CELL_PATTERN = '("([^"]|"")*"|[^",]*)'
_TOTAL_TYPE = "DECIMAL(28, 2)"


def _split_cells_sql(record: str) -> str:
    return f"""if(regexp_full_match({record}, '{_CELL_PATTERN}(,{_CELL_PATTERN})*'), [
        if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all({record} || ',', '{_CELL_PATTERN},', 1)], NULL)"""


def _sum_value_sql(condition: str) -> str:
    return f"coalesce(sum(value_thb) FILTER ({condition}), 0)::{_TOTAL_TYPE}"


RESOURCE_CATALOG = f"""
WITH resources AS (
    SELECT file_id, dataset_id, {trim("coalesce(resource_name, '')")} AS name,
           {trim("coalesce(resource_format, '')")} AS format,
           {trim("coalesce(resource_url, '')")} AS url,
           TRY_CAST(regexp_extract(dataset_id, '^ctm_06_1([1-8])$', 1) AS INTEGER) AS digit
    FROM customs_files
), kinds AS (
    SELECT *, regexp_replace(name, '[/:*?"<>|]|{SPACE}+', '_', 'g') AS stem,
           CASE WHEN url = '' OR digit IS NULL THEN 'other'
                WHEN name ILIKE '%dict%' OR url ILIKE '%dict%' THEN 'dictionary'
                WHEN format ILIKE 'csv' OR url ILIKE '%.csv' THEN 'csv'
                ELSE 'other' END AS resource_kind,
           string_split(string_split(url, '/')[-1], '.') AS pieces,
           CASE resource_kind WHEN 'csv' THEN '.csv'
                WHEN 'dictionary' THEN '.' || if(len(pieces) > 1, pieces[-1], 'xlsx') END AS ending
    FROM resources
)
SELECT file_id, dataset_id,
       ['country', 'office', 'port', 'transport'][(digit + 1) // 2] AS breakdown,
       ['EXPORT', 'IMPORT'][digit % 2 + 1] AS trade_type, resource_kind,
       if(ends_with(lower(stem), lower(ending)), stem, stem || ending) AS file_name
FROM kinds
"""

DATA_FILES = f"""
SELECT c.*, resource_name, landed_at, header_line,
       [{trim("name")} FOR name IN {_split_cells_sql("regexp_replace(header_line, '^' || chr(65279), '')")}]
           AS headers
FROM ({RESOURCE_CATALOG}) c JOIN customs_files USING (file_id) WHERE resource_kind = 'csv'
"""

FILE_INVENTORY = f"""
WITH contents AS (
    SELECT file_id, dataset_id, file_name, count(line_id) AS line_count,
           concat(header_line, chr(10), string_agg(line_text || chr(10), '' ORDER BY line_id))
               AS content
    FROM ({DATA_FILES}) LEFT JOIN customs_lines USING (file_id)
    GROUP BY file_id, dataset_id, file_name, header_line
)
SELECT * EXCLUDE (content), strlen(content) AS size_bytes, md5(content) AS md5_hex,
       sha256(content) AS sha256_hex,
       min(file_id) OVER (PARTITION BY dataset_id, file_name, content) AS first_file_id
FROM contents
"""

# One row per field: name, accepted headers in priority order, breakdowns, substring-match flag, required flag.
_ALL_BREAKDOWNS = "['country', 'transport', 'port', 'office']"
_FIELD_ROWS = f"""
    ('year', ['ปีแม่แบบ'], {_ALL_BREAKDOWNS}, false, true),
    ('month', ['เดือนแม่แบบ'], {_ALL_BREAKDOWNS}, false, true),
    ('hs', ['พิกัดศุลกากร 8 หลัก'], {_ALL_BREAKDOWNS}, false, true),
    ('stat', ['รหัสสถิติ'], {_ALL_BREAKDOWNS}, false, true),
    ('unit', ['หน่วยตามรหัสสถิติ', 'หน่วยตามรหัสสถิต', 'หน่วย'], {_ALL_BREAKDOWNS}, true, true),
    ('quantity', ['น้ำหนัก/ปริมาณสถิติ'], {_ALL_BREAKDOWNS}, false, false),
    ('value', ['มูลค่านำเข้าเงินบาท', 'มูลค่าส่งออกเงินบาท', 'มูลค่า'], {_ALL_BREAKDOWNS}, true, true),
    ('country', ['รหัสประเทศกำเนิด', 'รหัสประเทศปลายทาง', 'รหัสประเทศ'], ['country'], true, true),
    ('desc_th', ['คำอธิบายไทย'], ['country'], false, false),
    ('desc_en', ['คำอธิบาย'], ['country'], false, false),
    ('transport', ['ขนส่งโดยทาง', 'ประเภทการขนส่ง'], ['transport'], true, true),
    ('transport_name', ['คำอธิบายขนส่งโดยทาง', 'คำอธิบายประเภทการขนส่ง', 'คำอธิบาย'], ['transport'], true, true),
    ('port', ['ด่าน/สถานที่ตรวจปล่อย', 'ด่าน/สถานที่รับบรรทุก', 'ท่า/ด่านศุลกากร', 'ด่านศุลกากร'],
        ['port'], true, true),
    ('office', ['สำนัก/สำนักงานศุลกากร', 'สำนักงานศุลกากร'], ['port', 'office'], true, true)"""

HEADER_RESOLUTION = f"""
WITH fields(field_name, accepted, breakdowns, loose, is_required) AS (VALUES {_FIELD_ROWS}),
wanted AS (FROM ({DATA_FILES}) JOIN fields ON list_contains(breakdowns, breakdown)),
best AS (
    SELECT file_id, field_name, cell_no::INTEGER AS cell_no, header_name
    FROM wanted, unnest(accepted) WITH ORDINALITY a(name, preference),
         unnest(headers) WITH ORDINALITY h(header_name, cell_no)
    WHERE header_name = name OR (loose AND contains(lower(header_name), lower(name)))
    QUALIFY row_number() OVER (
        PARTITION BY file_id, field_name ORDER BY header_name <> name, preference, cell_no) = 1
)
SELECT file_id, field_name, cell_no, header_name, is_required,
       bool_and(cell_no IS NOT NULL OR NOT is_required) OVER (PARTITION BY file_id) AS header_ok
FROM wanted LEFT JOIN best USING (file_id, field_name)
"""

TYPED_LINES = f"""
WITH layouts AS (
    SELECT file_id, map_from_entries(list((field_name, cell_no))) AS place
    FROM ({HEADER_RESOLUTION}) WHERE header_ok GROUP BY file_id
), split AS MATERIALIZED (
    SELECT line_id, file_id, dataset_id, breakdown, trade_type, place, len(headers) AS width,
           {_split_cells_sql("line_text")} AS cells
    FROM customs_lines JOIN layouts USING (file_id) JOIN ({DATA_FILES}) USING (file_id)
), judged AS MATERIALIZED (
    SELECT *, {parse_integer("cells[place['year']]")} AS given_year,
           if(given_year > 2400, given_year - 543, given_year) AS y,
           if({trim("cells[place['month']]")} = '', 1, {parse_integer("cells[place['month']]")}) AS m,
           CASE WHEN len(cells) IS DISTINCT FROM width THEN 'shape'
                WHEN coalesce(y, 0) NOT BETWEEN 1900 AND 2400 THEN 'year'
                WHEN coalesce(m, 0) NOT BETWEEN 1 AND 12 THEN 'month' END AS reject_reason
    FROM split
)
SELECT line_id, file_id, reject_reason, dataset_id, breakdown, trade_type,
       make_date(y, m, 1) AS period_date, y AS period_year, m AS period_month,
       {pad_code("cells[place['hs']]", 8)} AS hs_code, {pad_code("cells[place['stat']]", 3)} AS stat_code,
       coalesce({clean("cells[place['unit']]", 10)}, '') AS unit_code,
       {number("replace(cells[place['quantity']], ',', '')", 18, 4)} AS quantity,
       coalesce({number("replace(cells[place['value']], ',', '')", 18, 2)}, 0) AS value_thb,
       coalesce({clean("cells[place['country']]", 10)}, 'UNKNOWN') AS country_code,
       {clean("cells[place['desc_th']]", 500)} AS desc_th,
       {clean("cells[place['desc_en']]", 500)} AS desc_en,
       coalesce({parse_integer("cells[place['transport']]")}, 0) AS transport_code,
       {clean("cells[place['transport_name']]", 100)} AS transport_name,
       coalesce({clean("cells[place['port']]", 255)}, 'ไม่ระบุ') AS port_name,
       {clean("cells[place['office']]", 50)} AS office_short_name,
       coalesce({clean("cells[place['office']]", 255)}, 'ไม่ระบุ') AS office_name
FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, file_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
"""

LINE_VALIDATION = f"""
SELECT line_id, file_id, reject_reason, period_date, hs_code, stat_code, unit_code, quantity,
       value_thb
FROM ({TYPED_LINES})
"""

# CTEs shared by the queries below.
_LOAD_CTES = f"""
typed AS MATERIALIZED ({TYPED_LINES}),
valid AS (FROM typed WHERE reject_reason IS NULL),
deliveries AS MATERIALIZED (
    SELECT d.*, sha256_hex,
           CASE WHEN file_id IN (SELECT file_id FROM ({HEADER_RESOLUTION}) WHERE NOT header_ok)
                    THEN 'FAILED'
                WHEN file_id NOT IN (SELECT file_id FROM valid) THEN 'EMPTY'
                WHEN first_file_id < file_id THEN 'SKIPPED' ELSE 'SUCCESS' END AS status
    FROM ({DATA_FILES}) d JOIN ({FILE_INVENTORY}) USING (file_id)
), own_months AS (
    SELECT file_id, dataset_id, period_date, count(*) AS line_count,
           count(*) OVER (PARTITION BY file_id) = 1 AS single
    FROM valid GROUP BY file_id, dataset_id, period_date
), covers AS MATERIALIZED (
    SELECT file_id, dataset_id, period_date, coalesce(line_count, 0) AS line_count
    FROM (SELECT DISTINCT file_id, dataset_id,
                 if(single, period_date, make_date(year(period_date), m, 1)) AS period_date
          FROM own_months, range(1, 13) months(m))
    LEFT JOIN own_months USING (file_id, dataset_id, period_date)
), successes AS (SELECT file_id FROM deliveries WHERE status = 'SUCCESS'),
loaded AS (FROM valid SEMI JOIN successes USING (file_id)),
owners AS (
    SELECT dataset_id, period_date, max(file_id) AS file_id
    FROM covers SEMI JOIN successes USING (file_id) GROUP BY ALL
), facts AS (FROM valid SEMI JOIN owners USING (file_id, period_date))
"""

DELIVERY_LOG = f"""
WITH {_LOAD_CTES}, figures AS (
    SELECT file_id, if(count(DISTINCT period_date) = 1, 'month', 'year') AS replace_scope,
           min(period_date) AS period_start, max(period_date) AS period_end,
           count(period_date) AS placed, count(reject_reason) AS rejected,
           count(*) FILTER (line_id IN (SELECT line_id FROM facts)) AS remaining,
           sum(value_thb) AS total
    FROM typed SEMI JOIN successes USING (file_id) GROUP BY file_id
)
SELECT file_id, dataset_id, trade_type, file_name, status, replace_scope, period_start, period_end,
       coalesce(placed, 0) AS rows_loaded, coalesce(rejected, 0) AS rows_rejected,
       coalesce(remaining, 0) AS rows_current, coalesce(total, 0)::DECIMAL(20, 2) AS total_value_thb
FROM deliveries LEFT JOIN figures USING (file_id)
"""


def _facts_sql(breakdown: str, columns: str) -> str:
    return f"""
    WITH {_LOAD_CTES}
    SELECT line_id, file_id, period_date, period_year, period_month, trade_type, {columns},
           hs_code, stat_code, unit_code, quantity, value_thb
    FROM facts WHERE breakdown = '{breakdown}'
    """


CURRENT_LINES = f"WITH {_LOAD_CTES} FROM facts"
TRADE_BY_COUNTRY = _facts_sql("country", "country_code")
TRADE_BY_TRANSPORT = _facts_sql("transport", "transport_code")
TRADE_BY_PORT = _facts_sql("port", "port_name, office_short_name")
TRADE_BY_OFFICE = _facts_sql("office", "office_name")

RESTATEMENT_OUTCOMES = f"""
WITH RECURSIVE {_LOAD_CTES}, first_load AS (
    FROM deliveries WHERE landed_at < '2026-08-01' AND status IN ('SUCCESS', 'SKIPPED')
    QUALIFY file_id = min(file_id) OVER (PARTITION BY dataset_id, file_name, sha256_hex)
), later AS (
    SELECT *, CASE WHEN NOT list_has_any(regexp_extract_all(coalesce(resource_name, ''), '[0-9]+'),
                       ['2567', '2568', '2569', '2570', '67', '68', '69', '70'])
                   THEN 'OUT_OF_WINDOW' WHEN status IN ('FAILED', 'EMPTY') THEN status END AS bar
    FROM deliveries WHERE landed_at >= '2026-08-01'
), queue AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, file_name ORDER BY file_id) AS turn
    FROM later WHERE bar IS NULL
), walk(dataset_id, file_name, turn, file_id, content, outcome) AS (
    SELECT dataset_id, file_name, 0::BIGINT, NULL::BIGINT, arg_max(f.sha256_hex, f.file_id), ''
    FROM queue LEFT JOIN first_load f USING (dataset_id, file_name) GROUP BY ALL
    UNION ALL
    SELECT dataset_id, file_name, q.turn, q.file_id, sha256_hex,
           if(content IS NULL, 'NEW', if(content = sha256_hex, 'UP_TO_DATE', 'RESTATED'))
    FROM walk w JOIN queue q USING (dataset_id, file_name) WHERE q.turn = w.turn + 1
), loads AS (
    SELECT file_id, 1 AS phase FROM first_load
    UNION ALL SELECT file_id, 2 FROM walk WHERE outcome IN ('NEW', 'RESTATED')
), effects AS (
    SELECT file_id, line_count, lag(line_count) OVER (
        PARTITION BY dataset_id, period_date ORDER BY phase, file_id) AS removed
    FROM covers JOIN loads USING (file_id)
)
SELECT file_id, l.dataset_id, l.file_name, coalesce(bar, w.outcome) AS outcome,
       coalesce(sum(line_count), 0)::BIGINT AS rows_loaded,
       coalesce(sum(removed), 0)::BIGINT AS rows_replaced
FROM later l LEFT JOIN walk w USING (file_id) LEFT JOIN effects USING (file_id) GROUP BY ALL
"""

STREAMED_CONTROL_TOTALS = f"""
WITH {_LOAD_CTES}, highest AS (
    SELECT dataset_id, period_date, max(file_id) AS file_id FROM covers GROUP BY ALL
)
SELECT dataset_id, period_date, file_id, count(*) AS fact_rows, {_sum_value_sql("true")} AS total_value_thb
FROM valid SEMI JOIN highest USING (file_id, period_date) GROUP BY ALL
"""

LATE_MEMBERS = f"""
WITH {_LOAD_CTES}
SELECT breakdown AS dimension_name, transport_code::VARCHAR AS member_name,
       coalesce(arg_max(transport_name, (file_id, line_id)), 'ไม่ระบุ') AS member_detail
FROM loaded WHERE breakdown = 'transport' AND transport_code > 0 GROUP BY ALL
UNION SELECT 'port', port_name, coalesce(office_short_name, '') FROM loaded WHERE breakdown = 'port'
UNION SELECT 'office', office_name, '' FROM loaded WHERE breakdown = 'office'
"""

DESCRIBED_CODES = f"""
WITH {_LOAD_CTES}, chosen AS (
    SELECT *, hs_code || stat_code AS code FROM loaded WHERE coalesce(desc_th, desc_en) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_id, code ORDER BY desc_th NULLS LAST, desc_en NULLS LAST, unit_code) = 1
)
SELECT code AS hs_11_code, hs_code AS hs_8_code, stat_code, code[:4] AS hs_4_code,
       code[:2] AS hs_2_code, arg_max(desc_th, file_id) AS desc_11_th,
       arg_max(desc_en, file_id) AS desc_11_en, first(desc_th ORDER BY file_id) AS desc_8_th,
       first(desc_en ORDER BY file_id) AS desc_8_en, arg_max(unit_code, file_id) AS unit_code
FROM chosen GROUP BY code, hs_code, stat_code
"""

_MASTER_TEXT_COLUMNS = ", ".join(
    f"{clean(name, 500)} AS {name}"
    for name in (
        "desc_11_th",
        "desc_11_en",
        "desc_8_th",
        "desc_8_en",
        "desc_4_en",
        "desc_2_en",
    )
)

REBUILT_CODES = f"""
WITH {_LOAD_CTES}, master AS (
    SELECT line_id, {pad_code("hs_11", 11)} AS hs_11_code, {pad_code("hs_8", 8)} AS hs_8_code,
           right(hs_11_code, 3) AS stat_code, {pad_code("hs_4", 4)} AS hs_4_code,
           {pad_code("hs_2", 2)} AS hs_2_code, {_MASTER_TEXT_COLUMNS}
    FROM tariff_master
), unlisted AS (
    SELECT hs_code, stat_code, min(unit_code) FILTER (unit_code <> '') AS unit_code FROM facts
    WHERE hs_code || stat_code NOT IN (SELECT hs_11_code FROM master) GROUP BY hs_code, stat_code
)
SELECT * EXCLUDE (line_id), NULL::VARCHAR AS unit_code, false AS backfilled
FROM (SELECT DISTINCT ON (hs_11_code) * FROM master ORDER BY line_id)
UNION ALL
SELECT hs_code || u.stat_code, hs_code, u.stat_code, coalesce(s.hs_4_code, hs_code[:4]),
       coalesce(s.hs_2_code, hs_code[:2]), s.desc_8_th, s.desc_8_en, s.desc_8_th, s.desc_8_en,
       if(s.line_id IS NULL, h.desc_4_en, s.desc_4_en),
       if(s.line_id IS NULL, c.desc_2_en, s.desc_2_en), unit_code, true
FROM unlisted u
LEFT JOIN (SELECT DISTINCT ON (hs_8_code) * FROM master ORDER BY line_id) s ON s.hs_8_code = hs_code
LEFT JOIN (SELECT DISTINCT ON (hs_4_code) * FROM master ORDER BY line_id) h
    ON h.hs_4_code = hs_code[:4]
LEFT JOIN (SELECT DISTINCT ON (hs_2_code) * FROM master ORDER BY line_id) c
    ON c.hs_2_code = hs_code[:2]
"""

COUNTRIES = f"""
WITH sheet AS (SELECT line_id, {clean_machine_text("COLUMNS(* EXCLUDE (line_id))")} FROM country_sheet),
listed AS (
    SELECT DISTINCT ON (country_code) upper(alpha_2) AS country_code, upper(alpha_3) AS alpha_3,
           {parse_integer("numeric_text")} AS numeric_code,
           coalesce(iso_name, cia_name, country_code) AS country_name, cia_name AS country_name_cia,
           cia_region AS region_cia, iso_region, iso_sub_region, iso_intermediate_region, iso_3166_2
    FROM sheet WHERE alpha_2 IS NOT NULL ORDER BY line_id
)
FROM listed
UNION ALL
SELECT 'UNKNOWN', 'UNK', NULL, 'Unknown Country / Region', 'Unknown Country', 'OTHER',
       'Other / Unspecified', 'Other / Unspecified', NULL, NULL
WHERE NOT EXISTS (FROM listed WHERE country_code = 'UNKNOWN')
"""

FACT_TOTALS = f"""
WITH {_LOAD_CTES}
SELECT breakdown, count(line_id) AS total_rows, min(period_year) AS min_year,
       max(period_year) AS max_year, {_sum_value_sql("trade_type = 'IMPORT'")} AS total_import_thb,
       {_sum_value_sql("trade_type = 'EXPORT'")} AS total_export_thb
FROM (VALUES ('country'), ('transport'), ('port'), ('office')) kinds(breakdown)
LEFT JOIN facts USING (breakdown) GROUP BY breakdown
"""

DATASET_STATUS = f"""
SELECT dataset_id, trade_type, count(*) FILTER (status = 'SUCCESS') AS files_loaded,
       count(*) FILTER (status = 'FAILED') AS files_failed,
       count(*) FILTER (status = 'SKIPPED') AS files_skipped,
       count(*) FILTER (status = 'EMPTY') AS files_empty, sum(rows_loaded)::BIGINT AS total_rows,
       sum(rows_current)::BIGINT AS current_rows,
       sum(total_value_thb)::DECIMAL(30, 2) AS total_value_thb,
       arg_max(file_name, file_id) FILTER (status = 'SUCCESS') AS last_file_name,
       arg_max(landed_at, file_id) FILTER (status = 'SUCCESS') AS last_landed_at
FROM ({DELIVERY_LOG}) JOIN customs_files USING (file_id, dataset_id) GROUP BY dataset_id, trade_type
"""

TOP_EXPORTS = f"""
WITH totals AS (
    SELECT hs_code, {_sum_value_sql("true")} AS total_fob_thb FROM ({TRADE_BY_COUNTRY})
    WHERE trade_type = 'EXPORT' GROUP BY hs_code
), texts AS (
    SELECT hs_8_code AS hs_code, arg_min(desc_8_th, hs_11_code) AS desc_th
    FROM ({REBUILT_CODES}) GROUP BY hs_8_code
)
SELECT row_number() OVER (ORDER BY total_fob_thb DESC, hs_code)::INTEGER AS rank_no, hs_code,
       desc_th, total_fob_thb
FROM totals LEFT JOIN texts USING (hs_code) QUALIFY rank_no <= 5
"""

TRADE_BALANCE = f"""
WITH yearly AS (
    SELECT period_year, upper(f.country_code) AS country_code,
           coalesce(c.country_name, upper(f.country_code)) AS country_name,
           coalesce(c.iso_region, 'Other / Unspecified') AS iso_region,
           {_sum_value_sql("trade_type = 'IMPORT'")} AS import_thb,
           {_sum_value_sql("trade_type = 'EXPORT'")} AS export_thb
    FROM ({TRADE_BY_COUNTRY}) f LEFT JOIN ({COUNTRIES}) c ON c.country_code = upper(f.country_code)
    GROUP BY ALL
)
SELECT *, (export_thb - import_thb)::{_TOTAL_TYPE} AS balance_thb, row_number() OVER (
    PARTITION BY period_year, iso_region
    ORDER BY import_thb + export_thb DESC, country_code)::INTEGER AS region_rank
FROM yearly
"""

BREAKDOWN_RECONCILIATION = f"""
WITH {_LOAD_CTES}, sums AS (
    SELECT period_date, trade_type, hs_code,
           sum(value_thb) FILTER (breakdown = 'country')::{_TOTAL_TYPE} AS country_thb,
           sum(value_thb) FILTER (breakdown = 'transport')::{_TOTAL_TYPE} AS transport_thb,
           sum(value_thb) FILTER (breakdown = 'port')::{_TOTAL_TYPE} AS port_thb,
           sum(value_thb) FILTER (breakdown = 'office')::{_TOTAL_TYPE} AS office_thb,
           count(DISTINCT breakdown) AS reporting
    FROM facts GROUP BY ALL
)
SELECT * EXCLUDE (reporting, totals), (list_max(totals) - list_min(totals))::{_TOTAL_TYPE} AS gap_thb,
       reporting = 4 AND gap_thb = 0 AS agrees
FROM (SELECT *, [coalesce(v, 0) FOR v IN [country_thb, transport_thb, port_thb, office_thb]]
                    AS totals FROM sums)
"""

RESTATEMENT_DIFF = f"""
WITH {_LOAD_CTES}, replacements AS (
    SELECT file_id, period_date, lag(file_id) OVER turns AS old_file_id
    FROM covers SEMI JOIN successes USING (file_id)
    WINDOW turns AS (PARTITION BY dataset_id, period_date ORDER BY file_id)
    QUALIFY lag(line_count) OVER turns > 0
), sums AS (
    SELECT file_id AS source, period_date, hs_code || stat_code AS hs_11_code, count(*) AS n,
           {_sum_value_sql("true")} AS total
    FROM valid GROUP BY ALL
)
SELECT file_id, period_date, hs_11_code, old_file_id, coalesce(o.n, 0) AS old_rows,
       coalesce(w.n, 0) AS new_rows, coalesce(o.total, 0) AS old_value_thb,
       coalesce(w.total, 0) AS new_value_thb,
       if(old_rows = 0, 'added', if(new_rows = 0, 'cancelled', 'revised')) AS change_kind
FROM (FROM replacements JOIN sums USING (period_date) WHERE source = old_file_id) o
FULL JOIN (FROM replacements JOIN sums USING (period_date) WHERE source = file_id) w
    USING (file_id, period_date, hs_11_code, old_file_id)
WHERE old_rows <> new_rows OR old_value_thb <> new_value_thb
"""
