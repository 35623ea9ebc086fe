"""DuckDB reference SQL for the consumer price queries."""

from quayside.queries.text_sql import (
    SPACE,
    clean,
    parse_date,
    normalize_digits,
    number,
    trim,
)


def _parse_price(expr: str) -> str:
    return number(expr, 10, 2)


def _parse_price_date(expr: str) -> str:
    date_part = f"split_part(split_part({trim(expr)}, 'T', 1), ' ', 1)"
    candidates = ", ".join(
        parse_date(date_part, fmt) for fmt in ("y-m-d", "d/m/y", "y/m/d", "d-m-y")
    )
    return f"coalesce({candidates})"


_PRODUCT_ID = f"upper({clean('product_id', 20)})"
_MEAN = "coalesce(round((price_min + price_max) * 0.5, 2), price_min, price_max)::DECIMAL(10, 2)"
_NORMALIZED_PRICE_RANGE = f"""
    if(price_min > price_max, price_max, price_min) AS price_min,
    if(price_min > price_max, price_min, price_max) AS price_max, {_MEAN} AS price_avg"""
_GROUP_COLUMNS = """
    coalesce(category_name, 'Other') AS category_name, coalesce(group_name, 'Other') AS group_name"""

PRODUCTS = f"""
WITH named AS (
    SELECT line_id, file_kind, {_PRODUCT_ID} AS id, {clean("product_name", 255)} AS product_name,
           {clean("category_name", 100)} AS category_name,
           {clean("group_name", 100)} AS group_name, {clean("unit_name", 50)} AS unit_name
    FROM price_lines
), firsts AS (
    SELECT * FROM named WHERE id IS NOT NULL AND product_name IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY id, file_kind)
)
SELECT id AS product_id, coalesce(h.product_name, m.product_name) AS product_name,
       coalesce(h.category_name, m.category_name) AS category_name,
       coalesce(h.group_name, m.group_name) AS group_name,
       coalesce(h.unit_name, m.unit_name) AS unit_name
FROM (FROM firsts WHERE file_kind = 'master') m
FULL JOIN (FROM firsts WHERE file_kind = 'history') h USING (id)
"""

HISTORY_LINES = f"""
SELECT line_id, {_parse_price_date("date_text")} AS price_date, {_PRODUCT_ID} AS product_id,
       {_parse_price("min_text")} AS price_min, {_parse_price("max_text")} AS price_max
FROM price_lines WHERE file_kind = 'history'
"""

HISTORY_PRICES = f"""
SELECT price_date, product_id, {_NORMALIZED_PRICE_RANGE}
FROM ({HISTORY_LINES}) WHERE price_date IS NOT NULL AND product_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY price_date, product_id)
"""

ATTEMPTS = """
SELECT *, coalesce(http_status = 200 AND CASE
              WHEN endpoint = 'page' THEN strlen(body) >= 100
              WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS good,
       row_number() OVER (ORDER BY fetched_at, response_id) AS turn
FROM price_responses
WHERE endpoint IN ('page', 'api') AND from_date IS NOT NULL AND to_date IS NOT NULL
"""

FETCH_STATUS = f"""
SELECT subject_id AS product_id, from_date, to_date, count(*) AS attempts,
       count(*) FILTER (NOT good) AS failed_attempts,
       if(arg_min(good, turn), 'OK', if(bool_or(good), 'RECOVERED', 'FAILED')) AS status,
       arg_max(response_id, turn) FILTER (good) AS response_id,
       arg_max(endpoint, turn) FILTER (good) AS endpoint,
       if(bool_or(good), NULL, arg_max(coalesce(error_text, CASE
           WHEN http_status IS NULL THEN 'No answer'
           WHEN http_status <> 200 THEN 'HTTP ' || http_status
           WHEN endpoint = 'page' THEN 'Page too short' ELSE 'Invalid JSON' END), turn))
           AS error_detail
FROM ({ATTEMPTS}) GROUP BY subject_id, from_date, to_date
"""

_CELL_TEXT = "regexp_replace(cell, '<[^>]*>', '', 'g')"
for _entity, _code in {"nbsp": 160, "lt": 60, "gt": 62, "quot": 34, "amp": 38}.items():
    _CELL_TEXT = f"replace({_CELL_TEXT}, '&{_entity};', chr({_code}))"

PAGE_ROWS = rf"""
WITH pages AS (
    SELECT response_id, subject_id, regexp_extract_all(body, '(?is)<tr\b[^>]*>(.*?)</tr>', 1) AS trs
    FROM ({ATTEMPTS}) WHERE good AND endpoint = 'page'
), split AS (
    SELECT response_id, subject_id, generate_subscripts(trs, 1) - 1 AS row_no, unnest(trs) AS tr
    FROM pages
), texts AS (
    SELECT *, [replace({trim(_CELL_TEXT)}, ',', '')
               FOR cell IN regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1)] AS cells
    FROM split WHERE row_no > 0
), pieces AS (
    SELECT *, regexp_split_to_array({normalize_digits(trim("cells[1]"))}, '{SPACE}+') AS piece
    FROM texts WHERE len(cells) >= 7
), typed AS (
    SELECT response_id, row_no::INTEGER AS row_no, subject_id AS product_id,
           try(make_date(piece[3]::INTEGER - 543, coalesce(list_position(
               string_split('ม.ค. ก.พ. มี.ค. เม.ย. พ.ค. มิ.ย. ก.ค. ส.ค. ก.ย. ต.ค. พ.ย. ธ.ค.', ' '),
               piece[2]), 9), piece[1]::INTEGER)) AS price_date,
           cells[2] AS category_name, cells[3] AS product_name, cells[4] AS unit_name,
           {_parse_price("cells[5]")} AS price_min, {_parse_price("cells[6]")} AS price_max,
           {_parse_price("cells[7]")} AS price_avg
    FROM pieces
    WHERE len(piece) = 3 AND piece[1] ~ '[0-9]{{1,2}}' AND piece[3] ~ '[0-9]{{4}}'
)
SELECT * REPLACE (coalesce(price_avg, {_MEAN}) AS price_avg) FROM typed WHERE price_date IS NOT NULL
"""

API_ROWS = f"""
WITH documents AS MATERIALIZED (FROM ({ATTEMPTS}) WHERE good AND endpoint = 'api'),
elements AS (
    SELECT *, generate_subscripts(body -> '$.price_list[*]', 1) AS row_no,
           unnest(body -> '$.price_list[*]') AS element
    FROM documents
)
SELECT response_id, row_no::INTEGER AS row_no,
       coalesce(body ->> 'product_id', subject_id) AS product_id,
       coalesce(body ->> 'product_name', '') AS product_name,
       coalesce(body ->> 'category_name', '') AS category_name,
       coalesce(body ->> 'group_name', '') AS group_name, coalesce(body ->> 'unit', '') AS unit_name,
       {_parse_price_date("(element ->> 'date')")} AS price_date,
       {_parse_price("(element ->> 'price_min')")} AS price_min,
       {_parse_price("(element ->> 'price_max')")} AS price_max
FROM elements
"""


def _select_latest_prices(responses: str) -> str:
    return f"""
    WITH fetched AS (
        SELECT response_id, row_no, price_date, {_PRODUCT_ID} AS id, price_min, price_max
        FROM (FROM ({PAGE_ROWS}) UNION ALL BY NAME FROM ({API_ROWS}))
        WHERE response_id IN (SELECT response_id FROM {responses})
    )
    SELECT price_date, id AS product_id, {_NORMALIZED_PRICE_RANGE}, response_id
    FROM fetched JOIN price_responses USING (response_id)
    WHERE id IS NOT NULL AND price_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY price_date, id ORDER BY fetched_at DESC, response_id DESC, row_no DESC) = 1
    """


STREAMED_PRICES = _select_latest_prices("price_responses")

SYNCED_PRICES = f"""
WITH stored AS ({HISTORY_PRICES}), answered AS ({_select_latest_prices(f"({FETCH_STATUS})")})
SELECT a.* EXCLUDE (response_id), if(s.product_id IS NULL, 'inserted', 'updated') AS row_action
FROM answered a LEFT JOIN stored s USING (price_date, product_id)
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN answered USING (price_date, product_id)
"""

PORTAL_MAP = """
WITH lists AS MATERIALIZED (FROM price_responses WHERE http_status = 200 AND json_valid(body)),
listings AS (
    SELECT endpoint, subject_id, unnest(body -> '$[*]') AS element,
           (fetched_at, response_id, generate_subscripts(body -> '$[*]', 1)) AS turn
    FROM lists
), product_groups AS (
    SELECT element ->> 'group_id' AS group_id, element ->> 'group_name' AS group_name,
           if(subject_id = '1', 1, 2) AS type_id
    FROM listings WHERE endpoint = 'groups' AND subject_id IN ('1', '2')
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY turn DESC) = 1
)
SELECT element ->> 'product_id' AS product_id, element ->> 'product_name' AS product_name, type_id,
       if(type_id = 1, 'ขายปลีก', 'ขายส่ง') AS category_name, group_id, group_name
FROM listings JOIN product_groups ON subject_id = group_id
WHERE endpoint = 'products' AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY turn DESC) = 1
"""

FETCHED_SNAPSHOT = f"""
WITH portal AS ({PORTAL_MAP}), pages AS (
    SELECT p.* REPLACE (
        coalesce(nullif(p.product_name, ''), m.product_name) AS product_name,
        coalesce(nullif(p.category_name, ''), m.category_name,
                 if(p.product_id LIKE 'P%', 'ขายปลีก', 'ขายส่ง')) AS category_name)
    FROM ({PAGE_ROWS}) p LEFT JOIN portal m ON m.product_id = p.product_id
)
SELECT DISTINCT date_trunc('month', from_date)::DATE AS snapshot_month, price_date,
       nullif(product_id, '') AS product_id,
       nullif(product_name, '') AS product_name, nullif(category_name, '') AS category_name,
       nullif(group_name, '') AS group_name, nullif(unit_name, '') AS unit_name,
       price_min, price_max, price_avg
FROM (FROM pages UNION ALL BY NAME FROM ({API_ROWS}))
JOIN (SELECT response_id, from_date FROM ({FETCH_STATUS})) USING (response_id)
"""

REQUEST_PLAN = f"""
WITH portal AS ({PORTAL_MAP}),
asked AS (FROM ({FETCH_STATUS}) WHERE from_date = '2026-08-01' AND to_date = '2026-08-31')
SELECT product_id, DATE '2026-08-01' AS from_date, DATE '2026-08-31' AS to_date,
       coalesce(m.type_id, if(product_id LIKE 'P%', 1, 2)) AS type_id,
       coalesce(m.group_id, left(product_id, 3) || '000') AS group_id,
       m.group_id IS NOT NULL AS is_mapped, '01/08/2569' AS from_text, '31/08/2569' AS to_text,
       status IS NOT NULL AS failed_before
FROM ({PRODUCTS}) LEFT JOIN portal m USING (product_id) LEFT JOIN asked USING (product_id)
WHERE coalesce(status, 'FAILED') = 'FAILED'
"""

VERIFICATION = f"""
WITH products AS ({PRODUCTS})
SELECT (SELECT count(*) FROM products) AS product_count, count(*) AS fact_rows,
       count(DISTINCT price_date) AS date_count, count(DISTINCT product_id) AS active_products,
       min(price_date) AS first_date, max(price_date) AS last_date,
       count(*) - count(product_name) AS orphan_rows,
       count(*) FILTER (price_min > price_max) AS inverted_rows,
       orphan_rows = 0 AND inverted_rows = 0 AS passed
FROM ({HISTORY_PRICES}) LEFT JOIN products USING (product_id)
"""

LARGEST_GROUPS = f"""
WITH sizes AS (
    SELECT category_name, group_name, count(*) AS total_products, row_number() OVER (
        ORDER BY count(*) DESC, category_name NULLS LAST, group_name NULLS LAST) AS place
    FROM ({PRODUCTS}) GROUP BY category_name, group_name
)
SELECT place::INTEGER AS rank_no, {_GROUP_COLUMNS}, total_products FROM sizes WHERE place <= 10
"""

LATEST_OBSERVATIONS = f"""
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY price_date DESC)::INTEGER AS rank_no,
       price_date, product_name, category_name, group_name, unit_name,
       price_min, price_max, price_avg
FROM ({HISTORY_PRICES}) JOIN ({PRODUCTS}) USING (product_id) QUALIFY rank_no <= 5
"""

GROUPED_PRICES = f"""
SELECT {_GROUP_COLUMNS}, product_id, product_name IS NOT NULL AS is_known, price_date, price_avg
FROM ({HISTORY_PRICES}) LEFT JOIN ({PRODUCTS}) USING (product_id) WHERE price_avg IS NOT NULL
"""

GROUP_INDEX = f"""
WITH monthly AS (
    SELECT category_name, group_name, product_id,
           date_trunc('month', price_date)::DATE AS month_date, avg(price_avg) AS price
    FROM ({GROUPED_PRICES}) WHERE is_known AND price_avg > 0 GROUP BY ALL
), links AS (
    SELECT m.category_name, m.group_name, m.month_date, count(*) AS priced_products,
           count(p.price) AS matched_products, coalesce(geomean(m.price / p.price), 1) AS link_ratio
    FROM monthly m LEFT JOIN monthly p
        ON p.product_id = m.product_id AND p.month_date + INTERVAL 1 MONTH = m.month_date
    GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (
    PARTITION BY category_name, group_name ORDER BY month_date) AS price_index
FROM links
"""

VALIDITY_PERIODS = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price_date) - row_number() OVER (
        PARTITION BY product_id, price_min, price_max ORDER BY price_date) AS island
    FROM ({HISTORY_PRICES}) WHERE price_avg IS NOT NULL
)
SELECT product_id, min(price_date) AS valid_from,
       lead(min(price_date), 1, DATE '9999-01-01')
           OVER (PARTITION BY product_id ORDER BY min(price_date)) AS valid_to,
       max(price_date) AS last_seen, count(*) AS observations, price_min, price_max
FROM islands GROUP BY product_id, price_min, price_max, island
"""
