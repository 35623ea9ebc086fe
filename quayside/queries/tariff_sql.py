"""DuckDB reference SQL for the tariff queries."""

from quayside.queries.text_sql import parse_date, non_blank, number, trim, zero_fill

FOOD_CHAPTERS = (
    "('07', '08', '10', '11', '15', '16', '18', '19', '20', '21', '22', '23', '35')"
)

ENTRIES = f"""
SELECT revision, digits, entry_id, (revision, entry_id) AS age,
       {zero_fill("hs_code", "digits")} AS code, parent_hs_code,
       {non_blank("description_th")} AS th, {non_blank("description_en")} AS en,
       {non_blank("unit_code")} AS unit_code, {non_blank("unit_name")} AS unit_name
FROM tariff_revisions WHERE code IS NOT NULL
"""

LEVEL_DESCRIPTIONS = f"""
SELECT digits, code, arg_max(th, age) AS th, arg_max(en, age) AS en
FROM ({ENTRIES}) GROUP BY digits, code
"""

_PARENT_DESCRIPTION_JOINS = """
LEFT JOIN texts s ON s.digits = 8 AND s.code = hs_8_code
LEFT JOIN texts h ON h.digits = 4 AND h.code = hs_11_code[:4]
LEFT JOIN texts c ON c.digits = 2 AND c.code = hs_11_code[:2]"""

MASTER = f"""
WITH texts AS ({LEVEL_DESCRIPTIONS}), commodities AS (
    SELECT code AS hs_11_code, arg_max(th, age) AS th, arg_max(en, age) AS en,
           arg_max(coalesce({zero_fill("parent_hs_code", 8)}, code)[:8], age) AS hs_8_code,
           arg_max(unit_code, age) AS unit_code, arg_max(unit_name, age) AS unit_name,
           min(revision) AS first_seen_revision, max(revision) AS latest_revision,
           max(if(revision = 2022, 1, 0)) AS is_active_2022
    FROM ({ENTRIES}) WHERE digits = 11 GROUP BY code
)
SELECT hs_11_code, k.th AS hs_11_description_th, k.en AS hs_11_description_en,
       hs_8_code, s.th AS hs_8_description_th, s.en AS hs_8_description_en,
       hs_11_code[:4] AS hs_4_code, h.th AS hs_4_description_th, h.en AS hs_4_description_en,
       hs_11_code[:2] AS hs_2_code, c.th AS hs_2_description_th, c.en AS hs_2_description_en,
       unit_code, unit_name, first_seen_revision, latest_revision, is_active_2022
FROM commodities k {_PARENT_DESCRIPTION_JOINS}
"""

HIERARCHY_PREVIEW = f"""
SELECT hs_11_code, COLUMNS('_th$'), first_seen_revision, latest_revision, is_active_2022
FROM ({MASTER}) WHERE hs_2_code IN ('07', '10') ORDER BY hs_11_code LIMIT 3
"""

REVISION_CHANGES = f"""
WITH listed AS (
    SELECT DISTINCT ON (revision, code) * FROM ({ENTRIES}) WHERE digits = 11 ORDER BY entry_id DESC
)
SELECT code AS hs_11_code, step AS from_revision, step + 5 AS to_revision,
       CASE WHEN o.revision IS NULL THEN 'added' WHEN n.revision IS NULL THEN 'removed'
            WHEN o.unit_code <> n.unit_code THEN 'unit_changed'
            WHEN o.en <> n.en THEN 'reworded' END AS change_kind,
       o.en AS old_description, n.en AS new_description,
       o.unit_code AS old_unit, n.unit_code AS new_unit
FROM (SELECT *, revision AS step FROM listed) o
FULL JOIN (SELECT *, revision - 5 AS step FROM listed) n USING (code, step)
WHERE step IN (2007, 2012, 2017) AND change_kind IS NOT NULL
"""

ANCESTORS = f"""
WITH RECURSIVE nodes AS (
    SELECT DISTINCT ON (revision, code) revision, code,
           {zero_fill("parent_hs_code", "map([11, 8, 4], [8, 4, 2])[digits]")} AS parent
    FROM ({ENTRIES}) ORDER BY entry_id DESC
), chains(revision, chain) AS (
    SELECT revision, [code] FROM nodes
    UNION ALL
    SELECT c.revision, list_append(chain, parent)
    FROM chains c JOIN nodes n ON n.revision = c.revision AND n.code = chain[-1]
    WHERE parent IS NOT NULL AND NOT list_contains(chain, parent)
)
SELECT c.revision, chain[1] AS hs_code, chain[-1] AS ancestor_code,
       (len(chain) - 1)::INTEGER AS hops, n.code IS NOT NULL AS is_listed,
       starts_with(chain[1], chain[-1]) AS is_prefix
FROM chains c LEFT JOIN nodes n ON n.revision = c.revision AND n.code = chain[-1]
"""

TARGET_CODES = f"""
SELECT hs_11_code, f.hs_11_code IS NOT NULL AS by_chapter, g.hs_11_code IS NOT NULL AS by_group
FROM (FROM ({MASTER}) WHERE hs_2_code IN {FOOD_CHAPTERS} AND is_active_2022 = 1) f
FULL JOIN (SELECT DISTINCT hs_11_code FROM target_groups WHERE is_active = 1) g USING (hs_11_code)
"""

HISTORY_ROWS = f"""
WITH typed AS (
    SELECT {parse_date("date_text", "y-m-d")} AS export_date,
           upper({non_blank("country_code")}) AS country_code,
           {zero_fill("hs_11_code", 11)} AS hs_11_code, lower({trim("measure_name")}) AS measure,
           {number("value_text", 30, 16)} AS amount
    FROM export_history
)
SELECT *, CASE WHEN export_date IS NULL THEN 'bad_date'
               WHEN country_code || hs_11_code IS NULL THEN 'no_key'
               WHEN year(export_date) < 2018 OR coalesce(measure, '')
                   NOT IN ('quantity', 'value_usd', 'value_thb', 'value_baht') THEN 'out_of_scope'
               WHEN amount > 0 THEN 'loaded' ELSE 'bad_value' END AS outcome
FROM typed
"""

LATE_CODES = f"""
WITH texts AS ({LEVEL_DESCRIPTIONS}), late AS (
    SELECT hs_11_code, hs_11_code[:8] AS hs_8_code, count(*) AS history_rows
    FROM ({HISTORY_ROWS}) ANTI JOIN ({MASTER}) USING (hs_11_code)
    WHERE outcome = 'loaded' GROUP BY hs_11_code
)
SELECT hs_11_code, hs_8_code, hs_11_code[:4] AS hs_4_code, hs_11_code[:2] AS hs_2_code,
       coalesce(s.th, h.th, c.th) AS hs_11_description_th,
       coalesce(s.en, h.en, c.en) AS hs_11_description_en, 'KGM' AS unit_code, 'KG' AS unit_name,
       2017 AS first_seen_revision, 2022 AS latest_revision, 1 AS is_active_2022, history_rows
FROM late {_PARENT_DESCRIPTION_JOINS}
"""
