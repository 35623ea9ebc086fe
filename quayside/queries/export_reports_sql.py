"""DuckDB SQL equivalents of the export datasets, reports and checks."""

from quayside.queries.customs_sql import TRADE_BY_COUNTRY
from quayside.queries.fx_sql import MONTHLY_MID_RATES
from quayside.queries.tariff_sql import FOOD_CHAPTERS, LEVEL_DESCRIPTIONS, MASTER
from quayside.queries.trade_answers_sql import (
    COUNTRY_ATTRIBUTES,
    IMPORT_EXTRACT,
    PRODUCE_CODES,
    SYNCED_COUNTRIES,
)

_YEAR = "year(export_date)::INTEGER AS export_year"
_MONTH = "month(export_date)::INTEGER AS export_month"
_TOTAL_TYPE = "DECIMAL(28, 4)"

CHAPTER_DATASET = f"""
SELECT export_date, {_YEAR}, {_MONTH}, country_code, {COUNTRY_ATTRIBUTES}, p.*,
       quantity, value_usd, value_thb
FROM export_facts JOIN ({SYNCED_COUNTRIES}) USING (country_code)
JOIN ({PRODUCE_CODES}) p USING (hs_11_code)
WHERE quantity > 0 OR value_usd > 0 OR value_thb > 0
"""

GROUP_FACTS = f"""
SELECT export_date, {_YEAR}, {_MONTH}, country_code, hs_11_code, group_key, group_name, quantity,
       value_usd, value_thb AS value_baht, unit_code
FROM export_facts JOIN target_groups USING (hs_11_code) WHERE is_active = 1
"""

VERIFICATION = f"""
SELECT count(*) AS total_codes, count(*) FILTER (is_active_2022 = 1) AS active_codes,
       total_codes - active_codes AS discontinued_codes, count(DISTINCT hs_2_code) AS chapters,
       count(DISTINCT hs_4_code) AS headings, count(DISTINCT hs_8_code) AS subheadings,
       (SELECT count(*) FROM export_facts) AS fact_rows
FROM ({MASTER})
"""

YEARLY_SUMMARY = f"""
SELECT {_YEAR}, count(*) AS fact_rows, count(DISTINCT hs_11_code) AS distinct_hs,
       count(DISTINCT country_code) AS distinct_countries,
       sum(value_thb) / 1e9 AS total_export_billion_thb,
       sum(value_usd) / 1e9 AS total_export_billion_usd
FROM export_facts GROUP BY ALL
"""

MONTHLY_BREAKDOWN = f"""
SELECT {_YEAR}, {_MONTH}, count(*) AS rows_count, count(DISTINCT hs_11_code) AS hs_count,
       count(DISTINCT country_code) AS country_count
FROM export_facts GROUP BY ALL
"""

HIERARCHY_ROLLUP = f"""
WITH nodes AS (
    SELECT {_YEAR}, hs_level, above, left(hs_11_code, hs_level) AS hs_code, count(*) AS fact_rows,
           sum(value_usd)::{_TOTAL_TYPE} AS value_usd, sum(value_thb)::{_TOTAL_TYPE} AS value_thb
    FROM export_facts, (VALUES (0, NULL), (2, 0), (4, 2), (8, 4), (11, 8)) l(hs_level, above)
    GROUP BY 1, 2, 3, 4
)
SELECT export_year, hs_level, hs_code, en AS description_en, fact_rows, value_usd, value_thb,
       if(hs_level = 0, NULL, value_usd / nullif(sum(value_usd) OVER (
           PARTITION BY export_year, hs_level, left(hs_code, above)), 0)) AS share_of_parent
FROM nodes LEFT JOIN ({LEVEL_DESCRIPTIONS}) ON digits = hs_level AND code = hs_code
"""

GROUP_GROWTH = f"""
WITH sums AS (
    SELECT group_key, date_trunc('month', export_date)::DATE AS summed, sum(value_usd) AS total
    FROM ({GROUP_FACTS}) GROUP BY ALL
), calendar AS (
    SELECT group_key, min(summed) AS first_month,
           unnest(generate_series(min(summed), max(summed), INTERVAL 1 MONTH))::DATE AS month_date
    FROM sums GROUP BY group_key
), pairs AS (
    SELECT *, date_diff('month', summed, month_date) AS ago FROM calendar JOIN sums USING (group_key)
)
SELECT group_key, month_date, sum(if(ago = 0, total, 0))::{_TOTAL_TYPE} AS value_usd,
       sum(if(ago BETWEEN 0 AND month(month_date) - 1, total, 0))::{_TOTAL_TYPE} AS ytd_usd,
       sum(if(ago BETWEEN 0 AND 11, total, 0))::{_TOTAL_TYPE} AS trailing_usd,
       if(date_diff('month', first_month, month_date) >= 12,
          sum(if(ago = 12, total, 0))::{_TOTAL_TYPE}, NULL) AS prior_year_usd,
       if(prior_year_usd > 0, value_usd / prior_year_usd, NULL) AS yoy_ratio
FROM pairs GROUP BY group_key, month_date, first_month
"""

MARKET_CONCENTRATION = f"""
WITH markets AS (
    SELECT {_YEAR}, hs_11_code, country_code, sum(value_usd) AS total
    FROM export_facts WHERE value_usd > 0 GROUP BY ALL
), shares AS (
    SELECT *, total / sum(total) OVER (PARTITION BY export_year, hs_11_code) AS part, row_number()
               OVER (PARTITION BY export_year, hs_11_code ORDER BY total DESC, country_code) AS place
    FROM markets
)
SELECT export_year, hs_11_code, sum(total)::{_TOTAL_TYPE} AS total_usd, count(*) AS markets,
       arg_min(country_code, place) AS top_country, max(part) AS top_share,
       sum(part) FILTER (place <= 3) AS top_three_share, sum(part * part) AS hhi
FROM shares GROUP BY ALL
"""

FOOD_TRADE_BALANCE = f"""
WITH exported AS (
    SELECT export_year AS trade_year, hs_4_code, country_code, count(*) AS n, sum(value_usd) AS usd
    FROM ({CHAPTER_DATASET}) GROUP BY ALL
), imported AS (
    SELECT period_year AS trade_year, hs_4_code, country_code, count(*) AS n, sum(value_usd) AS usd
    FROM ({IMPORT_EXTRACT}) GROUP BY ALL
)
SELECT trade_year, hs_4_code, country_code, coalesce(e.n, 0) AS export_rows,
       coalesce(i.n, 0) AS import_rows, coalesce(e.usd, 0)::{_TOTAL_TYPE} AS export_usd,
       coalesce(i.usd, 0)::{_TOTAL_TYPE} AS import_usd, (export_usd - import_usd)::{_TOTAL_TYPE} AS balance_usd
FROM exported e FULL JOIN imported i USING (trade_year, hs_4_code, country_code)
"""

YEAR_TO_DATE_MISMATCHES = f"""
SELECT f.export_date, country_code, hs_11_code, f.acc_quantity, f.acc_value_usd, f.acc_value_thb,
       sum(e.quantity)::{_TOTAL_TYPE} AS run_quantity, sum(e.value_usd)::{_TOTAL_TYPE} AS run_usd,
       sum(e.value_thb)::{_TOTAL_TYPE} AS run_thb, count(*) AS months_stored
FROM export_facts f JOIN export_facts e USING (country_code, hs_11_code)
WHERE year(e.export_date) = year(f.export_date) AND e.export_date <= f.export_date
  AND (f.acc_quantity <> 0 OR f.acc_value_usd <> 0 OR f.acc_value_thb <> 0)
GROUP BY ALL
HAVING f.acc_quantity <> run_quantity OR f.acc_value_usd <> run_usd OR f.acc_value_thb <> run_thb
"""

IMPLIED_RATE_MISMATCHES = f"""
SELECT export_date, country_code, hs_11_code, value_usd, value_thb, rate_month, avg_mid AS usd_rate,
       round(value_usd::DECIMAL(24, 4) * avg_mid, 4)::{_TOTAL_TYPE} AS expected_thb,
       value_thb / value_usd AS implied_rate
FROM export_facts
ASOF JOIN (FROM ({MONTHLY_MID_RATES}) WHERE currency_code = 'USD') ON export_date >= rate_month
WHERE value_usd > 0 AND value_thb > 0 AND abs(value_thb - expected_thb) > 0.05 * expected_thb
"""

UNIT_VALUE_OUTLIERS = """
WITH priced AS (
    SELECT export_date, country_code, hs_11_code, value_usd / quantity AS unit_value,
           median(unit_value) OVER peers AS median_unit_value, count(*) OVER peers AS peer_rows
    FROM export_facts WHERE quantity > 0 AND value_usd > 0
    WINDOW peers AS (PARTITION BY hs_11_code, year(export_date))
)
SELECT *, if(unit_value > median_unit_value, 'high', 'low') AS side FROM priced
WHERE peer_rows >= 5 AND unit_value NOT BETWEEN median_unit_value / 10 AND median_unit_value * 10
"""

CUSTOMS_RECONCILIATION = f"""
WITH ours AS (
    SELECT date_trunc('month', export_date)::DATE AS period_date, hs_11_code,
           sum(value_thb)::{_TOTAL_TYPE} AS warehouse_thb
    FROM export_facts GROUP BY ALL
), theirs AS (
    SELECT period_date, hs_code || stat_code AS hs_11_code, sum(value_thb)::{_TOTAL_TYPE} AS customs_thb
    FROM ({TRADE_BY_COUNTRY}) WHERE trade_type = 'EXPORT' GROUP BY ALL
)
SELECT *, (coalesce(warehouse_thb, 0) - coalesce(customs_thb, 0))::{_TOTAL_TYPE} AS gap_thb,
       CASE WHEN customs_thb IS NULL THEN 'only_warehouse'
            WHEN warehouse_thb IS NULL THEN 'only_customs'
            WHEN abs(gap_thb) <= 0.01 * abs(customs_thb) THEN 'agrees' ELSE 'differs' END AS verdict
FROM ours FULL JOIN theirs USING (period_date, hs_11_code)
WHERE hs_11_code[:2] IN {FOOD_CHAPTERS}
  AND period_date IN (SELECT period_date FROM ours INTERSECT SELECT period_date FROM theirs)
"""
