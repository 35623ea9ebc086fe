"""DuckDB reference SQL for the queries that span all marts."""

from quayside.queries import (
    customs_sql,
    export_loads_sql,
    fx_sql,
    prices_sql,
    tariff_sql,
    trade_answers_sql,
)

QUALITY_CHECKS = f"""
WITH rates AS ({fx_sql.DAILY_RATES}), prices AS ({prices_sql.HISTORY_PRICES}),
trade AS ({customs_sql.TRADE_BY_COUNTRY}), checks(check_name, checked_rows, bad_rows) AS (
    SELECT 'fx_all_null', count(*),
           count(*) FILTER (coalesce(buying_sight_bill, buying_transfer, selling) IS NULL) FROM rates
    UNION ALL SELECT 'fx_orphans', count(*), count(*) FILTER (
        currency_code NOT IN (SELECT currency_code FROM ({fx_sql.CURRENCIES}))) FROM rates
    UNION ALL SELECT 'price_orphans', count(*), count(*) FILTER (
        product_id NOT IN (SELECT product_id FROM ({prices_sql.PRODUCTS}))) FROM prices
    UNION ALL SELECT 'price_inverted', count(*), count(*) FILTER (price_min > price_max) FROM prices
    UNION ALL SELECT 'customs_unmatched_codes', count(*), count(*) FILTER (hs_code || stat_code
        NOT IN (SELECT hs_8_code || stat_code FROM ({customs_sql.REBUILT_CODES}))) FROM trade
    UNION ALL SELECT 'customs_unknown_countries', count(*), count(*) FILTER (
        upper(country_code) NOT IN (SELECT country_code FROM ({customs_sql.COUNTRIES}))) FROM trade
    UNION ALL SELECT 'export_zero_rows', count(*), count(*) FILTER (
        quantity = 0 AND value_usd = 0 AND value_thb = 0) FROM export_facts
    UNION ALL SELECT 'export_orphan_codes', count(*), count(*) FILTER (
        hs_11_code NOT IN (SELECT hs_11_code FROM ({tariff_sql.MASTER}))) FROM export_facts
)
SELECT *, bad_rows = 0 AS passed FROM checks
"""

LINE_RECONCILIATION = f"""
WITH outcomes(source_name, outcome) AS (
    SELECT 'fx', CASE WHEN rate_date IS NULL THEN 'bad_date' WHEN currency_code IS NULL THEN 'no_key'
        WHEN kind IS NULL THEN 'out_of_scope' WHEN rate IS NULL THEN 'bad_value'
        WHEN count(rate) OVER (PARTITION BY rate_date, currency_code, kind ORDER BY line_id) > 1
        THEN 'superseded' ELSE 'loaded' END
    FROM ({fx_sql.LONG_LINES})
    UNION ALL
    SELECT 'price', CASE WHEN price_date IS NULL THEN 'bad_date' WHEN product_id IS NULL THEN 'no_key'
        WHEN line_id < max(line_id) OVER (PARTITION BY price_date, product_id)
        THEN 'superseded' ELSE 'loaded' END
    FROM ({prices_sql.HISTORY_LINES})
    UNION ALL
    SELECT 'export', outcome FROM ({tariff_sql.HISTORY_ROWS})
)
SELECT *, count(*) AS line_count FROM outcomes GROUP BY ALL
"""

MONTHLY_COVERAGE = f"""
WITH stored(fact_table, day, item, trade_type, value_thb) AS MATERIALIZED (
    SELECT 'fact_daily_exchange_rate', rate_date, currency_code, NULL, NULL FROM ({fx_sql.DAILY_RATES})
    UNION ALL
    SELECT 'fact_daily_product_price', price_date, product_id, NULL, NULL FROM ({prices_sql.HISTORY_PRICES})
    UNION ALL SELECT 'fact_food_export', export_date, hs_11_code, 'EXPORT', value_thb FROM export_facts
    UNION ALL SELECT 'fact_trade_by_' || breakdown, period_date, hs_code || stat_code, trade_type,
        value_thb::DECIMAL(20, 4)
    FROM ({customs_sql.CURRENT_LINES})
), names AS (
    SELECT 'fact_' || unnest(['daily_exchange_rate', 'daily_product_price', 'food_export', 'trade_by_country',
        'trade_by_transport', 'trade_by_port', 'trade_by_office']) AS fact_table
), grid AS (
    SELECT *, unnest(['2026-06-01', '2026-07-01', '2026-08-01']::DATE[]) AS month_date,
        if(fact_table LIKE '%daily%', NULL, 0) AS nothing
    FROM names
)
SELECT fact_table, month_date, count(day) AS fact_rows, count(DISTINCT item) AS item_count,
       min(day) AS first_date, max(day) AS last_date,
       coalesce(sum(value_thb) FILTER (trade_type = 'IMPORT'), nothing)::DECIMAL(30, 4) AS import_thb,
       coalesce(sum(value_thb) FILTER (trade_type = 'EXPORT'), nothing)::DECIMAL(30, 4) AS export_thb
FROM grid LEFT JOIN (SELECT *, date_trunc('month', day)::DATE AS month_date FROM stored)
    USING (fact_table, month_date)
GROUP BY fact_table, month_date, nothing
"""

OPEN_REQUESTS = f"""
WITH status AS MATERIALIZED ({trade_answers_sql.FETCH_STATUS}),
work(priority, work_kind, flow, period_date, hs_11_code) AS (
    SELECT 1, 'monthly', 'export', (
        SELECT coalesce(last_day(max(export_date)) + 1, DATE '2026-08-01')
        FROM ({export_loads_sql.FACTS_AFTER_MONTHLY})), hs_11_code
    FROM ({tariff_sql.TARGET_CODES})
    UNION ALL SELECT 2, 'retry', flow, period_date, hs_11_code
    FROM status WHERE flow = 'export' AND status.status = 'FAILED'
    UNION ALL SELECT 3, 'backfill', 'export', period_date, hs_11_code FROM ({trade_answers_sql.PENDING_BACKFILL})
    UNION ALL SELECT 4, 'import', 'import', period_date, hs_11_code FROM ({trade_answers_sql.PENDING_IMPORTS})
)
SELECT DISTINCT ON (flow, period_date, hs_11_code) flow, period_date, hs_11_code, work_kind,
       strftime(period_date, '%Y-%m') || '_' || hs_11_code AS query_key,
       coalesce(failed_attempts, 0) AS failed_attempts, error_msg
FROM work LEFT JOIN status USING (flow, period_date, hs_11_code) ORDER BY priority
"""
