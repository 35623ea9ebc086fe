"""DuckDB SQL equivalents of the export load queries."""

from quayside.queries.tariff_sql import HISTORY_ROWS, MASTER, TARGET_CODES
from quayside.queries.trade_answers_sql import (
    ATTEMPTS,
    ORDERED_ROWS,
    is_active_food_code,
)

_KEY = "export_date, country_code, hs_11_code"
_MONTHLY_MEASURES = ("quantity", "value_usd", "value_thb")
_VALUE_COLUMNS = (
    *(name for measure in _MONTHLY_MEASURES for name in (measure, f"acc_{measure}")),
    "unit_code",
)


def _upsert_sql(source_sql: str, update_columns: tuple[str, ...]) -> str:
    def build_column_expr(name: str) -> str:
        if name in update_columns:
            return f"if(n.hs_11_code IS NULL, o.{name}, n.{name}) AS {name}"
        return (
            "o.unit_code" if name == "unit_code" else f"coalesce(o.{name}, 0) AS {name}"
        )

    return f"""
    SELECT {_KEY}, {", ".join(map(build_column_expr, _VALUE_COLUMNS))},
           if(n.hs_11_code IS NULL, 'kept', if(o.hs_11_code IS NULL, 'inserted', 'updated'))
               AS row_action
    FROM export_facts o FULL JOIN ({source_sql}) n USING ({_KEY})
    """


def _latest_rows_sql(codes_sql: str, condition: str) -> str:
    return f"""
    SELECT DISTINCT ON ({_KEY}) period_date AS export_date, r.*
    FROM ({ORDERED_ROWS}) r JOIN ({codes_sql}) USING (hs_11_code) WHERE {condition}
    ORDER BY arrival DESC
    """


def _history_sum_sql(measure_names: str) -> str:
    return f"coalesce(TRY_CAST(sum(amount) FILTER (measure IN ({measure_names})) AS DECIMAL(18, 4)), 0)"


_HISTORY_SUMS = f"""
SELECT {_KEY}, {_history_sum_sql("'quantity'")} AS quantity, {_history_sum_sql("'value_usd'")} AS value_usd,
       {_history_sum_sql("'value_thb', 'value_baht'")} AS value_thb
FROM ({HISTORY_ROWS}) WHERE outcome = 'loaded' GROUP BY {_KEY}
"""

_MONTHLY_ROWS = _latest_rows_sql(TARGET_CODES, "run_kind = 'monthly' AND trades")
_BACKFILL_ROWS = _latest_rows_sql(
    MASTER, f"run_kind = 'backfill' AND {is_active_food_code('year(period_date)')}"
)

FACTS_AFTER_HISTORY = _upsert_sql(_HISTORY_SUMS, _MONTHLY_MEASURES)
FACTS_AFTER_MONTHLY = _upsert_sql(_MONTHLY_ROWS, _MONTHLY_MEASURES)
FACTS_AFTER_BACKFILL = _upsert_sql(_BACKFILL_ROWS, _VALUE_COLUMNS)

NONZERO_FACTS = (
    "FROM export_facts WHERE quantity <> 0 OR value_usd <> 0 OR value_thb <> 0"
)

STREAMED_FACTS = f"""
SELECT DISTINCT ON ({_KEY}) period_date AS export_date, country_code, hs_11_code,
       {", ".join(_VALUE_COLUMNS)}, response_id
FROM ({ORDERED_ROWS}) WHERE run_kind IN ('backfill', 'monthly', 'retry') ORDER BY arrival DESC
"""

_MONTHLY_LOAD_CTES = f"""
targets AS ({TARGET_CODES}), merged AS MATERIALIZED ({FACTS_AFTER_MONTHLY}),
requests AS MATERIALIZED (
    SELECT period_date AS asked, arg_min(good, turn) AS first_good, bool_or(good) AS any_good
    FROM ({ATTEMPTS}) SEMI JOIN targets USING (hs_11_code) WHERE run_kind = 'monthly'
    GROUP BY period_date, hs_11_code
)"""

MONTHLY_SCORECARD = f"""
WITH {_MONTHLY_LOAD_CTES}
SELECT period_date, target_codes, first_pass_codes, answered - first_pass_codes AS recovered_codes,
       asked_codes - answered AS failed_codes, target_codes - asked_codes AS unasked_codes,
       trading_codes, answered - trading_codes AS zero_codes,
       100 * first_pass_codes / nullif(target_codes, 0) AS first_pass_pct,
       stored_rows, stored_codes, stored_countries, thb_billion,
       if(failed_codes > 0, 'PARTIAL', if(trading_codes > 0, 'SUCCESS', 'NOT_PUBLISHED')) AS status
FROM (SELECT DISTINCT period_date FROM trade_responses WHERE run_kind = 'monthly'),
     (SELECT count(*) AS target_codes FROM targets),
     (SELECT count(*) AS asked_codes, count(*) FILTER (first_good) AS first_pass_codes,
             count(*) FILTER (any_good) AS answered
      FROM requests WHERE asked = period_date),
     (SELECT count(DISTINCT hs_11_code) FILTER (row_action <> 'kept') AS trading_codes,
             count(*) AS stored_rows, count(DISTINCT hs_11_code) AS stored_codes,
             count(DISTINCT country_code) AS stored_countries,
             round(coalesce(sum(value_thb), 0) * 0.000000001, 2)::DECIMAL(20, 2) AS thb_billion
      FROM merged WHERE export_date = period_date)
"""

CATCH_UP_RUNS = f"""
WITH RECURSIVE {_MONTHLY_LOAD_CTES}, runs(run_no, period_date) AS (
    SELECT 1, coalesce(last_day(max(export_date)) + 1, DATE '2026-08-01') FROM export_facts
    UNION ALL
    SELECT run_no + 1, last_day(period_date) + 1 FROM runs
    WHERE period_date IN (SELECT export_date FROM merged)
), loads AS (
    SELECT run_no, period_date, count(export_date) AS rows_loaded,
           coalesce(sum(value_thb), 0)::DECIMAL(28, 4) AS value_thb,
           (SELECT count(*) FROM requests WHERE asked = period_date AND NOT any_good)
               AS failed_codes
    FROM runs LEFT JOIN merged ON export_date = period_date GROUP BY run_no, period_date
)
SELECT *,
       if(failed_codes > 0, 'PARTIAL', if(rows_loaded > 0, 'SUCCESS', 'NOT_PUBLISHED')) AS status,
       (SELECT count(*) FROM export_facts) + sum(rows_loaded) OVER (ORDER BY run_no)::BIGINT
           AS fact_rows_after
FROM loads
"""

RETRY_OUTCOMES = f"""
WITH due AS (
    SELECT period_date, hs_11_code, count(*) FILTER (run_kind <> 'retry') AS failures,
           count(*) FILTER (run_kind = 'retry') AS retries, bool_or(good) AS resolved,
           arg_max(message, turn) AS message
    FROM ({ATTEMPTS}) WHERE flow = 'export' GROUP BY period_date, hs_11_code
    HAVING failures > 0 AND NOT bool_or(good AND run_kind <> 'retry')
), recovered AS (
    SELECT period_date, hs_11_code, country_code, arg_max(value_thb, arrival) AS baht
    FROM ({ORDERED_ROWS}) WHERE run_kind = 'retry' GROUP BY ALL
)
SELECT period_date, hs_11_code, failures, retries,
       if(resolved, 'RESOLVED', 'STILL_FAILED') AS outcome,
       count(baht) - count(created_at) AS rows_inserted, count(created_at) AS rows_updated,
       coalesce(sum(baht), 0)::DECIMAL(28, 4) AS value_thb, if(resolved, NULL, message) AS error_msg
FROM due LEFT JOIN recovered USING (period_date, hs_11_code)
LEFT JOIN (SELECT *, export_date AS period_date FROM export_facts)
    USING (period_date, hs_11_code, country_code)
GROUP BY ALL
"""


def _select_load_step(
    step_no: int, load_name: str, source_sql: str, columns: tuple[str, ...]
) -> str:
    return f"SELECT {step_no} AS step_no, '{load_name}' AS load, {_KEY}, {', '.join(columns)} FROM ({source_sql})"


_RETRIED_ROWS = f"""
SELECT DISTINCT ON ({_KEY}) period_date AS export_date, *
FROM ({ORDERED_ROWS}) SEMI JOIN ({RETRY_OUTCOMES}) USING (period_date, hs_11_code)
WHERE run_kind = 'retry' ORDER BY arrival DESC
"""

FACTS_AFTER_REFRESH = f"""
WITH delivered AS (
    {_select_load_step(0, "stored", "FROM export_facts", _VALUE_COLUMNS)}
    UNION ALL BY NAME {_select_load_step(1, "monthly", _MONTHLY_ROWS, _MONTHLY_MEASURES)}
    UNION ALL BY NAME {_select_load_step(2, "backfill", _BACKFILL_ROWS, _VALUE_COLUMNS)}
    UNION ALL BY NAME {_select_load_step(3, "retry", _RETRIED_ROWS, _VALUE_COLUMNS)}
    UNION ALL BY NAME {_select_load_step(4, "history", _HISTORY_SUMS, _MONTHLY_MEASURES)}
), latest AS (
    SELECT {_KEY},
        arg_max(quantity, step_no) AS quantity, coalesce(arg_max(acc_quantity, step_no), 0) AS acc_quantity,
        arg_max(value_usd, step_no) AS value_usd, coalesce(arg_max(acc_value_usd, step_no), 0) AS acc_value_usd,
        arg_max(value_thb, step_no) AS value_thb, coalesce(arg_max(acc_value_thb, step_no), 0) AS acc_value_thb,
        arg_max_null(unit_code, step_no) FILTER (acc_quantity IS NOT NULL) AS unit_code,
        arg_max(load, step_no) AS last_load
    FROM delivered GROUP BY {_KEY}
)
FROM latest WHERE quantity <> 0 OR value_usd <> 0 OR value_thb <> 0
"""

VIEW_TOTALS_BY_STAGE = f"""
WITH loaded AS MATERIALIZED ({FACTS_AFTER_MONTHLY}), seen AS (
    SELECT 1 AS stage_no, * FROM export_facts JOIN target_groups USING (hs_11_code) WHERE is_active = 1
    UNION ALL BY NAME
    SELECT 2 AS stage_no, * FROM loaded JOIN target_groups USING (hs_11_code) WHERE is_active = 1
    UNION ALL BY NAME
    SELECT 3 AS stage_no, * FROM loaded JOIN target_groups USING (hs_11_code) WHERE group_key <> 'tapioca'
)
SELECT stage_no, view_name, export_date, count(*) AS view_rows, count(DISTINCT hs_11_code) AS code_count,
       sum(value_usd)::DECIMAL(28, 4) AS value_usd, sum(value_thb)::DECIMAL(28, 4) AS value_baht
FROM seen JOIN (VALUES ('_all_target_groups'), ('_tapioca_group'), ('_coconut_juice_group')) views(view_name)
    ON view_name IN ('_all_target_groups', '_' || group_key || '_group')
GROUP BY ALL
"""
