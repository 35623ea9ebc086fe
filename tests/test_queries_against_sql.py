"""Compare each query that has an exact result with its reference SQL, on supplied and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quayside.queries import (
    customs,
    customs_sql,
    export_loads,
    export_loads_sql,
    export_reports,
    export_reports_sql,
    fx,
    fx_sql,
    prices,
    prices_sql,
    tariff,
    tariff_sql,
    trade_answers,
    trade_answers_sql,
    upkeep,
    upkeep_sql,
)
from tests import awkward_tables
from tests.support import assert_same_rows, collect_rows, run_sql

SQL_BY_QUERY = {
    fx.fx_currency_dim: fx_sql.CURRENCIES,
    fx.fx_history_load: fx_sql.HISTORY_RATES,
    fx.fx_monthly_load: fx_sql.DAILY_RATES,
    fx.fx_unknown_currencies: fx_sql.UNKNOWN_CURRENCIES,
    fx.fx_stream_upsert: fx_sql.STREAMED_RATES,
    fx.fx_verify_report: fx_sql.VERIFICATION,
    fx.fx_currency_stats: fx_sql.CURRENCY_STATS,
    fx.fx_latest_rates: fx_sql.LATEST_RATES,
    fx.fx_monthly_mid_rates: fx_sql.MONTHLY_MID_RATES,
    fx.fx_calendar_rates: fx_sql.CALENDAR_RATES,
    prices.price_product_dim: prices_sql.PRODUCTS,
    prices.price_history_load: prices_sql.HISTORY_PRICES,
    prices.price_monthly_sync: prices_sql.SYNCED_PRICES,
    prices.price_stream_sync: prices_sql.STREAMED_PRICES,
    prices.price_fetch_status: prices_sql.FETCH_STATUS,
    prices.price_page_rows: prices_sql.PAGE_ROWS,
    prices.price_api_rows: prices_sql.API_ROWS,
    prices.price_portal_map: prices_sql.PORTAL_MAP,
    prices.price_request_plan: prices_sql.REQUEST_PLAN,
    prices.price_verify_report: prices_sql.VERIFICATION,
    prices.price_status_report: prices_sql.LARGEST_GROUPS,
    prices.price_latest_observations: prices_sql.LATEST_OBSERVATIONS,
    prices.price_group_index: prices_sql.GROUP_INDEX,
    prices.price_validity_periods: prices_sql.VALIDITY_PERIODS,
    customs.customs_resource_catalog: customs_sql.RESOURCE_CATALOG,
    customs.customs_file_inventory: customs_sql.FILE_INVENTORY,
    customs.customs_header_resolution: customs_sql.HEADER_RESOLUTION,
    customs.customs_line_validation: customs_sql.LINE_VALIDATION,
    customs.customs_ingest_all: customs_sql.DELIVERY_LOG,
    customs.customs_country_load: customs_sql.TRADE_BY_COUNTRY,
    customs.customs_transport_load: customs_sql.TRADE_BY_TRANSPORT,
    customs.customs_port_load: customs_sql.TRADE_BY_PORT,
    customs.customs_office_load: customs_sql.TRADE_BY_OFFICE,
    customs.customs_restatement_sync: customs_sql.RESTATEMENT_OUTCOMES,
    customs.customs_stream_restatement: customs_sql.STREAMED_CONTROL_TOTALS,
    customs.customs_late_members: customs_sql.LATE_MEMBERS,
    customs.customs_hs_dim_upsert: customs_sql.DESCRIBED_CODES,
    customs.customs_hs_dim_rebuild: customs_sql.REBUILT_CODES,
    customs.country_dim_load: customs_sql.COUNTRIES,
    customs.customs_verify_report: customs_sql.FACT_TOTALS,
    customs.customs_status_report: customs_sql.DATASET_STATUS,
    customs.customs_top_exports: customs_sql.TOP_EXPORTS,
    customs.customs_trade_balance: customs_sql.TRADE_BALANCE,
    customs.customs_breakdown_reconcile: customs_sql.BREAKDOWN_RECONCILIATION,
    customs.customs_restatement_diff: customs_sql.RESTATEMENT_DIFF,
    tariff.hs_master_build: tariff_sql.MASTER,
    tariff.hs_revision_changes: tariff_sql.REVISION_CHANGES,
    tariff.hs_ancestor_closure: tariff_sql.ANCESTORS,
    tariff.hs_hierarchy_preview: tariff_sql.HIERARCHY_PREVIEW,
    tariff.export_target_codes: tariff_sql.TARGET_CODES,
    tariff.export_late_hs_codes: tariff_sql.LATE_CODES,
    trade_answers.trade_response_rows: trade_answers_sql.RESPONSE_ROWS,
    trade_answers.trade_fetch_status: trade_answers_sql.FETCH_STATUS,
    trade_answers.export_failure_tally: trade_answers_sql.FAILURE_COUNTS,
    trade_answers.fetch_stream_health: trade_answers_sql.HOURLY_HEALTH,
    trade_answers.export_backfill_plan: trade_answers_sql.PENDING_BACKFILL,
    trade_answers.country_dim_sync: trade_answers_sql.SYNCED_COUNTRIES,
    trade_answers.import_flat_extract: trade_answers_sql.IMPORT_EXTRACT,
    trade_answers.import_pending_requests: trade_answers_sql.PENDING_IMPORTS,
    export_loads.export_history_load: export_loads_sql.FACTS_AFTER_HISTORY,
    export_loads.export_monthly_load: export_loads_sql.FACTS_AFTER_MONTHLY,
    export_loads.export_backfill_load: export_loads_sql.FACTS_AFTER_BACKFILL,
    export_loads.export_monthly_scorecard: export_loads_sql.MONTHLY_SCORECARD,
    export_loads.export_auto_catch_up: export_loads_sql.CATCH_UP_RUNS,
    export_loads.export_retry_failed: export_loads_sql.RETRY_OUTCOMES,
    export_loads.export_zero_cleanup: export_loads_sql.NONZERO_FACTS,
    export_loads.export_stream_resume: export_loads_sql.STREAMED_FACTS,
    export_reports.export_chapter_dataset: export_reports_sql.CHAPTER_DATASET,
    export_reports.export_group_views: export_reports_sql.GROUP_FACTS,
    export_reports.export_verify_report: export_reports_sql.VERIFICATION,
    export_reports.export_yearly_summary: export_reports_sql.YEARLY_SUMMARY,
    export_reports.export_monthly_breakdown: export_reports_sql.MONTHLY_BREAKDOWN,
    export_reports.export_hierarchy_rollup: export_reports_sql.HIERARCHY_ROLLUP,
    export_reports.export_group_growth: export_reports_sql.GROUP_GROWTH,
    export_reports.export_market_concentration: export_reports_sql.MARKET_CONCENTRATION,
    export_reports.food_trade_balance: export_reports_sql.FOOD_TRADE_BALANCE,
    export_reports.export_ytd_check: export_reports_sql.YEAR_TO_DATE_MISMATCHES,
    export_reports.export_implied_rate_check: export_reports_sql.IMPLIED_RATE_MISMATCHES,
    export_reports.export_unit_value_outliers: export_reports_sql.UNIT_VALUE_OUTLIERS,
    export_reports.export_customs_reconcile: export_reports_sql.CUSTOMS_RECONCILIATION,
    upkeep.warehouse_quality_report: upkeep_sql.QUALITY_CHECKS,
    prices.price_fetched_snapshot: prices_sql.FETCHED_SNAPSHOT,
    export_loads.export_warehouse_refresh: export_loads_sql.FACTS_AFTER_REFRESH,
    export_loads.export_catalog_publish: export_loads_sql.VIEW_TOTALS_BY_STAGE,
    upkeep.warehouse_period_report: upkeep_sql.MONTHLY_COVERAGE,
    upkeep.trade_work_list: upkeep_sql.OPEN_REQUESTS,
    upkeep.load_row_accounting: upkeep_sql.LINE_RECONCILIATION,
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(edge_case_dir, seed=1)
    return {"supplied": f"{data_root}/sf0.01", "awkward": str(edge_case_dir)}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases to a thread pool up front, since a single query leaves most cores idle."""

    def run_query(query, tables):
        result = query(spark.newSession(), folders[tables])
        return result.columns, collect_rows(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "awkward"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query, tables):
    expected_columns, expected_rows = run_sql(folders[tables], SQL_BY_QUERY[query])
    columns, rows = results[query, tables].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
