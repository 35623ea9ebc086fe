"""Table definitions for the warehouse, grouped by data mart."""

from quayside.warehouse.tables import TableSpec

_AUDIT_TIMESTAMPS = "created_at timestamp_ntz, updated_at timestamp_ntz"
# Lineage: the fact's source response row, if any, and the timestamp of the last load that included it.
_RESPONSE_LINEAGE = """
    fetched_at timestamp_ntz, response_id bigint, row_no int, loaded_at timestamp_ntz"""
_LOG_COLUMNS = """
    dataset_name string, file_or_source string, period_start date, period_end date,
    total_rows bigint, rejected_lines bigint, file_hash string, status string,
    duration_seconds decimal(10,2), ingested_at timestamp_ntz"""

# Raw CSV files

MALFORMED_LINES = TableSpec(
    "landing", "rejected_lines", "file_path string, line_no bigint, raw_text string"
)
LANDING_LOG = TableSpec("landing", "data_ingestion_log", _LOG_COLUMNS)

# Exchange rates

CURRENCIES = TableSpec(
    "fx",
    "dim_currency",
    f"""currency_code string, country_name string, currency_name string, unit_multiplier int,
    {_AUDIT_TIMESTAMPS}""",
    key=("currency_code",),
)
RATES = TableSpec(
    "fx",
    "fact_daily_exchange_rate",
    f"""rate_date date, currency_code string, buying_sight_bill decimal(12,4),
    buying_transfer decimal(12,4), selling decimal(12,4), is_monthly boolean, file_name string,
    line_id bigint, {_AUDIT_TIMESTAMPS}""",
    key=("rate_date", "currency_code"),
    period="rate_date",
    daily=True,
)
FX_LOG = TableSpec(
    "fx",
    "data_ingestion_log",
    f"{_LOG_COLUMNS}, lines_read bigint, dropped_rows bigint, unknown_rows bigint, unknown_codes string",
)
FX = (CURRENCIES, RATES, FX_LOG)

# Consumer prices

_PRODUCT_COLUMNS = """
    product_id string, product_name string, category_name string, group_name string,
    unit_name string"""
_PRICE_RANGE = (
    "price_min decimal(10,2), price_max decimal(10,2), price_avg decimal(10,2)"
)
_PRICE_REQUEST = "product_id string, from_date date, to_date date"

PRODUCTS = TableSpec(
    "prices",
    "dim_product",
    f"{_PRODUCT_COLUMNS}, {_AUDIT_TIMESTAMPS}",
    key=("product_id",),
)
DAILY_PRICES = TableSpec(
    "prices",
    "fact_daily_product_price",
    f"price_date date, product_id string, {_PRICE_RANGE}, {_RESPONSE_LINEAGE}, {_AUDIT_TIMESTAMPS}",
    key=("price_date", "product_id"),
    period="price_date",
    daily=True,
)
PRICE_LOG = TableSpec("prices", "data_ingestion_log", _LOG_COLUMNS)
PORTAL_MAP = TableSpec(
    "prices",
    "portal_product_map",
    """product_id string, product_name string, type_id int, category_name string, group_id string,
    group_name string""",
    file_format="json",
)
FETCHED_PRICES = TableSpec(
    "prices",
    "fetched_rows",
    f"""requested_id string, from_date date, to_date date, is_page boolean, price_date date,
    {_PRODUCT_COLUMNS}, {_PRICE_RANGE}""",
    period="from_date",
    daily=True,
)
PRICE_SNAPSHOTS = TableSpec(
    "prices",
    "fetched_snapshots",
    f"""snapshot_month date, date date, product_id string, product_name string, category_name string,
    group_name string, unit string, {_PRICE_RANGE}""",
    period="snapshot_month",
    file_format="csv",
)
FINISHED_PRICE_REQUESTS = TableSpec(
    "prices",
    "finished_requests",
    f"{_PRICE_REQUEST}, response_id bigint, last_response_id bigint",
    key=("product_id", "from_date", "to_date"),
    period="from_date",
    daily=True,
)
FAILED_PRICE_REQUESTS = TableSpec(
    "prices",
    "failed_requests",
    f"{_PRICE_REQUEST}, error_detail string",
    key=("product_id", "from_date", "to_date"),
    file_format="csv",
)
FAILED_PRICE_RESPONSES = TableSpec(
    "prices",
    "failed_responses",
    f"""response_id bigint, fetched_at timestamp_ntz, endpoint string, {_PRICE_REQUEST},
    error_msg string""",
)
PRICES = (
    PRODUCTS,
    DAILY_PRICES,
    PRICE_LOG,
    PORTAL_MAP,
    FETCHED_PRICES,
    FINISHED_PRICE_REQUESTS,
    FAILED_PRICE_REQUESTS,
    FAILED_PRICE_RESPONSES,
)

# Customs trade

_COUNTRY_CODES = (
    "country_code string, alpha_3 string, numeric_code int, country_name string"
)
_COUNTRY_REGIONS = """
    country_name_cia string, region_cia string, iso_region string, iso_sub_region string,
    iso_intermediate_region string, iso_3166_2 string"""
_BREAKDOWN_COLUMNS = {
    "country": "country_code string",
    "transport": "transport_code int",
    "port": "port_name string, office_short_name string",
    "office": "office_name string",
}

CUSTOMS_CODES = TableSpec(
    "customs",
    "dim_hs_code",
    f"""hs_11_code string, hs_8_code string, stat_code string, hs_4_code string, hs_2_code string,
    desc_11_th string, desc_11_en string, desc_8_th string, desc_8_en string, desc_4_en string,
    desc_2_en string, unit_code string, backfilled boolean, {_AUDIT_TIMESTAMPS}""",
    key=("hs_11_code",),
)
CUSTOMS_COUNTRIES = TableSpec(
    "customs",
    "dim_country",
    f"{_COUNTRY_CODES}, {_COUNTRY_REGIONS}, {_AUDIT_TIMESTAMPS}",
    key=("country_code",),
)
TRANSPORT_TYPES = TableSpec(
    "customs",
    "dim_transport_type",
    f"transport_code int, transport_name_th string, {_AUDIT_TIMESTAMPS}",
    key=("transport_code",),
)
PORTS = TableSpec(
    "customs",
    "dim_customs_port",
    f"port_name string, office_short_name string, {_AUDIT_TIMESTAMPS}",
    key=("port_name", "office_short_name"),
)
OFFICES = TableSpec(
    "customs",
    "dim_customs_office",
    f"office_name string, {_AUDIT_TIMESTAMPS}",
    key=("office_name",),
)
TRADE_FACTS_BY_BREAKDOWN = {
    breakdown: TableSpec(
        "customs",
        f"fact_trade_by_{breakdown}",
        f"""line_id bigint, file_id bigint, period_date date, period_year int, period_month int,
        trade_type string, {columns}, hs_code string, stat_code string, unit_code string,
        quantity decimal(18,4), value_thb decimal(18,2)""",
        period="period_date",
        split_by=("trade_type",),
    )
    for breakdown, columns in _BREAKDOWN_COLUMNS.items()
}
CONTROL_TOTALS = TableSpec(
    "customs",
    "monthly_control_totals",
    """dataset_id string, period_date date, file_id bigint, fact_rows bigint,
    total_value_thb decimal(28,2)""",
    key=("dataset_id", "period_date"),
)
DELIVERED_MONTHS = TableSpec(
    "customs",
    "streamed_delivery_months",
    "file_id bigint, dataset_id string, period_date date",
    key=("file_id", "period_date"),
)
REJECTED_LINES = TableSpec(
    "customs",
    "rejected_lines",
    "file_id bigint, line_id bigint, reject_reason string, line_text string",
)
CUSTOMS_LOG = TableSpec(
    "customs",
    "data_ingestion_log",
    """file_id bigint, dataset_id string, trade_type string, file_name string, status string,
    replace_scope string, period_start date, period_end date, rows_loaded bigint,
    rows_rejected bigint, total_value_thb decimal(20,2), file_hash string, hash_kind string,
    message string, landed_at timestamp_ntz, ingested_at timestamp_ntz""",
)
CUSTOMS_DIMENSIONS = (CUSTOMS_CODES, CUSTOMS_COUNTRIES, TRANSPORT_TYPES, PORTS, OFFICES)
CUSTOMS = (
    *CUSTOMS_DIMENSIONS,
    *TRADE_FACTS_BY_BREAKDOWN.values(),
    CONTROL_TOTALS,
    DELIVERED_MONTHS,
    REJECTED_LINES,
    CUSTOMS_LOG,
)

# Food exports

_COMMODITY_COLUMNS = """
    hs_11_code string, hs_11_description_th string, hs_11_description_en string,
    hs_8_code string, hs_8_description_th string, hs_8_description_en string,
    hs_4_code string, hs_4_description_th string, hs_4_description_en string,
    hs_2_code string, hs_2_description_th string, hs_2_description_en string,
    unit_code string, unit_name string"""
_TRADE_REQUEST = "period_date date, hs_11_code string"

TARIFF_MASTER_CSV = TableSpec(
    "exports",
    "hs11_code_master",
    f"{_COMMODITY_COLUMNS}, first_seen_revision int, latest_revision int, is_active_2022 int",
    file_format="csv",
)
COUNTRY_MASTER_CSV = TableSpec(
    "exports",
    "country_master",
    f"{_COUNTRY_CODES}, country_name_th string, country_name_en string, {_COUNTRY_REGIONS}",
    file_format="csv",
)
TARIFF_CODES = TableSpec(
    "exports",
    "dim_hs11_code",
    f"{TARIFF_MASTER_CSV.columns}, {_AUDIT_TIMESTAMPS}",
    key=("hs_11_code",),
)
TARIFF_LEVELS = TableSpec(
    "exports",
    "dim_hs_level",
    "digits int, hs_code string, description_th string, description_en string",
    key=("digits", "hs_code"),
)
EXPORT_COUNTRIES = TableSpec(
    "exports",
    "dim_country",
    f"{COUNTRY_MASTER_CSV.columns}, {_AUDIT_TIMESTAMPS}",
    key=("country_code",),
)
TARGET_GROUPS = TableSpec(
    "exports",
    "cfg_target_hs_codes",
    f"hs_11_code string, group_key string, group_name string, is_active int, {_AUDIT_TIMESTAMPS}",
    key=("hs_11_code", "group_key"),
)
FOOD_EXPORTS = TableSpec(
    "exports",
    "fact_food_export",
    f"""export_date date, country_code string, hs_11_code string, quantity decimal(18,4),
    acc_quantity decimal(18,4), value_usd decimal(18,4), acc_value_usd decimal(18,4),
    value_thb decimal(18,4), acc_value_thb decimal(18,4), unit_code string, last_load string,
    {_RESPONSE_LINEAGE}, {_AUDIT_TIMESTAMPS}""",
    key=("export_date", "country_code", "hs_11_code"),
    period="export_date",
)
EXPORT_LOG = TableSpec(
    "exports", "data_ingestion_log", f"{_LOG_COLUMNS}, overflowed_sums bigint"
)
REFRESH_STEPS = TableSpec(
    "exports", "refresh_steps", "step_no bigint, step string, finished_at timestamp_ntz"
)
TRADE_ATTEMPTS = TableSpec(
    "exports",
    "request_attempts",
    f"""response_id bigint, fetched_at timestamp_ntz, run_kind string, {_TRADE_REQUEST},
    is_good boolean, error_msg string""",
    key=("response_id",),
)
COMPLETED_EXPORT_REQUESTS = TableSpec(
    "exports",
    "completed_requests",
    f"{_TRADE_REQUEST}, last_response_id bigint",
    key=("period_date", "hs_11_code"),
    period="period_date",
)
FAILED_EXPORT_REQUESTS = TableSpec(
    "exports",
    "failed_requests",
    f"{_TRADE_REQUEST}, error_msg string",
    key=("period_date", "hs_11_code"),
    file_format="csv",
)
FAILED_EXPORT_RESPONSES = TableSpec(
    "exports",
    "failed_responses",
    f"""response_id bigint, fetched_at timestamp_ntz, run_kind string, {_TRADE_REQUEST},
    error_msg string""",
)
FETCH_HEALTH = TableSpec(
    "exports",
    "hourly_fetch_health",
    """run_kind string, hour_start timestamp_ntz, responses bigint, failed_responses bigint,
    rate_limited bigint, failure_share double, is_alert boolean""",
    key=("run_kind", "hour_start"),
)
EXPORTS = (
    TARIFF_CODES,
    TARIFF_LEVELS,
    EXPORT_COUNTRIES,
    TARGET_GROUPS,
    FOOD_EXPORTS,
    EXPORT_LOG,
    TARIFF_MASTER_CSV,
    COUNTRY_MASTER_CSV,
    COMPLETED_EXPORT_REQUESTS,
    FAILED_EXPORT_REQUESTS,
    FAILED_EXPORT_RESPONSES,
    TRADE_ATTEMPTS,
    REFRESH_STEPS,
    FETCH_HEALTH,
)

ALL_MARTS = (MALFORMED_LINES, LANDING_LOG, *FX, *PRICES, *CUSTOMS, *EXPORTS)

# Pending fetcher requests (written to a separate output location)

WORK_LIST = TableSpec(
    "fetcher",
    "work_list",
    f"""flow string, {_TRADE_REQUEST}, work_kind string, query_key string, failed_attempts bigint,
    error_msg string""",
    file_format="csv",
)

# Import extract (written to a separate output location)

IMPORT_ROWS = TableSpec(
    "imports",
    "food_import",
    f"""response_id bigint, row_no int, period_date date, period_year int, period_month int,
    country_code string, country_name string, country_name_th string, country_name_en string,
    iso_region string, iso_sub_region string, region_cia string, {_COMMODITY_COLUMNS},
    quantity decimal(18,4), value_usd decimal(18,4), value_baht decimal(18,4)""",
    file_format="csv",
)
COMPLETED_IMPORT_REQUESTS = TableSpec(
    "imports", "completed_requests", _TRADE_REQUEST, key=("period_date", "hs_11_code")
)
FAILED_IMPORT_REQUESTS = TableSpec(
    "imports",
    "failed_requests",
    f"{_TRADE_REQUEST}, error_msg string",
    key=("period_date", "hs_11_code"),
    file_format="json",
)

# Staff

EMPLOYEES = TableSpec(
    "staff",
    "employees",
    "emp_no bigint, source_key bigint, emp_name string, hire_date date",
    key=("emp_no",),
)
SALARIES = TableSpec(
    "staff",
    "salaries",
    "emp_no bigint, from_date date, to_date date, salary bigint",
    key=("emp_no", "from_date"),
)
