"""Parse and validate landed trade API responses. Each request covers one month of one commodity."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import format_month
from quayside.functions.numbers import to_decimal_half_even, remove_commas
from quayside.functions.text import (
    MACHINE_NULL_TOKENS,
    WHITE_SPACE,
    clean_text,
    lookup_value,
    null_to_empty,
)
from quayside.operators.attempts import (
    ATTEMPT_ORDER,
    failure_message,
    find_pending_requests,
    summarize_attempts,
)
from quayside.operators.columns import with_columns_no_pushdown
from quayside.operators.json_documents import explode_with_row_number, with_parsed_json
from quayside.scratch import materialize

REQUEST_KEY = ["period_date", "hs_11_code"]
FLOW_BY_RUN_KIND = {
    "backfill": "export",
    "monthly": "export",
    "retry": "export",
    "import": "import",
}
EXPORT_RUN_KINDS = [kind for kind, flow in FLOW_BY_RUN_KIND.items() if flow == "export"]

# Maps each measure to its response field; "acc" measures are year-to-date.
FIELD_BY_MEASURE = {
    "quantity": "quantity",
    "acc_quantity": "acc_quantity",
    "value_usd": "value_usd",
    "acc_value_usd": "acc_value_usd",
    "value_thb": "value_baht",
    "acc_value_thb": "acc_value_baht",
}
MEASURES = list(FIELD_BY_MEASURE)
MONTHLY_MEASURES = ["quantity", "value_usd", "value_thb"]

_COUNTRY_CODE_WIDTH = 10
_COUNTRY_NAME_FIELDS = ("country_name_th", "country_name_en")
_COUNTRY_FIELDS = ("country_code", *_COUNTRY_NAME_FIELDS)
_ALL_FIELDS = (*_COUNTRY_FIELDS, "unit_code", *FIELD_BY_MEASURE.values())
_LINEAGE_COLUMNS = [*ATTEMPT_ORDER, "run_kind", *REQUEST_KEY]


def filter_by_run_kind(responses: DataFrame, *run_kinds: str) -> DataFrame:
    """Filter responses to the given run kinds."""
    return responses.filter(F.col("run_kind").isin(*run_kinds))


def query_key() -> Column:
    """Format the request key as `YYYY-MM_code`."""
    return F.concat_ws("_", format_month("period_date"), "hs_11_code").alias(
        "query_key"
    )


def has_trade() -> Column:
    """Return whether any monthly measure is positive."""
    return F.greatest(*MONTHLY_MEASURES) > 0


def judge(responses: DataFrame, fields: Iterable[str] = _ALL_FIELDS) -> DataFrame:
    """Validate responses, deriving `is_good`, `error_msg` for failures and `elements` for valid ones.

    A valid response has status 200 and a body that is blank or valid JSON. Its elements are either
    a top-level array or nested under `data`.
    """
    is_http_ok = F.col("http_status").eqNullSafe(200)
    body = F.when(is_http_ok, F.col("body"))
    element_schema = ", ".join(f"{field}: string" for field in fields)
    parsed = with_parsed_json(
        responses, body, f"array<struct<{element_schema}>>", envelope="data"
    )
    is_blank = F.ltrim(null_to_empty("body"), F.lit(WHITE_SPACE)) == ""
    is_valid = is_http_ok & (F.col("is_json") | is_blank)
    return parsed.select(
        *_LINEAGE_COLUMNS,
        "http_status",
        is_valid.alias("is_good"),
        F.when(~is_valid, failure_message("Invalid JSON")).alias("error_msg"),
        F.col("document").alias("elements"),
    )


def ensure_validated(responses: DataFrame) -> DataFrame:
    """Validate raw responses with `judge`; return already validated responses unchanged."""
    return judge(responses) if "body" in responses.columns else responses


def extract_response_rows(validated: DataFrame) -> DataFrame:
    """Return one typed row per element with a country code. Non-numeric measures default to 0."""

    def parse_measure(measure: str) -> Column:
        number = remove_commas(f"element.{FIELD_BY_MEASURE[measure]}")
        return F.coalesce(to_decimal_half_even(number, 18, 4), F.lit(0))

    # Parsing all six measures in one projection would generate a method too long for the JIT compiler.
    monthly_cols = {measure: parse_measure(measure) for measure in MONTHLY_MEASURES}
    ytd_cols = {
        measure: parse_measure(measure)
        for measure in MEASURES
        if measure not in monthly_cols
    }
    rows = _extract_country_elements(validated, **monthly_cols)
    return rows.withColumns({**ytd_cols, "unit_code": _field_text("unit_code")}).drop(
        "element"
    )


def parse_country_rows(responses: DataFrame) -> DataFrame:
    """Parse only the country fields of `extract_response_rows`, which takes half the time."""
    return _extract_country_elements(judge(responses, _COUNTRY_FIELDS)).drop("element")


def extract_country_rows(validated: DataFrame) -> DataFrame:
    """Extract the same rows as `parse_country_rows` from already validated responses."""
    return _extract_country_elements(validated).drop("element")


def summarize_fetch_status(validated: DataFrame) -> DataFrame:
    """Summarize the status of each export and import request across all passes and retries."""
    attempts = validated.withColumn(
        "flow", lookup_value("run_kind", FLOW_BY_RUN_KIND)
    ).dropna(subset=["flow"])
    request_status = summarize_attempts(attempts, ["flow", *REQUEST_KEY])
    return request_status.select(
        "flow", *REQUEST_KEY, query_key(), *request_status.columns[3:]
    )


def build_requests(codes: DataFrame, months: Iterable[date]) -> DataFrame:
    """Build one request per code and month."""
    period_dates = F.split(F.lit(",".join(map(date.isoformat, months))), ",").try_cast(
        "array<date>"
    )
    return codes.withColumn("period_date", F.explode(F.array_compact(period_dates)))


def find_pending_trade_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that have no valid response in `responses`."""
    request_status = summarize_attempts(judge(responses), REQUEST_KEY)
    return find_pending_requests(
        requests.select(*REQUEST_KEY, query_key()), request_status, REQUEST_KEY
    )


def summarize_failures(validated: DataFrame, max_reasons: int = 10) -> DataFrame:
    """Count failed responses by month and by reason, keeping the top `max_reasons` reasons."""
    group_keys = F.create_map(
        F.lit("reason"), "error_msg", F.lit("month"), format_month("period_date")
    )
    failure_counts = (
        validated.filter(~F.col("is_good"))
        .select(F.explode(group_keys).alias("tally_kind", "tally_key"))
        .groupBy("tally_kind", "tally_key")
        .agg(F.count("*").alias("failures"))
    )
    counts = materialize(failure_counts)
    order = [F.desc("failures"), F.asc("tally_key")]
    is_reason = F.col("tally_kind") == "reason"
    summary = (
        counts.filter(is_reason)
        .orderBy(order)
        .limit(max_reasons)
        .union(counts.filter(~is_reason))
    )
    return summary.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy("tally_kind").orderBy(order))
    )


def compute_hourly_health(validated: DataFrame, alert_threshold: int = 10) -> DataFrame:
    """Count total, failed and rate-limited responses per run kind and clock hour (batch or streaming).

    An hour is flagged if it has at least `alert_threshold` failures and a failure rate above 50%.
    """
    response_count = F.col("responses")
    failure_count = F.col("failed_responses")
    hour_start = F.make_timestamp_ntz(
        *(part("fetched_at") for part in (F.year, F.month, F.dayofmonth, F.hour)),
        F.lit(0),
        F.lit(0),
    )
    return (
        validated.groupBy("run_kind", hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~F.col("is_good")).alias("failed_responses"),
            F.count_if(F.col("http_status").isin(403, 429)).alias("rate_limited"),
        )
        .withColumn("failure_share", failure_count / response_count)
        .withColumn(
            "is_alert",
            (failure_count >= alert_threshold) & (2 * failure_count > response_count),
        )
    )


def _extract_country_elements(validated: DataFrame, **extra_cols: Column) -> DataFrame:
    elements = explode_with_row_number(
        validated.select(*_LINEAGE_COLUMNS, "elements"), "elements"
    )
    code = F.upper(_field_text("country_code", _COUNTRY_CODE_WIDTH))
    country_rows = with_columns_no_pushdown(
        elements, country_code=code, **extra_cols
    ).dropna(subset=["country_code"])
    return country_rows.withColumns(
        {name: _field_text(name) for name in _COUNTRY_NAME_FIELDS}
    )


def _field_text(field: str, width: int | None = None) -> Column:
    return clean_text(f"element.{field}", width, MACHINE_NULL_TOKENS)
