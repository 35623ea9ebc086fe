"""Build export facts from the long-format history file and from trade API responses."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import zero_pad
from quayside.functions.dates import parse_date
from quayside.functions.numbers import is_above_zero, null_to_zero, to_decimal
from quayside.functions.text import blank_to_null, lookup_value, trimmed
from quayside.operators.attempts import (
    RESPONSE_ROW_ORDER,
    ATTEMPT_ORDER,
    has_failed,
    summarize_attempts,
)
from quayside.operators.columns import union_all, with_columns_no_pushdown
from quayside.operators.dedup import last_per_key
from quayside.operators.integrity import load_coverage_aggs, with_membership_flag
from quayside.operators.reshape import pivot_sum
from quayside.plans import tariff, trade_answers
from quayside.plans.trade_answers import (
    MEASURES,
    MONTHLY_MEASURES,
    REQUEST_KEY,
    has_trade,
)
from quayside.scratch import materialize

KEY = ["export_date", "country_code", "hs_11_code"]
TOTAL_TYPE = "decimal(28,4)"
BILLION = 1_000_000_000

# The history file is authoritative from this date onward; earlier months come from the backfill.
HISTORY_START = date(2018, 1, 1)
BACKFILL_YEARS = (2016, 2017)
FIRST_MONTHLY_LOAD = date(2026, 8, 1)

_MEASURE_BY_NAME = {
    **{name: name for name in MONTHLY_MEASURES},
    "value_baht": "value_thb",
}
_STATUS_BY_COUNT_COLUMN = {
    "first_pass_codes": "OK",
    "recovered_codes": "RECOVERED",
    "failed_codes": "FAILED",
}
# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def parse_history(history: DataFrame) -> DataFrame:
    """Parse history rows into typed key, `measure` and `value` columns. Invalid values become null."""
    return with_columns_no_pushdown(
        history,
        export_date=parse_date("date_text", "y-m-d"),
        country_code=F.upper(blank_to_null("country_code")),
        hs_11_code=zero_pad("hs_11_code", 11),
        measure=lookup_value(F.lower(trimmed("measure_name")), _MEASURE_BY_NAME),
        # Same number of integer digits as a stored measure, but a much larger scale so only sums are rounded.
        value=to_decimal("value_text", 38, 24),
        is_positive=is_above_zero("value_text"),
    ).select(*KEY, "measure", "value", "is_positive")


def history_reject_rules() -> dict[str, Column]:
    """Return the reject conditions for parsed history rows, keyed by reason. The first match takes precedence."""
    return {
        "bad_date": F.col("export_date").isNull(),
        "no_key": F.col("country_code").isNull() | F.col("hs_11_code").isNull(),
        "out_of_scope": (F.col("export_date") < HISTORY_START)
        | F.col("measure").isNull(),
        "bad_value": F.col("value").isNull() | ~F.col("is_positive"),
    }


def select_valid_history(history: DataFrame) -> DataFrame:
    """Return the parsed history rows that match no reject rule."""
    rows = parse_history(history)
    for reject_condition in history_reject_rules().values():
        rows = rows.filter(~reject_condition)
    return rows


def build_history_facts(history: DataFrame) -> DataFrame:
    """Pivot valid history rows into summed monthly measures per key, with the input row count in `source_rows`."""
    return pivot_sum(
        select_valid_history(history), KEY, MONTHLY_MEASURES, "decimal(18,4)"
    )


def compute_history_totals(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute load coverage and counts per date and per code in one pass over `build_history_facts` output."""
    totals = materialize(
        facts.groupingSets(
            [["export_date"], ["hs_11_code"]], "export_date", "hs_11_code"
        ).agg(
            *load_coverage_aggs("export_date"),
            *(F.sum(name).alias(name) for name in ("source_rows", "overflowed_sums")),
        )
    )
    return totals.dropna(subset=["export_date"]), totals.dropna(subset=["hs_11_code"])


def profile_history(history: DataFrame) -> DataFrame:
    """Compute valid row counts and approximate distinct counts per year, shuffling HLL sketches instead of rows."""

    def estimate_distinct(*columns: str) -> Column:
        sketch = F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order; a merged one's does not.
        return F.hll_sketch_estimate(F.hll_union(sketch, sketch))

    return (
        select_valid_history(history)
        .groupBy(F.year("export_date").alias("export_year"))
        .agg(
            F.count("*").alias("measure_rows"),
            F.min("export_date").alias("first_date"),
            F.max("export_date").alias("last_date"),
            estimate_distinct("hs_11_code").alias("approx_codes"),
            estimate_distinct("country_code").alias("approx_countries"),
            estimate_distinct(*KEY).alias("approx_facts"),
        )
    )


def monthly_load(
    responses: DataFrame, target_codes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the request statuses for `target_codes` and the facts extracted from their responses.

    Each fact has only the monthly measures, taken from the latest row that records trade.
    """
    validated_responses = materialize(
        trade_answers.ensure_validated(
            responses.join(target_codes, "hs_11_code", "left_semi")
        )
    )
    trade_rows = trade_answers.extract_response_rows(validated_responses).filter(
        has_trade()
    )
    return summarize_attempts(validated_responses, REQUEST_KEY), materialize(
        _latest_per_key(trade_rows, MONTHLY_MEASURES)
    )


def build_full_facts(response_rows: DataFrame) -> DataFrame:
    """Return all six measures and the unit from the latest row per key, even if its measures are all zero."""
    return _latest_per_key(response_rows, [*MEASURES, "unit_code"])


def is_zero_fact() -> Column:
    """Return whether the monthly measures are all zero or all null."""
    quantity, usd, thb = map(F.col, MONTHLY_MEASURES)
    return ((quantity == 0) & (usd == 0) & (thb == 0)) | F.coalesce(
        quantity, usd, thb
    ).isNull()


def filter_backfill_scope(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the requests for master `codes` that were in force in the requested year."""
    validity_ranges = codes.select(
        "hs_11_code", "first_seen_revision", "latest_revision"
    )
    in_scope_requests = requests.join(validity_ranges, "hs_11_code").filter(
        _is_code_in_force()
    )
    return in_scope_requests.select(requests.columns)


def build_backfill_requests(
    codes: DataFrame,
    years: Iterable[int] = BACKFILL_YEARS,
    months: Iterable[int] = range(1, 13),
    chapters: Iterable[int | str] = tariff.FOOD_CHAPTERS,
) -> DataFrame:
    """Build one backfill request per month and master code in force at that time."""
    periods = sorted({date(year, month, 1) for year in years for month in months})
    return trade_answers.build_requests(
        tariff.filter_by_chapters(codes, chapters), periods
    ).filter(_is_code_in_force())


def backfill_plan(
    codes: DataFrame,
    responses: DataFrame,
    years: Sequence[int] = BACKFILL_YEARS,
    months: Sequence[int] = range(1, 13),
    chapters: Iterable[int | str] = tariff.FOOD_CHAPTERS,
) -> DataFrame:
    """Return the requests from `build_backfill_requests` that no export run has completed yet."""
    periods = [date(year, month, 1) for year in years for month in months]
    export_responses = trade_answers.filter_by_run_kind(
        responses, *trade_answers.EXPORT_RUN_KINDS
    ).filter(F.col("period_date").isin(periods))
    return trade_answers.find_pending_trade_requests(
        build_backfill_requests(codes, years, months, chapters), export_responses
    ).drop("error_msg")


def build_status_updates(
    validated_responses: DataFrame, completed_requests: DataFrame
) -> DataFrame:
    """Return each request's status and last response ID, filtered by `drop_status_regressions`."""
    return drop_status_regressions(
        summarize_attempts(
            validated_responses,
            REQUEST_KEY,
            F.max("response_id").alias("last_response_id"),
        ),
        completed_requests,
    )


def drop_status_regressions(
    request_statuses: DataFrame, completed_requests: DataFrame
) -> DataFrame:
    """Drop failed statuses for requests that another response has already completed."""
    flagged_statuses = with_membership_flag(
        request_statuses, completed_requests, REQUEST_KEY, "was_completed"
    )
    return flagged_statuses.filter(~(has_failed() & F.col("was_completed")))


def find_due_retries(validated_responses: DataFrame) -> DataFrame:
    """Return the requests whose backfill and monthly attempts all failed, with their retry outcome."""
    is_retry = F.col("run_kind") == "retry"
    is_success = F.col("is_good")
    last_error = F.max_by("error_msg", F.struct(*ATTEMPT_ORDER))
    return (
        validated_responses.groupBy(*REQUEST_KEY)
        .agg(
            F.bool_and(F.when(~is_retry, ~is_success)).alias("is_due"),
            F.count_if(~is_retry).alias("failures"),
            F.count_if(is_retry).alias("retries"),
            F.when(F.bool_or(is_success), "RESOLVED")
            .otherwise("STILL_FAILED")
            .alias("outcome"),
            F.when(~F.bool_or(is_success), last_error).alias("error_msg"),
            F.max("response_id").alias("last_response_id"),
        )
        .filter("is_due")
        .drop("is_due")
    )


def build_retry_report(
    due_retries: DataFrame, recovered_facts: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Report the inserts, updates and value per due request of upserting `recovered_facts` into `stored_facts`."""
    is_stored = F.col("is_stored")
    upsert_metrics = (
        with_membership_flag(recovered_facts, stored_facts, KEY, "is_stored")
        .groupBy(F.col("export_date").alias("period_date"), "hs_11_code")
        .agg(
            F.count_if(~is_stored).alias("rows_inserted"),
            F.count_if(is_stored).alias("rows_updated"),
            F.sum("value_thb").alias("value_thb"),
        )
    )
    return due_retries.join(upsert_metrics, REQUEST_KEY, "left").select(
        *REQUEST_KEY,
        "failures",
        "retries",
        "outcome",
        null_to_zero("rows_inserted").alias("rows_inserted"),
        null_to_zero("rows_updated").alias("rows_updated"),
        null_to_zero("value_thb", TOTAL_TYPE).alias("value_thb"),
        "error_msg",
    )


def summarize_monthly_outcomes(
    months: DataFrame, request_statuses: DataFrame, loaded_facts: DataFrame
) -> DataFrame:
    """Summarize request statuses and loaded facts for each `period_date` in `months`."""
    requested_months = months.select("period_date", F.lit(True).alias("is_asked"))
    requests = request_statuses.select("period_date", "status")
    facts = loaded_facts.select(
        F.col("export_date").alias("period_date"),
        "hs_11_code",
        "value_thb",
        F.lit(True).alias("is_fact"),
    )
    status = (
        F.when(F.col("failed_codes") > 0, "PARTIAL")
        .when(F.col("rows_loaded") > 0, "SUCCESS")
        .otherwise("NOT_PUBLISHED")
    )
    return (
        union_all(
            [
                requested_months,
                union_all([requests, facts]).dropna(subset=["period_date"]),
            ]
        )
        .groupBy("period_date")
        .agg(
            F.bool_or("is_asked").alias("is_asked"),
            *(
                F.count_if(F.col("status") == value).alias(name)
                for name, value in _STATUS_BY_COUNT_COLUMN.items()
            ),
            F.count_distinct("hs_11_code").alias("trading_codes"),
            F.count_if("is_fact").alias("rows_loaded"),
            F.sum("value_thb").alias("value_thb"),
        )
        .filter("is_asked")
        .drop("is_asked")
        .fillna(0)
        .withColumn("status", status)
    )


def build_scorecard(
    outcomes: DataFrame, target_codes: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Compare `summarize_monthly_outcomes` output with the target code count and each month's stored facts."""
    facts = stored_facts.withColumnRenamed("export_date", "period_date")
    stored_totals = (
        facts.join(outcomes, "period_date", "left_semi")
        .groupBy("period_date")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("hs_11_code").alias("stored_codes"),
            F.count_distinct("country_code").alias("stored_countries"),
            (F.sum("value_thb") / BILLION).cast("decimal(20,2)").alias("thb_billion"),
        )
    )
    target_count = F.col("target_codes")
    first_pass_count = F.col("first_pass_codes")
    success_count = first_pass_count + F.col("recovered_codes")
    return (
        outcomes.join(stored_totals, "period_date", "left")
        .fillna(0)
        .withColumn("target_codes", target_codes.agg(F.count("*")).scalar())
        .select(
            "period_date",
            target_count,
            *_STATUS_BY_COUNT_COLUMN,
            (target_count - success_count - F.col("failed_codes")).alias(
                "unasked_codes"
            ),
            "trading_codes",
            (success_count - F.col("trading_codes")).alias("zero_codes"),
            F.try_divide(100 * first_pass_count, target_count).alias("first_pass_pct"),
            *stored_totals.columns[1:],
            "status",
        )
    )


def _latest_per_key(response_rows: DataFrame, value_columns: list[str]) -> DataFrame:
    export_rows = response_rows.withColumnRenamed("period_date", "export_date")
    return last_per_key(
        export_rows.select(*KEY, *value_columns, *RESPONSE_ROW_ORDER),
        KEY,
        RESPONSE_ROW_ORDER,
    )


def _is_code_in_force() -> Column:
    return tariff.applies_in(F.year("period_date"))
