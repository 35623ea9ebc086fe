"""Jobs that load, clean and report on the export facts."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import null_to_zero
from quayside.jobs import Report
from quayside.jobs.export_dimensions import (
    add_response_countries,
    add_late_arriving_codes,
)
from quayside.jobs.raw_csv import set_aside
from quayside.operators.attempts import (
    RESPONSE_ROW_ORDER,
    has_failed,
    summarize_attempts,
    with_default_response_metadata,
)
from quayside.operators.columns import union_all
from quayside.operators.integrity import load_coverage_aggs, total_coverage_aggs
from quayside.plans import export_reports, exports, tariff, trade_answers
from quayside.plans.trade_answers import EXPORT_RUN_KINDS, MEASURES, REQUEST_KEY
from quayside.scratch import frees_scratch, materialize
from quayside.sources.csv_files import write_csv
from quayside.sources.raw_files import land_csv
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import (
    AuditLogger,
    get_latest_entries,
    load_status,
    record_failures,
)
from quayside.warehouse.schemas import (
    COMPLETED_EXPORT_REQUESTS,
    EXPORT_COUNTRIES,
    EXPORT_LOG,
    FAILED_EXPORT_REQUESTS,
    FOOD_EXPORTS,
    REFRESH_STEPS,
    TARGET_GROUPS,
    TARIFF_CODES,
    TRADE_ATTEMPTS,
)
from quayside.warehouse.tables import utc_now

_ZERO_MEASURES = dict.fromkeys(MEASURES, 0)


def upsert_response_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    load_type: str,
    dates: DataFrame | None = None,
) -> None:
    """Upsert response facts, tagged with `load_type`. Missing measures default to 0 on insert.

    Within a load type, an older response never overwrites a newer one. Load types write different
    columns, so across types the last write wins regardless of fetch time. For `dates`, see `Table.upsert`.
    """
    tagged_facts = facts.withColumn("last_load", F.lit(load_type))
    warehouse[FOOD_EXPORTS].upsert(
        tagged_facts,
        dates,
        defaults=_ZERO_MEASURES,
        version=RESPONSE_ROW_ORDER,
        version_scope="last_load",
    )


@frees_scratch
def load_history(
    warehouse: Warehouse,
    history: DataFrame,
    source: str = "export_history",
    rejected_lines: int = 0,
) -> Report:
    """Upsert monthly measures from the long-format history, preserving year-to-date values.

    The load status is `PARTIAL` if any lines were rejected or any sums overflowed.
    """
    audit = AuditLogger(warehouse[EXPORT_LOG], "history_load")
    facts = materialize(exports.build_history_facts(history)).withColumn(
        "last_load", F.lit("history")
    )
    totals_by_date, totals_by_code = exports.compute_history_totals(facts)
    late_codes, _ = run_concurrently(
        warehouse.spark,
        lambda: add_late_arriving_codes(warehouse, totals_by_code),
        lambda: warehouse[FOOD_EXPORTS].upsert(
            with_default_response_metadata(facts),
            totals_by_date,
            defaults=_ZERO_MEASURES,
        ),
    )
    audit.record(
        totals_by_date.agg(
            *total_coverage_aggs(),
            null_to_zero(F.sum("overflowed_sums")).alias("overflowed_sums"),
        ),
        file_or_source=source,
        rejected_lines=rejected_lines,
        status=load_status(F.col("overflowed_sums") + rejected_lines),
    )
    yearly_summary = export_reports.summarize_by_year(warehouse[FOOD_EXPORTS].read())
    return {"added codes": late_codes, "years": yearly_summary}


@frees_scratch
def load_history_file(warehouse: Warehouse, path: str) -> Report:
    """Run `load_history` on the long-format CSV file."""
    file = land_csv(warehouse.spark, path, "export_history")
    return load_history(warehouse, file.rows, path, set_aside(warehouse, file))


@frees_scratch
def load_monthly(
    warehouse: Warehouse, responses: DataFrame, month: date | None = None
) -> DataFrame:
    """Load the target codes' monthly responses for `month` (default: all months) and return a scorecard."""
    targets = materialize(get_target_codes(warehouse))
    outcomes = _load_months(warehouse, responses, targets, month)
    return exports.build_scorecard(
        outcomes, targets, _read_requested_months(warehouse, outcomes)
    )


def get_target_codes(warehouse: Warehouse) -> DataFrame:
    """Return the codes requested by the monthly load, based on the stored tariff and product groups."""
    return tariff.select_target_codes(
        warehouse[TARIFF_CODES].read(), warehouse[TARGET_GROUPS].read()
    )


def get_next_month(warehouse: Warehouse) -> date:
    """Return the month after the latest loaded month, or `FIRST_MONTHLY_LOAD` if there are no facts."""
    next_month = F.add_months(truncate_to_month(F.max("export_date")), 1)
    (month,) = warehouse[FOOD_EXPORTS].read_last_period().agg(next_month).first()
    return month or exports.FIRST_MONTHLY_LOAD


@frees_scratch
def catch_up(warehouse: Warehouse, responses: DataFrame) -> Report:
    """Load consecutive months until one yields no facts.

    The job takes no period and keeps no state of its own, so a scheduler can simply rerun it. If an
    interrupted run wrote a month without logging it, that month is completed first.
    """
    targets = materialize(get_target_codes(warehouse))
    if unlogged_month := _find_unlogged_month(warehouse):
        _load_months(warehouse, responses, targets, unlogged_month)
    runs = []
    while True:
        outcome = _load_months(warehouse, responses, targets, get_next_month(warehouse))
        runs.append(
            outcome.select(
                F.lit(len(runs) + 1).alias("run_no"),
                "period_date",
                "rows_loaded",
                "value_thb",
                "failed_codes",
                "status",
                warehouse[FOOD_EXPORTS]
                .read()
                .agg(F.count("*"))
                .scalar()
                .alias("fact_rows_after"),
            )
        )
        if not outcome.first().rows_loaded:
            break
    monthly_summary = export_reports.summarize_by_month(warehouse[FOOD_EXPORTS].read())
    return {"runs": union_all(runs), "months": monthly_summary}


@frees_scratch
def backfill(
    warehouse: Warehouse,
    responses: DataFrame,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
    chapters: Iterable[int | str] = tariff.FOOD_CHAPTERS,
    resume: bool = True,
) -> None:
    """Load backfill responses, including year-to-date values. Empty `years` or `months` means all.

    A request is marked completed once its facts are written and logged. With `resume`, a completed
    request's responses are only read if they landed after it was completed.
    """
    audit = AuditLogger(warehouse[EXPORT_LOG], "backfill")
    in_scope = trade_answers.filter_by_run_kind(responses, "backfill")
    for date_part, values in ((F.year, years), (F.month, months)):
        if values:
            in_scope = in_scope.filter(date_part("period_date").isin(*values))
    codes = tariff.filter_by_chapters(warehouse[TARIFF_CODES].read(), chapters)
    completed = warehouse[COMPLETED_EXPORT_REQUESTS].read()
    in_scope = exports.filter_backfill_scope(in_scope, codes)
    if resume:
        is_unprocessed = F.coalesce(
            F.col("response_id") > F.col("last_response_id"), F.lit(True)
        )
        in_scope = in_scope.join(completed, REQUEST_KEY, "left").filter(is_unprocessed)
    validated_responses = materialize(trade_answers.ensure_validated(in_scope))
    facts, request_statuses = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            exports.build_full_facts(
                trade_answers.extract_response_rows(validated_responses)
            )
        ),
        lambda: materialize(
            exports.build_status_updates(validated_responses, completed)
        ),
    )
    _commit_full_responses(
        warehouse,
        audit,
        "backfill",
        validated_responses,
        facts,
        request_statuses,
        request_statuses,
    )


@frees_scratch
def retry_failed(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Load facts recovered by retries, clear resolved failures and report each request's outcome.

    Request status is derived from the stored attempts, so only new responses and due retries are parsed.
    """
    audit = AuditLogger(warehouse[EXPORT_LOG], "retry")
    record_attempts(
        warehouse, trade_answers.filter_by_run_kind(responses, *EXPORT_RUN_KINDS)
    )
    attempts = trade_answers.filter_by_run_kind(
        warehouse[TRADE_ATTEMPTS].read(), *EXPORT_RUN_KINDS
    )
    due_retries = materialize(exports.find_due_retries(attempts))
    retry_responses = trade_answers.filter_by_run_kind(responses, "retry").join(
        due_retries, REQUEST_KEY, "left_semi"
    )
    validated_responses = materialize(trade_answers.ensure_validated(retry_responses))
    facts, existing_facts = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            exports.build_full_facts(
                trade_answers.extract_response_rows(validated_responses)
            )
        ),
        lambda: _read_requested_months(warehouse, due_retries),
    )
    request_statuses = due_retries.withColumn(
        "status",
        F.when(F.col("outcome") == "RESOLVED", "RECOVERED").otherwise("FAILED"),
    )
    _commit_full_responses(
        warehouse,
        audit,
        "retry",
        validated_responses,
        facts,
        request_statuses,
        summarize_attempts(attempts, REQUEST_KEY),
    )
    return exports.build_retry_report(due_retries, facts, existing_facts)


@frees_scratch
def record_attempts(warehouse: Warehouse, responses: DataFrame) -> None:
    """Record the validation result of each export or import response. Recorded responses are not reparsed."""
    attempts = warehouse[TRADE_ATTEMPTS]
    if attempts.folders():
        new_ids = materialize(
            responses.select("response_id").join(
                attempts.read(), "response_id", "left_anti"
            )
        )
        # IDs increase as responses land, so this lower bound lets the scan skip files from earlier runs.
        (min_new_id,) = new_ids.agg(F.min("response_id")).first()
        responses = responses.filter(F.col("response_id") >= min_new_id).join(
            new_ids, "response_id", "left_semi"
        )
    attempts.append(trade_answers.ensure_validated(responses))


@frees_scratch
def refresh(
    warehouse: Warehouse, responses: DataFrame, history: DataFrame | str
) -> Report:
    """Run the full pipeline: monthly load, backfill, retry, history, cleanup and verification.

    `history` is a DataFrame of landed rows or the CSV file path. Later steps take precedence.
    Completed steps are checkpointed in the warehouse, so the next call resumes an interrupted run
    at the step where it stopped, and otherwise starts a new run.
    """

    @cache
    def get_validated_responses() -> DataFrame:
        """Parse the export responses once for all three loads, and only if one of them still has to run."""
        return materialize(
            trade_answers.judge(
                trade_answers.filter_by_run_kind(responses, *EXPORT_RUN_KINDS)
            )
        )

    steps = {
        "monthly": lambda: load_monthly(warehouse, get_validated_responses()),
        # Disable resume: the monthly load may have just overwritten facts from a completed request.
        "backfill": lambda: backfill(
            warehouse, get_validated_responses(), resume=False
        ),
        "retry": lambda: retry_failed(warehouse, get_validated_responses()),
        "history": partial(
            load_history_file if isinstance(history, str) else load_history,
            warehouse,
            history,
        ),
        "clean_up": partial(delete_zero_facts, warehouse),
    }
    checkpoint_table = warehouse[REFRESH_STEPS]
    completed_count = checkpoint_table.read().count()
    for step_no, name in enumerate(
        list(steps)[completed_count % len(steps) :], completed_count + 1
    ):
        steps[name]()
        entry = {
            "step_no": F.lit(step_no),
            "step": F.lit(name),
            "finished_at": utc_now(),
        }
        checkpoint_table.append(
            warehouse.spark.range(1, numPartitions=1).withColumns(entry)
        )
    return verify(warehouse)


@frees_scratch
def delete_zero_facts(warehouse: Warehouse) -> Report:
    """Delete zero-trade facts and compact the affected partitions."""
    audit = AuditLogger(warehouse[EXPORT_LOG], "zero_cleanup")
    table = warehouse[FOOD_EXPORTS]
    is_zero = exports.is_zero_fact()
    counts_by_date = materialize(
        table.read()
        .groupBy("export_date")
        .agg(
            F.count("*").alias("rows_before"),
            *load_coverage_aggs(F.when(is_zero, F.col("export_date"))),
        )
    )
    table.delete(is_zero, counts_by_date.filter(F.col("total_rows") > 0))
    counts = counts_by_date.agg(
        null_to_zero(F.sum("rows_before")).alias("rows_before"), *total_coverage_aggs()
    )
    audit.record(counts, file_or_source=FOOD_EXPORTS.name)
    return {
        "deleted": counts.withColumnRenamed("total_rows", "rows_deleted"),
        "years": export_reports.summarize_by_year(table.read()),
    }


def export_chapters(
    warehouse: Warehouse,
    path: str,
    chapters: Iterable[int | str] = tariff.PRODUCE_CHAPTERS,
) -> None:
    """Export the facts for `chapters` as one sorted CSV dataset, enriched with descriptions."""
    codes = tariff.filter_by_chapters(warehouse[TARIFF_CODES].read(), chapters)
    facts = warehouse[FOOD_EXPORTS].read()
    partners = warehouse[EXPORT_COUNTRIES].read()
    write_dataset(export_reports.build_chapter_dataset(facts, partners, codes), path)


def write_dataset(dataset: DataFrame, path: str) -> None:
    """Write a chapter dataset to a new folder, preserving row order across part files."""
    write_csv(dataset.withColumnRenamed("export_date", "Date"), path)


def verify(warehouse: Warehouse) -> Report:
    """The shape of the tariff, the stored months, open failures with their tally, and the latest loads."""
    codes = warehouse[TARIFF_CODES].read()
    facts = warehouse[FOOD_EXPORTS].read()
    failures = warehouse[FAILED_EXPORT_REQUESTS].read()
    return {
        "summary": export_reports.build_verification_summary(facts, codes),
        "hierarchy preview": tariff.preview_hierarchy(codes),
        "months": export_reports.summarize_by_month(facts),
        "open failures": failures,
        "failure total": failures.agg(F.count("*").alias("failures")),
        "failure tally": trade_answers.summarize_failures(
            failures.withColumn("is_good", F.lit(False))
        ),
        "latest loads": get_latest_entries(warehouse[EXPORT_LOG]),
    }


def _find_unlogged_month(warehouse: Warehouse) -> date | None:
    """Return the latest loaded month if its most recent monthly load has no audit log entry."""
    facts = (
        warehouse[FOOD_EXPORTS]
        .read_last_period()
        .filter(F.col("last_load") == "monthly")
    )
    month, loaded_at = facts.agg(F.max("export_date"), F.max("loaded_at")).first()
    if not month:
        return None
    is_month_entry = (F.col("dataset_name") == "monthly_load") & (
        F.col("period_start") == month
    )
    log_entries = warehouse[EXPORT_LOG].read().filter(is_month_entry)
    (logged_at,) = log_entries.agg(F.max("ingested_at")).first()
    return None if logged_at and logged_at >= loaded_at else month


@frees_scratch
def _load_months(
    warehouse: Warehouse, responses: DataFrame, targets: DataFrame, month: date | None
) -> DataFrame:
    audit = AuditLogger(warehouse[EXPORT_LOG], "monthly_load")
    in_scope = months = trade_answers.filter_by_run_kind(responses, "monthly")
    if month:
        in_scope = in_scope.filter(F.col("period_date") == month)
        months = warehouse.spark.range(1, numPartitions=1).select(
            F.lit(month).alias("period_date")
        )
    request_statuses, facts = exports.monthly_load(in_scope, targets)
    completed = warehouse[COMPLETED_EXPORT_REQUESTS].read_periods(months)
    outcomes = materialize(
        exports.summarize_monthly_outcomes(months, request_statuses, facts)
    )
    run_concurrently(
        warehouse.spark,
        # Commit failures first: once the facts are written, `catch_up` advances to the next month.
        lambda: record_failures(
            warehouse[FAILED_EXPORT_REQUESTS],
            exports.drop_status_regressions(request_statuses, completed),
        ),
        lambda: upsert_response_facts(
            warehouse, facts, "monthly", _get_loaded_dates(outcomes)
        ),
    )
    _log_monthly_loads(audit, outcomes.filter(F.col("status") != "NOT_PUBLISHED"))
    return outcomes


def _commit_full_responses(
    warehouse: Warehouse,
    audit: AuditLogger,
    load_type: str,
    validated_responses: DataFrame,
    facts: DataFrame,
    request_statuses: DataFrame,
    known_statuses: DataFrame,
) -> None:
    """Commit countries, facts, failures and the log, and only then mark successful requests as completed.

    `known_statuses` covers all requests to add to or clear from the failed requests table.
    """
    outcomes = materialize(
        exports.summarize_monthly_outcomes(request_statuses, request_statuses, facts)
    )
    run_concurrently(
        warehouse.spark,
        lambda: add_response_countries(
            warehouse, trade_answers.extract_country_rows(validated_responses)
        ),
        lambda: upsert_response_facts(
            warehouse, facts, load_type, _get_loaded_dates(outcomes)
        ),
        lambda: record_failures(warehouse[FAILED_EXPORT_REQUESTS], known_statuses),
    )
    run_concurrently(
        warehouse.spark,
        lambda: _log_monthly_loads(audit, outcomes),
        lambda: warehouse[COMPLETED_EXPORT_REQUESTS].upsert(
            request_statuses.filter(~has_failed())
        ),
    )


def _get_loaded_dates(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("rows_loaded") > 0).select(
        F.col("period_date").alias("export_date")
    )


def _read_requested_months(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    months = requests.withColumnRenamed("period_date", "export_date")
    return warehouse[FOOD_EXPORTS].read_periods(months)


def _log_monthly_loads(audit: AuditLogger, outcomes: DataFrame) -> None:
    audit.record(
        outcomes,
        file_or_source="trade_responses",
        period_start=F.col("period_date"),
        period_end=F.last_day("period_date"),
        total_rows=F.col("rows_loaded"),
        status=load_status(F.col("failed_codes")),
    )
