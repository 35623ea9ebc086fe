"""Queries on landed trade API responses and the import extract derived from them."""

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import run_concurrently
from quayside.jobs import customs, export_dimensions
from quayside.jobs.imports import extract
from quayside.plans import countries, exports, imports, tariff, trade_answers
from quayside.plans.trade_answers import (
    EXPORT_RUN_KINDS,
    MEASURES,
    REQUEST_KEY,
    judge,
    filter_by_run_kind,
)
from quayside.queries.tariff import build_master_codes
from quayside.queries.trial import open_sandbox, drop_audit_timestamps
from quayside.scratch import materialize
from quayside.sources.landing import Landing
from quayside.streaming.trade import watch_health
from quayside.warehouse.schemas import EXPORT_COUNTRIES, FETCH_HEALTH, IMPORT_ROWS


def trade_response_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful responses into typed per-country rows."""
    rows = trade_answers.extract_response_rows(
        judge(Landing(spark, data_dir).read("trade_responses"))
    )
    country_columns = ["country_code", "country_name_th", "country_name_en"]
    return rows.select(
        "response_id",
        "row_no",
        "run_kind",
        *REQUEST_KEY,
        *country_columns,
        *MEASURES,
        "unit_code"
    )


def trade_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of each request across all runs and retries."""
    return trade_answers.summarize_fetch_status(
        judge(Landing(spark, data_dir).read("trade_responses"))
    )


def export_failure_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed export responses by reason (top ten) and by month."""
    responses = filter_by_run_kind(
        Landing(spark, data_dir).read("trade_responses"), *EXPORT_RUN_KINDS
    )
    return trade_answers.summarize_failures(judge(responses))


def fetch_stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health monitor on the response stream and return its hourly failure metrics."""
    landing, warehouse = open_sandbox(spark, data_dir)
    watch_health(warehouse, landing.stream("trade_responses")).awaitTermination()
    return warehouse[FETCH_HEALTH].read()


def export_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending requests for the 2016-2017 backfill."""
    landing = Landing(spark, data_dir)
    return exports.backfill_plan(
        build_master_codes(landing), landing.read("trade_responses")
    )


def country_dim_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the export country dimension from responses and sync it with the customs mart."""
    landing, warehouse = open_sandbox(spark, data_dir)
    run_concurrently(
        spark,
        lambda: export_dimensions.add_response_countries(
            warehouse, _parse_country_rows(landing)
        ),
        lambda: customs.load_countries(warehouse, landing.read("country_sheet")),
    )
    export_dimensions.sync_countries(warehouse)
    return drop_audit_timestamps(warehouse[EXPORT_COUNTRIES])


def import_flat_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat CSV of imported vegetables, fruit and their preparations, and read it back."""
    landing, output = open_sandbox(spark, data_dir)
    extract(
        output,
        landing.read("trade_responses"),
        *build_country_and_produce_dims(landing)
    )
    return output[IMPORT_ROWS].read()


def import_pending_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending requests for the import extract."""
    landing = Landing(spark, data_dir)
    return imports.find_pending_import_requests(
        landing.read("trade_responses"), _build_produce_codes(landing)
    )


def build_country_and_produce_dims(landing: Landing) -> list[DataFrame]:
    """Build the export mart's country dimension and its codes for vegetables, fruit and their preparations."""

    def build_countries() -> DataFrame:
        response_countries = countries.extract_response_countries(
            _parse_country_rows(landing)
        )
        master_countries = countries.build_master_countries(
            landing.read("country_sheet")
        )
        return materialize(
            countries.merge_with_master(response_countries, master_countries)
        )

    return run_concurrently(
        landing.spark, build_countries, lambda: _build_produce_codes(landing)
    )


def _build_produce_codes(landing: Landing) -> DataFrame:
    return materialize(
        tariff.filter_by_chapters(build_master_codes(landing), tariff.PRODUCE_CHAPTERS)
    )


def _parse_country_rows(landing: Landing) -> DataFrame:
    responses = filter_by_run_kind(landing.read("trade_responses"), "backfill", "retry")
    return trade_answers.parse_country_rows(responses)
