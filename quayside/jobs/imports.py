"""Restartable extract job for import data."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import run_concurrently
from quayside.operators.attempts import has_failed, summarize_attempts
from quayside.plans import imports, tariff, trade_answers
from quayside.plans.trade_answers import REQUEST_KEY
from quayside.scratch import frees_scratch, materialize
from quayside.sources.raw_files import read_typed_csv
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import record_failures
from quayside.warehouse.schemas import (
    COMPLETED_IMPORT_REQUESTS,
    COUNTRY_MASTER_CSV,
    FAILED_IMPORT_REQUESTS,
    IMPORT_ROWS,
    TARIFF_MASTER_CSV,
)


@frees_scratch
def extract(
    output: Warehouse,
    responses: DataFrame,
    partners: DataFrame,
    master: DataFrame,
    chapters: Iterable[int | str] = tariff.PRODUCE_CHAPTERS,
    period: tuple[date, date] = imports.PERIOD,
) -> None:
    """Append the response rows of requests that are not yet completed to the flat CSV in `output`.

    The batch ID is the version of the completed requests table at the start of the run. If the run
    stops before recording its completed requests, the restart reuses the ID and overwrites the batch.
    """
    completed = output[COMPLETED_IMPORT_REQUESTS]
    codes = materialize(tariff.filter_by_chapters(master, chapters))
    pending = imports.filter_in_scope(responses, codes, period).join(
        completed.read(), REQUEST_KEY, "left_anti"
    )
    validated_responses = materialize(trade_answers.judge(pending))
    request_statuses = summarize_attempts(validated_responses, REQUEST_KEY)
    batch_id = f"{completed.version():06d}"
    run_concurrently(
        output.spark,
        lambda: output[IMPORT_ROWS].append(
            imports.build_import_extract(validated_responses, partners, codes), batch_id
        ),
        lambda: record_failures(output[FAILED_IMPORT_REQUESTS], request_statuses),
        lambda: completed.append(request_statuses.filter(~has_failed())),
    )


def read_masters(
    spark: SparkSession, country_master_path: str, tariff_master_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read the country and tariff master CSV files written by the export mart."""
    partners = read_typed_csv(spark, country_master_path, COUNTRY_MASTER_CSV.columns)
    master = read_typed_csv(spark, tariff_master_path, TARIFF_MASTER_CSV.columns)
    return partners, tariff.with_padded_codes(master)
