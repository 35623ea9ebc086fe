"""Jobs for the exchange-rate mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.filesystem import Location
from quayside.jobs import Report
from quayside.jobs.raw_csv import set_aside
from quayside.operators.digests import compute_landed_digests
from quayside.plans import fx, fx_reports
from quayside.scratch import frees_scratch, materialize
from quayside.sources.raw_files import land_csv
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import AuditLogger
from quayside.warehouse.loading import load_facts
from quayside.warehouse.schemas import CURRENCIES, FX, FX_LOG, RATES

MONTHLY_DATASET = "monthly_batch"


def load_currencies(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the currency dimension from the labels in the history file."""
    warehouse[CURRENCIES].upsert(fx.build_currency_dim(lines))


@frees_scratch
def load_history(
    warehouse: Warehouse,
    lines: DataFrame,
    source: str = "fx_lines",
    rejected_lines: int = 0,
) -> None:
    """Load the long-format history file and the wide-format recent file."""
    audit = AuditLogger(warehouse[FX_LOG], "history_load")
    warehouse.create(FX)
    _, coverage = run_concurrently(
        warehouse.spark,
        lambda: load_currencies(warehouse, lines),
        lambda: load_facts(warehouse[RATES], fx.build_history_rates(lines)),
    )
    audit.record(file_or_source=source, rejected_lines=rejected_lines, **coverage)


@frees_scratch
def load_history_files(warehouse: Warehouse, history: str, recent: str) -> None:
    """Run `load_history` on the two CSV files. Nothing is written if either is missing."""
    history_file = land_csv(warehouse.spark, history, "fx_lines", "history")
    recent_file = land_csv(warehouse.spark, recent, "fx_lines", "recent")
    load_history(
        warehouse,
        history_file.rows.unionByName(recent_file.rows),
        history,
        set_aside(warehouse, history_file, recent_file),
    )


@frees_scratch
def load_monthly(
    warehouse: Warehouse,
    lines: DataFrame,
    file_hash: str | None = None,
    rejected_lines: int = 0,
) -> Report:
    """Upsert the rates of known currencies from monthly files, and log each file.

    Without a `file_hash`, each file is logged with a SHA-256 digest of its lines.
    """
    audit = AuditLogger(warehouse[FX_LOG], MONTHLY_DATASET)
    monthly_lines = fx.filter_by_file_kind(lines, "monthly")
    classified = materialize(
        fx.classify_lines(fx.parse_wide(monthly_lines), warehouse[CURRENCIES].read())
    )
    files = classified.groupBy("file_name").agg(*fx.line_count_aggs())
    if file_hash:
        files = files.withColumn("file_hash", F.lit(file_hash))
    else:
        files = files.join(
            compute_landed_digests(monthly_lines, ["file_name"]), "file_name"
        )
    file_stats, _ = run_concurrently(
        warehouse.spark,
        lambda: materialize(files),
        lambda: warehouse[RATES].upsert(fx.select_accepted_rates(classified)),
    )
    audit.record(
        file_stats, file_or_source=F.col("file_name"), rejected_lines=rejected_lines
    )
    return {
        "files": file_stats,
        "unknown currencies": fx.summarize_unknown_currencies(classified),
    }


@frees_scratch
def load_monthly_file(warehouse: Warehouse, path: str) -> Report:
    """Run `load_monthly` on one wide-format CSV file."""
    file = land_csv(warehouse.spark, path, "fx_lines", "monthly")
    return load_monthly(
        warehouse,
        file.rows,
        Location(warehouse.spark, path).sha256(),
        set_aside(warehouse, file),
    )


def verify(warehouse: Warehouse) -> Report:
    """Report the mart's row counts, coverage per currency and latest rates."""
    rates = warehouse[RATES].read()
    currencies = warehouse[CURRENCIES].read()
    return {
        "summary": fx_reports.build_verification_summary(rates, currencies),
        "currencies": fx_reports.compute_currency_stats(rates, currencies),
        "latest rates": fx_reports.get_latest_rates(rates, currencies),
    }
