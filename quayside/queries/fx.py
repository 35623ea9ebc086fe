"""Exchange-rate queries."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import fx as jobs
from quayside.plans import fx, fx_reports
from quayside.queries.trial import open_sandbox, drop_audit_timestamps
from quayside.scratch import materialize
from quayside.sources.landing import Landing
from quayside.streaming.fx import upsert_rates
from quayside.warehouse import Warehouse
from quayside.warehouse.schemas import CURRENCIES, FX_LOG, RATES


def fx_currency_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension from the labels in the history file."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_currencies(warehouse, landing.read("fx_lines"))
    return drop_audit_timestamps(warehouse[CURRENCIES])


def fx_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the long-format history file and wide-format recent file and return the daily rates."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_history(warehouse, landing.read("fx_lines"))
    return warehouse[RATES].read().select(*fx.KEY, *fx.RATES)


def fx_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history and monthly files and return the daily rates with their monthly source file, if any."""
    source_file = fx.monthly_file_name().alias("source_file")
    return (
        _load_mart(spark, data_dir)[RATES]
        .read()
        .select(*fx.KEY, *fx.RATES, source_file)
    )


def fx_monthly_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log entry for each monthly file: line counts by outcome, period and file hash."""
    landing, warehouse = open_sandbox(spark, data_dir)
    lines = landing.read("fx_lines")
    jobs.load_currencies(warehouse, lines)
    jobs.load_monthly(warehouse, lines)
    count_columns = ["lines_read", "dropped_rows", "unknown_rows", "total_rows"]
    detail_columns = ["unknown_codes", "period_start", "period_end", "file_hash"]
    log = warehouse[FX_LOG].read().withColumnRenamed("file_or_source", "file_name")
    return log.select(
        "file_name", "dataset_name", "status", *count_columns, *detail_columns
    )


def fx_unknown_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currency codes in monthly files that are missing from the dimension and count their skipped lines."""
    lines = Landing(spark, data_dir).read("fx_lines")
    monthly_lines = fx.parse_wide(fx.filter_by_file_kind(lines, "monthly"))
    return fx.summarize_unknown_currencies(
        fx.classify_lines(monthly_lines, materialize(fx.build_currency_dim(lines)))
    )


def fx_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all wide-format files into an empty table and return the resulting daily rates."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_currencies(warehouse, landing.read("fx_lines"))
    upsert_rates(warehouse, landing.stream("fx_lines")).awaitTermination()
    return warehouse[RATES].read().select(*fx.KEY, *fx.RATES, "file_name", "line_id")


def fx_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, date coverage and rows with all-null rates in the loaded mart."""
    return jobs.verify(_load_mart(spark, data_dir))["summary"]


def fx_currency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute date coverage and average rates per currency."""
    return fx_reports.compute_currency_stats(
        *build_rates_and_currencies(Landing(spark, data_dir))
    )


def fx_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rates with their currency names."""
    return fx_reports.get_latest_rates(
        *build_rates_and_currencies(Landing(spark, data_dir))
    )


def fx_monthly_mid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mid rates per currency and month for valuing monthly trade."""
    return fx_reports.monthly_mid_rates(
        *build_rates_and_currencies(Landing(spark, data_dir))
    )


def fx_calendar_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a baht rate and a dollar cross rate for every calendar day, forward-filling gaps."""
    return fx_reports.calendar_rates(
        *build_rates_and_currencies(Landing(spark, data_dir))
    )


def build_rates_and_currencies(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Build the daily rates and currency dimension that all loads produce, without writing to the mart."""
    lines = landing.read("fx_lines")
    currencies = materialize(fx.build_currency_dim(lines))
    return fx.build_daily_rates(lines, currencies), currencies


def _load_mart(spark: SparkSession, data_dir: str) -> Warehouse:
    landing, warehouse = open_sandbox(spark, data_dir)
    lines = landing.read("fx_lines")
    jobs.load_history(warehouse, lines)
    jobs.load_monthly(warehouse, lines)
    return warehouse
