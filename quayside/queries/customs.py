"""Customs queries."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.functions.text import null_to_empty
from quayside.jobs import customs as jobs
from quayside.operators.columns import union_all
from quayside.plans import (
    countries,
    customs_catalog,
    customs_dimensions,
    customs_lines,
    customs_loads,
    customs_reports,
)
from quayside.plans.customs_catalog import filter_by_breakdowns
from quayside.queries.trial import open_sandbox, drop_audit_timestamps
from quayside.scratch import materialize
from quayside.sources.landing import Landing
from quayside.streaming.customs import restate_facts
from quayside.warehouse import Warehouse, schemas


def customs_resource_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog resources as data files, dictionaries or other, with sanitized file names."""
    catalog = customs_catalog.build_resource_catalog(
        Landing(spark, data_dir).read("customs_files")
    )
    classification_cols = ["breakdown", "trade_type", "resource_kind"]
    return catalog.select("file_id", "dataset_id", *classification_cols, "file_name")


def customs_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each data file's size and checksums, which identify duplicate deliveries."""
    return customs_catalog.build_file_inventory(
        *read_files_and_lines(Landing(spark, data_dir))
    )


def customs_header_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each field to its column header in each data file."""
    return customs_catalog.resolve_headers(
        Landing(spark, data_dir).read("customs_files")
    )


def customs_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line with its typed values or reject reason, and quarantine the rejected lines."""
    landing, warehouse = open_sandbox(spark, data_dir)
    files, lines = read_files_and_lines(landing)
    common_cols = [
        "period_date",
        "hs_code",
        "stat_code",
        "unit_code",
        "quantity",
        "value_thb",
    ]
    parsed = customs_lines.parse_lines(
        materialize(customs_catalog.build_csv_deliveries(files)), lines
    )
    validated = materialize(
        parsed.select("line_id", "file_id", "reject_reason", *common_cols, "line_text")
    )
    jobs.keep_rejected(warehouse, validated)
    return validated.drop("line_text")


def customs_ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into the four fact tables and return the ingestion log."""
    landing, warehouse = open_sandbox(spark, data_dir)
    delivery_cols = [
        "file_id",
        "dataset_id",
        "trade_type",
        "file_name",
        "status",
        "replace_scope",
    ]
    metric_cols = ["rows_loaded", "rows_rejected", "rows_current", "total_value_thb"]
    log = jobs.ingest(warehouse, *read_files_and_lines(landing))
    return log.select(*delivery_cols, "period_start", "period_end", *metric_cols)


def customs_country_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table of trade by partner country."""
    return _load_facts(spark, data_dir, "country")


def customs_transport_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table of trade by transport mode."""
    return _load_facts(spark, data_dir, "transport")


def customs_port_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table of trade by customs port."""
    return _load_facts(spark, data_dir, "port")


def customs_office_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the fact table of trade by regional customs office."""
    return _load_facts(spark, data_dir, "office")


def customs_restatement_sync(
    spark: SparkSession, data_dir: str, last_load: date = date(2026, 8, 1)
) -> DataFrame:
    """Return the restatement sync outcome of each delivery landed since a full load on `last_load`."""
    landing, warehouse = open_sandbox(spark, data_dir)
    files, lines = read_files_and_lines(landing)
    before_last_load = F.col("landed_at").cast("date") < last_load
    jobs.ingest(warehouse, files.filter(before_last_load), lines)
    return jobs.sync_restatements(
        warehouse, files.filter(~before_last_load), lines, last_load.year
    )


def customs_stream_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all lines into the fact tables and return the monthly control totals."""
    landing, warehouse = open_sandbox(spark, data_dir)
    files = landing.read("customs_files")
    lines = landing.stream("customs_lines")
    restate_facts(warehouse, files, lines).awaitTermination()
    return warehouse[schemas.CONTROL_TOTALS].read().filter(F.col("fact_rows") > 0)


def customs_late_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving transport, port and office dimension members inferred from the files."""
    dimensions = {
        "transport": (schemas.TRANSPORT_TYPES, "transport_name_th"),
        "port": (schemas.PORTS, "office_short_name"),
        "office": (schemas.OFFICES, F.lit("")),
    }
    warehouse = _load_mart_with_dimensions(spark, data_dir, *dimensions)
    return union_all(
        warehouse[spec]
        .read()
        .select(
            F.lit(name).alias("dimension_name"),
            F.col(spec.key[0]).cast("string").alias("member_name"),
            null_to_empty(detail_col).alias("member_detail"),
        )
        for name, (spec, detail_col) in dimensions.items()
    )


def customs_hs_dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the descriptions from the country files into the tariff dimension and return it."""
    codes = drop_audit_timestamps(
        _load_mart_with_dimensions(spark, data_dir, "country")[schemas.CUSTOMS_CODES]
    )
    return codes.drop("desc_4_en", "desc_2_en", "backfilled")


def customs_hs_dim_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tariff dimension from the master and the codes in all four fact tables."""
    landing, warehouse = _load_mart(spark, data_dir)
    jobs.rebuild_codes(warehouse, landing.read("tariff_master"))
    return drop_audit_timestamps(warehouse[schemas.CUSTOMS_CODES])


def country_dim_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the country dimension from the master sheet, including an unknown member."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_countries(warehouse, landing.read("country_sheet"))
    return drop_audit_timestamps(warehouse[schemas.CUSTOMS_COUNTRIES])


def customs_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, year range and import and export totals of each loaded fact table."""
    _, warehouse = _load_mart(spark, data_dir)
    return jobs.verify(warehouse)["facts"]


def customs_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion log by dataset."""
    _, warehouse = _load_mart(spark, data_dir)
    return jobs.status(warehouse)["datasets"]


def customs_top_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five commodities by export value."""
    landing = Landing(spark, data_dir)
    return customs_reports.rank_top_exports(*build_country_facts_and_codes(landing))


def customs_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly imports, exports and trade balance per partner country."""
    landing = Landing(spark, data_dir)
    facts = customs_loads.build_current_lines(*read_files_and_lines(landing, "country"))
    country_dim = countries.build_master_countries(landing.read("country_sheet"))
    return customs_reports.trade_balance(facts, country_dim)


def customs_breakdown_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile trade totals across the four breakdowns."""
    facts = customs_loads.build_current_lines(
        *read_files_and_lines(Landing(spark, data_dir))
    )
    return customs_reports.reconcile_breakdowns(facts)


def customs_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the additions, cancellations and revisions in each restated file."""
    deliveries, parsed_lines = customs_loads.replay_deliveries(
        *read_files_and_lines(Landing(spark, data_dir))
    )
    return customs_reports.diff_restatements(deliveries, parsed_lines)


def read_files_and_lines(
    landing: Landing, *breakdowns: str
) -> tuple[DataFrame, DataFrame]:
    """Read the delivered files, optionally filtered by `breakdowns`, and all lines unfiltered."""
    files = landing.read("customs_files")
    return (
        filter_by_breakdowns(files, breakdowns) if breakdowns else files
    ), landing.read("customs_lines")


def build_country_facts_and_codes(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Compute the country facts and rebuilt tariff dimension after all loads, without writing them."""
    facts = customs_loads.build_current_lines(*read_files_and_lines(landing))
    codes = customs_dimensions.rebuild_code_dim(landing.read("tariff_master"), facts)
    return facts.filter(F.col("breakdown") == "country"), codes


def _load_mart(
    spark: SparkSession, data_dir: str, *breakdowns: str
) -> tuple[Landing, Warehouse]:
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.ingest(warehouse, *read_files_and_lines(landing, *breakdowns))
    return landing, warehouse


def _load_facts(spark: SparkSession, data_dir: str, breakdown: str) -> DataFrame:
    _, warehouse = _load_mart(spark, data_dir, breakdown)
    return warehouse[schemas.TRADE_FACTS_BY_BREAKDOWN[breakdown]].read()


def _load_mart_with_dimensions(
    spark: SparkSession, data_dir: str, *breakdowns: str
) -> Warehouse:
    landing, warehouse = open_sandbox(spark, data_dir)
    lines = customs_loads.select_loaded_lines(
        *customs_loads.replay_deliveries(*read_files_and_lines(landing, *breakdowns))
    )
    run_concurrently(
        spark,
        *(partial(jobs.add_members, warehouse, name, lines) for name in breakdowns)
    )
    return warehouse
