"""Datasets, reports, checks and models over the landed export facts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import catalog
from quayside.jobs.exports import write_dataset
from quayside.models.export_forecast import forecast
from quayside.models.season_segments import season_segments
from quayside.plans import (
    customs_catalog,
    customs_loads,
    export_checks,
    export_reports,
    exports,
    fx_reports,
    imports,
    tariff,
    trade_answers,
)
from quayside.queries.customs import read_files_and_lines
from quayside.queries.export_loads import open_export_mart
from quayside.queries.fx import build_rates_and_currencies
from quayside.queries.tariff import build_master_codes
from quayside.queries.trade_answers import build_country_and_produce_dims
from quayside.scratch import create_scratch_folder
from quayside.sources.csv_files import read_written_csv
from quayside.sources.landing import Landing
from quayside.warehouse.schemas import TARGET_GROUPS


def export_chapter_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted CSV dataset of vegetables, fruit and their preparations, then read it back."""
    landing = Landing(spark, data_dir)
    facts = landing.read("export_facts")
    path = f"{create_scratch_folder(spark).path}/dataset"
    dataset = export_reports.build_chapter_dataset(
        facts, *build_country_and_produce_dims(landing)
    )
    write_dataset(dataset, path)
    return read_written_csv(spark, path, dataset.schema)


def export_group_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views and return the narrow fact view covering all configured product groups."""
    _, warehouse = open_export_mart(spark, data_dir, TARGET_GROUPS)
    catalog.publish_views(warehouse)
    catalog.attach_views(spark, warehouse.root.path, [catalog.REPORTING])
    return spark.table(catalog.ALL_GROUPS_VIEW)


def export_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tariff code counts by status and hierarchy level, plus the fact row count."""
    landing = Landing(spark, data_dir)
    return export_reports.build_verification_summary(
        landing.read("export_facts"), build_master_codes(landing)
    )


def export_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, code and destination counts and total value per year."""
    return export_reports.summarize_by_year(_read_facts(spark, data_dir))


def export_monthly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, code and destination counts per month."""
    return export_reports.summarize_by_month(_read_facts(spark, data_dir))


def export_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly export value to each level of the tariff hierarchy."""
    landing = Landing(spark, data_dir)
    levels = tariff.build_code_levels(landing.read("tariff_revisions"))
    return export_reports.hierarchy_rollup(landing.read("export_facts"), levels)


def export_group_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly exports per product group with running totals and year-on-year growth."""
    landing = Landing(spark, data_dir)
    group_facts = export_reports.join_product_groups(
        landing.read("export_facts"), landing.read("target_groups")
    )
    return export_reports.compute_group_growth(group_facts)


def export_market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute destination market concentration per commodity and year."""
    return export_reports.market_concentration(_read_facts(spark, data_dir))


def food_trade_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade balance per year, heading and partner from the export dataset and import extract."""
    landing = Landing(spark, data_dir)
    partners, codes = build_country_and_produce_dims(landing)
    responses = imports.filter_in_scope(
        landing.read("trade_responses"), codes, imports.PERIOD
    )
    return imports.compute_trade_balance(
        export_reports.build_chapter_dataset(
            landing.read("export_facts"), partners, codes
        ),
        imports.build_import_extract(trade_answers.judge(responses), partners, codes),
    )


def export_ytd_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose year-to-date figures differ from the running totals of the stored months."""
    return export_checks.year_to_date_mismatches(_read_facts(spark, data_dir))


def export_implied_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose implied baht-per-dollar rate deviates from the monthly exchange rate."""
    landing = Landing(spark, data_dir)
    mid_rates = fx_reports.monthly_mid_rates(*build_rates_and_currencies(landing))
    return export_checks.find_implied_rate_mismatches(
        landing.read("export_facts"), mid_rates
    )


def export_unit_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with outlier unit values, which suggest an incorrect unit of measure."""
    return export_checks.unit_value_outliers(_read_facts(spark, data_dir))


def export_customs_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export facts with customs export figures per month and food code."""
    landing = Landing(spark, data_dir)
    files, lines = read_files_and_lines(landing, "country")
    export_files = customs_catalog.with_dataset_kind(files).filter(
        F.col("trade_type") == "EXPORT"
    )
    customs_facts = customs_loads.build_current_lines(export_files, lines)
    return export_checks.customs_reconciliation(
        landing.read("export_facts"), customs_facts
    )


def export_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an approximate profile of the long-format history file as a cheap pre-load check."""
    return exports.profile_history(Landing(spark, data_dir).read("export_history"))


def export_value_forecast(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2026, 1, 1),
    months: int = 7,
) -> DataFrame:
    """Forecast monthly value per commodity as a baseline for newly loaded months."""
    return forecast(_read_facts(spark, data_dir), first_month, months)


def export_season_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment commodities by export seasonality."""
    return season_segments(_read_facts(spark, data_dir))


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("export_facts")
