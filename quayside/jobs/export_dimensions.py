"""Jobs that maintain the export mart's dimensions and configuration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.operators.merge import AUDIT_COLUMNS
from quayside.plans import countries, tariff
from quayside.scratch import frees_scratch, materialize
from quayside.sources.raw_files import read_typed_csv
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import AuditLogger
from quayside.warehouse.schemas import (
    COUNTRY_MASTER_CSV,
    CUSTOMS_COUNTRIES,
    EXPORT_COUNTRIES,
    EXPORT_LOG,
    TARGET_GROUPS,
    TARIFF_CODES,
    TARIFF_LEVELS,
    TARIFF_MASTER_CSV,
)


@frees_scratch
def build_tariff(warehouse: Warehouse, revisions: DataFrame) -> None:
    """Consolidate the tariff revisions into the master CSV and the tariff dimensions."""
    audit = AuditLogger(warehouse[EXPORT_LOG], "tariff_master")
    levels = materialize(tariff.build_code_levels(revisions))
    master = materialize(tariff.master(levels))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[TARIFF_LEVELS].upsert(levels),
        lambda: warehouse[TARIFF_MASTER_CSV].replace(master.orderBy("hs_11_code")),
        lambda: warehouse[TARIFF_CODES].upsert(master),
    )
    audit.record(_count_rows(master), file_or_source="tariff_revisions")


@frees_scratch
def load_tariff_csv(warehouse: Warehouse, path: str) -> None:
    """Upsert the tariff dimensions from an existing master CSV instead of rebuilding them."""
    audit = AuditLogger(warehouse[EXPORT_LOG], "tariff_master")
    master = materialize(
        tariff.with_padded_codes(
            read_typed_csv(warehouse.spark, path, TARIFF_MASTER_CSV.columns)
        )
    )
    warehouse[TARIFF_LEVELS].upsert(
        tariff.extract_upper_levels(master), keep_known=True
    )
    warehouse[TARIFF_CODES].upsert(master)
    audit.record(_count_rows(master), file_or_source=path)


def add_late_arriving_codes(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Insert and return the codes in history `facts` (or their totals) that are missing from the dimension."""
    dimension = warehouse[TARIFF_CODES]
    traded_codes = facts.groupBy("hs_11_code").agg(
        F.sum("source_rows").alias("history_rows")
    )
    late_codes = materialize(
        tariff.infer_late_arriving_codes(
            traded_codes, dimension.read(), warehouse[TARIFF_LEVELS].read()
        )
    )
    dimension.insert_absent(late_codes)
    return late_codes


def add_response_countries(warehouse: Warehouse, response_rows: DataFrame) -> None:
    """Insert the countries in trade responses that are missing from the dimension."""
    warehouse[EXPORT_COUNTRIES].insert_absent(
        countries.extract_response_countries(response_rows)
    )


def sync_countries(warehouse: Warehouse) -> None:
    """Merge the customs mart's countries into the export mart's, and write the master CSV."""
    audit = AuditLogger(warehouse[EXPORT_LOG], "country_sync")
    warehouse[EXPORT_COUNTRIES].upsert(
        warehouse[CUSTOMS_COUNTRIES].read().drop(*AUDIT_COLUMNS)
    )
    country_dim = warehouse[EXPORT_COUNTRIES].read()
    warehouse[COUNTRY_MASTER_CSV].replace(country_dim.orderBy("country_code"))
    audit.record(_count_rows(country_dim), file_or_source="customs/dim_country")


def upsert_groups(warehouse: Warehouse, groups: DataFrame) -> None:
    """Upsert product-group memberships; setting `is_active` to 0 soft-deletes a membership."""
    warehouse[TARGET_GROUPS].upsert(groups)


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("total_rows"))
