"""Jobs for the customs mart."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.functions.dates import contains_buddhist_year
from quayside.jobs import Report
from quayside.operators.columns import union_all
from quayside.operators.merge import find_new_rows
from quayside.plans import (
    countries,
    customs_dimensions,
    customs_loads,
    customs_reports,
    quality,
)
from quayside.plans.customs_catalog import (
    FILE_KEY,
    build_csv_deliveries,
    select_data_files,
)
from quayside.plans.customs_lines import NOT_STATED, is_valid, parse_lines
from quayside.scratch import frees_scratch, materialize
from quayside.sources.customs_folder import CustomsDownloads
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import get_latest_entries
from quayside.warehouse.schemas import (
    CONTROL_TOTALS,
    CUSTOMS_CODES,
    CUSTOMS_COUNTRIES,
    CUSTOMS_DIMENSIONS,
    CUSTOMS_LOG,
    OFFICES,
    PORTS,
    REJECTED_LINES,
    TRADE_FACTS_BY_BREAKDOWN,
    TRANSPORT_TYPES,
)
from quayside.warehouse.tables import utc_now

ROLLING_YEARS = 2

_DELIVERY_COLUMNS = [*customs_loads.CONTENT_KEY, "landed_at"]
_SYNC_REPORT_COLUMNS = ["file_id", *FILE_KEY, "outcome", "rows_loaded", "rows_replaced"]


@frees_scratch
def ingest_folder(warehouse: Warehouse, raw_folder: str) -> DataFrame:
    """Run `ingest` on a download folder. Files are hashed in one scan; only new content is read again."""
    downloads = _read_downloads(warehouse, raw_folder)
    log = warehouse[CUSTOMS_LOG].read()
    files = downloads.hashed(select_data_files(downloads.files))
    new_deliveries = find_new_rows(select_data_files(files), log, _DELIVERY_COLUMNS)
    if new_deliveries.isEmpty():
        return read_delivery_log(warehouse)
    new_content = find_new_rows(
        new_deliveries,
        customs_loads.select_loaded_deliveries(log),
        customs_loads.CONTENT_KEY,
    )
    return ingest(warehouse, *downloads.landed(files, new_content))


@frees_scratch
def sync_folder(
    warehouse: Warehouse,
    raw_folder: str,
    current_year: int,
    rolling_years: int = ROLLING_YEARS,
) -> DataFrame:
    """Run `sync_restatements` on a download folder.

    Files outside the rolling window are not opened, and unchanged files are only hashed.
    """
    downloads = _read_downloads(warehouse, raw_folder)
    in_window = _is_in_rolling_window(current_year, rolling_years)
    files = downloads.hashed(select_data_files(downloads.files).filter(in_window))
    log = warehouse[CUSTOMS_LOG].read()
    rejected = (
        log.filter(F.col("status").isin("FAILED", "EMPTY"))
        .select(*_DELIVERY_COLUMNS, "status")
        .distinct()
    )
    known_outcome = F.when(~in_window, "OUT_OF_WINDOW").when(
        F.col("is_unchanged"), "UP_TO_DATE"
    )
    compared = materialize(
        customs_loads.with_last_loaded(select_data_files(files), log)
        .join(rejected, _DELIVERY_COLUMNS, "left")
        .withColumn("outcome", known_outcome.otherwise(F.col("status")))
    )
    if compared.filter(F.col("outcome").isNull()).isEmpty():
        zero_counts = dict.fromkeys(
            ("rows_loaded", "rows_replaced"), F.lit(0).cast("long")
        )
        return compared.withColumns(zero_counts).select(_SYNC_REPORT_COLUMNS)
    changed_files = compared.filter(in_window & ~F.col("is_unchanged"))
    return sync_restatements(
        warehouse, *downloads.landed(files, changed_files), current_year, rolling_years
    )


@frees_scratch
def ingest(warehouse: Warehouse, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Load all deliveries that are not logged yet, and return the delivery log.

    A delivery with the same name and content as a previously loaded one is skipped.
    """
    log = warehouse[CUSTOMS_LOG].read()
    deliveries = materialize(build_csv_deliveries(files))

    def find_new_deliveries() -> DataFrame:
        hashed = customs_loads.with_content_hash(deliveries, lines)
        return materialize(find_new_rows(hashed, log, _DELIVERY_COLUMNS))

    def parse(selected_deliveries: DataFrame) -> DataFrame:
        return materialize(parse_lines(selected_deliveries, lines))

    if log.isEmpty():
        new_deliveries, parsed = run_concurrently(
            warehouse.spark, find_new_deliveries, partial(parse, deliveries)
        )
    elif (new_deliveries := find_new_deliveries()).isEmpty():
        return read_delivery_log(warehouse)
    else:
        parsed = parse(new_deliveries)
    delivery_totals = customs_loads.with_line_totals(new_deliveries, parsed)
    _commit_load(
        warehouse,
        materialize(customs_loads.classify_deliveries(delivery_totals, log)),
        parsed,
    )
    return read_delivery_log(warehouse)


@frees_scratch
def sync_restatements(
    warehouse: Warehouse,
    files: DataFrame,
    lines: DataFrame,
    current_year: int,
    rolling_years: int = ROLLING_YEARS,
) -> DataFrame:
    """Reload files in the rolling window whose content changed since their last load.

    Returns each delivery's `outcome` and its loaded and replaced row counts. Unchanged files are
    hashed but not parsed.
    """
    log = warehouse[CUSTOMS_LOG].read()
    previous_totals = warehouse[CONTROL_TOTALS].read()
    in_window = _is_in_rolling_window(current_year, rolling_years)
    deliveries = materialize(build_csv_deliveries(files))
    hashed = customs_loads.with_content_hash(deliveries.filter(in_window), lines)
    compared = materialize(customs_loads.with_last_loaded(hashed, log))
    parsed = materialize(parse_lines(compared.filter(~F.col("is_unchanged")), lines))
    classified = materialize(
        customs_loads.classify_restatements(
            customs_loads.with_line_totals(compared, parsed)
        )
    )
    newly_rejected = find_new_rows(
        classified.filter(F.col("status").isin("FAILED", "EMPTY")),
        log,
        _DELIVERY_COLUMNS,
    )
    deliveries_to_commit = customs_loads.select_loaded_deliveries(
        classified
    ).unionByName(newly_rejected)
    if not deliveries_to_commit.isEmpty():
        _commit_load(warehouse, deliveries_to_commit, parsed)

    replaced_counts = (
        customs_loads.with_previous_delivery(
            customs_loads.explode_covered_months(classified), previous_totals
        )
        .groupBy("file_id")
        .agg(F.sum("old_rows").alias("rows_replaced"))
    )
    out_of_window = deliveries.filter(~in_window).withColumn(
        "outcome", F.lit("OUT_OF_WINDOW")
    )
    return (
        union_all([classified.join(replaced_counts, "file_id", "left"), out_of_window])
        .select(_SYNC_REPORT_COLUMNS)
        .fillna(0)
    )


def keep_rejected(
    warehouse: Warehouse, parsed: DataFrame, batch: str | None = None
) -> None:
    """Quarantine invalid lines with their raw text and rejection reason."""
    warehouse[REJECTED_LINES].append(parsed.filter(~is_valid()), batch)


def add_members(warehouse: Warehouse, breakdown: str, valid_lines: DataFrame) -> None:
    """Update the breakdown's dimension with the members found in its lines."""
    lines = valid_lines.filter(F.col("breakdown") == breakdown)
    if breakdown == "country":
        warehouse[CUSTOMS_CODES].upsert(
            customs_dimensions.extract_described_codes(lines),
            keep_known=True,
            insert_only=[
                "hs_8_code",
                "hs_4_code",
                "hs_2_code",
                "desc_8_th",
                "desc_8_en",
            ],
        )
    elif breakdown == "transport":
        warehouse[TRANSPORT_TYPES].upsert(
            customs_dimensions.extract_transport_types(lines),
            keep_known=True,
            defaults={"transport_name_th": NOT_STATED},
        )
    else:
        spec = PORTS if breakdown == "port" else OFFICES
        warehouse[spec].insert_absent(lines.select(*spec.key).distinct())


def list_breakdowns(df: DataFrame) -> list[str]:
    """Return the sorted distinct breakdowns in `df`."""
    return sorted(
        breakdown for (breakdown,) in df.select("breakdown").distinct().collect()
    )


def load_countries(warehouse: Warehouse, sheet: DataFrame) -> None:
    """Upsert the country dimension from the master sheet."""
    warehouse[CUSTOMS_COUNTRIES].upsert(countries.build_master_countries(sheet))


@frees_scratch
def rebuild_codes(warehouse: Warehouse, master: DataFrame) -> DataFrame:
    """Rebuild the tariff dimension from the master plus all traded codes.

    Returns the referential integrity check for the country facts, which can only fail if the
    master's codes are inconsistent with their own subheadings.
    """
    codes = warehouse[CUSTOMS_CODES]
    codes.replace(customs_dimensions.rebuild_code_dim(master, read_facts(warehouse)))
    return materialize(
        quality.check_commodity_integrity(
            warehouse[TRADE_FACTS_BY_BREAKDOWN["country"]].read(), codes.read()
        )
    )


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Union the fact tables, tagging each row with its `breakdown`."""
    return union_all(
        warehouse[spec].read().withColumn("breakdown", F.lit(breakdown))
        for breakdown, spec in TRADE_FACTS_BY_BREAKDOWN.items()
    )


def read_delivery_log(warehouse: Warehouse) -> DataFrame:
    """Return every logged delivery with the number of its rows that are still current."""
    return customs_reports.with_current_rows(
        warehouse[CUSTOMS_LOG].read(), warehouse[CONTROL_TOTALS].read()
    )


def verify(warehouse: Warehouse) -> Report:
    """Report the mart's dimension row counts, fact totals and top exports."""
    dimension_counts = union_all(
        warehouse[spec]
        .read()
        .agg(F.lit(spec.name).alias("dimension"), F.count("*").alias("rows"))
        for spec in CUSTOMS_DIMENSIONS
    )
    country_facts = warehouse[TRADE_FACTS_BY_BREAKDOWN["country"]].read()
    codes = warehouse[CUSTOMS_CODES].read()
    return {
        "dimensions": dimension_counts,
        "facts": customs_reports.summarize_facts(read_facts(warehouse)),
        "top exports": customs_reports.rank_top_exports(country_facts, codes),
    }


def status(warehouse: Warehouse) -> Report:
    """Report overall totals, per-dataset totals and the latest entries from the delivery log."""
    return {
        "totals": customs_reports.summarize_loads(warehouse[CUSTOMS_LOG].read()),
        "datasets": customs_reports.summarize_datasets(read_delivery_log(warehouse)),
        "latest loads": get_latest_entries(warehouse[CUSTOMS_LOG], "file_id"),
    }


def _read_downloads(warehouse: Warehouse, raw_folder: str) -> CustomsDownloads:
    """Return the folder's downloads, with file IDs continuing from the highest logged ID."""
    (last_file_id,) = warehouse[CUSTOMS_LOG].read().agg(F.max("file_id")).first()
    return CustomsDownloads(warehouse.spark, raw_folder, last_file_id or 0)


def _is_in_rolling_window(current_year: int, rolling_years: int) -> Column:
    return contains_buddhist_year(
        "resource_name", range(current_year - rolling_years, current_year + 2)
    )


def _commit_load(
    warehouse: Warehouse, deliveries: DataFrame, parsed: DataFrame
) -> None:
    """Commit dimensions, facts, totals and rejects, then the log. A restart fully redoes an unlogged load."""
    log = warehouse[CUSTOMS_LOG]
    latest_deliveries, breakdowns = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            customs_loads.get_latest_delivery_per_month(
                customs_loads.explode_covered_months(deliveries)
            )
        ),
        lambda: list_breakdowns(customs_loads.select_loaded_deliveries(deliveries)),
    )
    valid_lines = customs_loads.select_loaded_lines(deliveries, parsed)
    new_lines = parsed.join(
        deliveries.filter(F.col("status") != "SKIPPED"), "file_id", "left_semi"
    )
    run_concurrently(
        warehouse.spark,
        *(partial(add_members, warehouse, name, valid_lines) for name in breakdowns),
        *(
            partial(_overwrite_months, warehouse, name, latest_deliveries, parsed)
            for name in breakdowns
        ),
        lambda: warehouse[CONTROL_TOTALS].upsert(latest_deliveries),
        partial(keep_rejected, warehouse, new_lines, f"log-{log.version()}"),
        lambda: log.append(
            deliveries.withColumns(
                {"hash_kind": F.lit(customs_loads.HASH_KIND), "ingested_at": utc_now()}
            )
        ),
    )


def _overwrite_months(
    warehouse: Warehouse, breakdown: str, owners: DataFrame, parsed: DataFrame
) -> None:
    months = owners.filter(F.col("breakdown") == breakdown)
    lines = customs_loads.select_latest_delivery_lines(
        parsed.filter(F.col("breakdown") == breakdown), months
    )
    warehouse[TRADE_FACTS_BY_BREAKDOWN[breakdown]].rewrite(months, lambda _: lines)
