"""Jobs that ingest raw CSV files and account for every line."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.filesystem import Location
from quayside.functions.csv_records import split_raw_cells
from quayside.jobs import Report
from quayside.operators.columns import quoted, with_columns_no_pushdown
from quayside.scratch import frees_scratch, materialize
from quayside.sources.csv_files import CsvFile, cell_text, read_records
from quayside.sources.raw_files import land_csv
from quayside.warehouse import TableSpec, Warehouse
from quayside.warehouse.audit import AuditLogger
from quayside.warehouse.schemas import MALFORMED_LINES, LANDING_LOG

_LINE_NUMBER_COLUMNS = ("line_no", "line_count")


@frees_scratch
def land_file(output: Warehouse, path: str) -> Report:
    """Load any CSV file into a landing table named after it, as string columns with line numbers.

    Every line after the header either belongs to one record or is rejected individually. A valid
    record has as many cells as the header, with quotes only in fully quoted cells. Empty cells become
    null. Blank, duplicate or reserved column names are suffixed with their position. Reloading a file
    overwrites its rows.

    `path` may also be a directory holding the file as `Location.parts`, split on line boundaries
    and sharing a single header.
    """
    audit = AuditLogger(output[LANDING_LOG], "raw_csv")
    source = Location(output.spark, path)
    headers, records = read_records(output.spark, path)
    column_names = _build_column_names(headers)
    column_defs = [
        *(f"{name} bigint" for name in _LINE_NUMBER_COLUMNS),
        *(f"{quoted(name)} string" for name in column_names),
    ]
    table = output[
        TableSpec(
            "landing", f"records_{_build_file_label(source)}", ", ".join(column_defs)
        )
    ]

    parsed = with_columns_no_pushdown(
        records, cells=split_raw_cells(F.col("line_text"))
    )
    is_valid = F.array_size("cells").eqNullSafe(len(column_names))
    cells = [
        cell_text("cells", position).alias(name)
        for position, name in enumerate(column_names)
    ]
    malformed = materialize(
        parsed.filter(~is_valid).select("line_no", F.col("line_text").alias("raw_text"))
    )
    file = CsvFile(
        path, parsed.filter(is_valid).select(*_LINE_NUMBER_COLUMNS, *cells), malformed
    )
    _, rejected_count, checksum = run_concurrently(
        output.spark,
        lambda: table.replace(file.rows),
        lambda: set_aside(output, file),
        source.sha256,
    )
    audit.record(
        file_or_source=path,
        total_rows=table.read().count(),
        rejected_lines=rejected_count,
        file_hash=checksum,
    )
    return {"records": table.read(), "rejected": malformed}


def ingest_master_file(warehouse: Warehouse, path: str, table: str) -> DataFrame:
    """Read a master file as the landing table `table`, quarantine malformed lines and log the load."""
    audit = AuditLogger(warehouse[LANDING_LOG], table)
    file = land_csv(warehouse.spark, path, table)
    audit.record(
        file_or_source=path,
        total_rows=file.rows.count(),
        rejected_lines=set_aside(warehouse, file),
        file_hash=Location(warehouse.spark, path).sha256(),
    )
    return file.rows


@frees_scratch
def set_aside(warehouse: Warehouse, *files: CsvFile) -> int:
    """Quarantine each file's malformed lines, replacing its previous ones, and return the total count."""
    total = 0
    for file in files:
        malformed = materialize(file.broken.withColumn("file_path", F.lit(file.path)))
        warehouse[MALFORMED_LINES].append(
            malformed, _build_file_label(Location(warehouse.spark, file.path))
        )
        total += malformed.count()
    return total


def _build_file_label(file: Location) -> str:
    """Build an identifier from the sanitised file name and a hash of its full URI."""
    safe_name = "".join(
        character if character.isascii() and character.isalnum() else "_"
        for character in file.name
    )
    return f"{safe_name[:64]}_{hashlib.sha256(file.uri.encode()).hexdigest()[:16]}"


def _build_column_names(headers: Sequence[str]) -> list[str]:
    names = []
    used_names = {"", "write", "part", *_LINE_NUMBER_COLUMNS}
    for position, name in enumerate(headers, 1):
        while name.lower() in used_names:
            name = f"{name}_{position}"
        names.append(name)
        used_names.add(name.lower())
    return names
