"""Load exchange rates from a stream of wide-format rate files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.jobs.raw_csv import set_aside
from quayside.operators.columns import union_all
from quayside.plans import fx
from quayside.sources.landing import build_file_stream_reader
from quayside.sources.raw_files import land_csv
from quayside.streaming import batches
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import AuditLogger
from quayside.warehouse.schemas import CURRENCIES, FX_LOG, RATES

_FILES_PER_BATCH = 24
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def upsert_rates(
    warehouse: Warehouse, lines: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily rates from a stream of landed lines, logging unknown currency codes per batch."""
    write_batch = partial(_write_batch, warehouse)
    return batches.start(
        warehouse, "fx_lines", fx.parse_wide(lines), write_batch, interval=interval
    )


def upsert_rate_files(
    warehouse: Warehouse, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert daily rates like `upsert_rates`, reading monthly CSV files as they arrive in `folder`.

    Only file paths are streamed, so each file is parsed with its own header.
    """

    def load_files(paths_df: DataFrame, batch: str) -> None:
        files = [
            land_csv(warehouse.spark, row.path, "fx_lines", "monthly")
            for row in paths_df.collect()
        ]
        _write_batch(
            warehouse,
            fx.parse_wide(union_all(file.rows for file in files)),
            batch,
            set_aside(warehouse, *files),
        )

    reader = build_file_stream_reader(warehouse.spark, _FILES_PER_BATCH)
    new_files_df = reader.load(
        folder, "binaryFile", _FILE_LISTING_SCHEMA, pathGlobFilter="*.csv"
    )
    return batches.start(
        warehouse,
        "fx_files",
        new_files_df.select("path"),
        load_files,
        interval=interval,
    )


def _write_batch(
    warehouse: Warehouse, parsed: DataFrame, batch: str, rejected_lines: int = 0
) -> None:
    audit = AuditLogger(warehouse[FX_LOG], "rate_stream")
    classified_df = fx.classify_lines(parsed, warehouse[CURRENCIES].read())
    warehouse[RATES].upsert(
        fx.select_accepted_rates(classified_df), version=fx.VERSION_ORDER
    )
    audit.record(
        classified_df.agg(*fx.line_count_aggs()),
        batch,
        file_or_source=batch,
        rejected_lines=rejected_lines,
    )
