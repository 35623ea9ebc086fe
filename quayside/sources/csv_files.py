"""CSV readers and writers. All columns are read as strings to preserve leading zeros in codes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import Location
from quayside.functions.csv_records import parse_header, split_raw_cells, unquoted
from quayside.operators.columns import with_columns_no_pushdown
from quayside.sources.text_files import (
    assemble_csv_records,
    get_header_lines,
    number_lines,
    scan_lines,
)

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Use a nullValue that never occurs in the data, so unquoted empty cells are null and quoted ones stay "".
READ_BACK_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
}


@dataclass(frozen=True)
class CsvLayout:
    """The column-to-header mapping and optional columns for one type of CSV file."""

    headers: Mapping[str, str]
    optional: Sequence[str] = ()


class CsvFile(NamedTuple):
    """A parsed CSV file: valid records in `rows`, malformed lines (`line_no`, `raw_text`) in `broken`."""

    path: str
    rows: DataFrame
    broken: DataFrame

    def whole(self) -> DataFrame:
        """Return all rows, raising `ValueError` if any line is malformed."""
        (line_no,) = self.broken.agg(F.min("line_no")).first()
        if line_no:
            raise ValueError(f"Line {line_no} of {self.path} is not a CSV record.")
        return self.rows


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header names and CSV records of a file, which may be split into `Location.parts`."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(path)
    scanned_df = scan_lines(spark.read.text(path, recursiveFileLookup=True))
    split_order = F.struct(F.length("path").alias("path_length"), "path", "split_start")
    lines_df = number_lines(
        scanned_df.withColumns({"file_id": F.lit(0), "split_start": split_order})
    )
    headers_df = get_header_lines(lines_df)
    (header_names,) = headers_df.select(parse_header("header_line")).first() or (None,)
    if not header_names:
        raise ValueError(f"{path} does not start with a header line.")
    return header_names, assemble_csv_records(lines_df, headers_df)


def cell_text(cells: Column | str, index: int) -> Column:
    """Return the unquoted cell at a zero-based index of `split_raw_cells`, or null if empty or missing."""
    return F.nullif(unquoted(F.get(cells, index)), F.lit(""))


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> CsvFile:
    """Read the `layout` columns from one file, adding `file_name` and the line number as `line_id`.

    Headers may appear in any order, and extra columns are ignored. Missing optional columns and
    missing trailing cells are null. Empty lines are skipped. A line is malformed if it has too many
    cells or an improperly closed quoted cell; other lines are unaffected.
    """
    header_names, records_df = read_records(spark, path)
    missing_headers = [
        header
        for column, header in layout.headers.items()
        if header not in header_names and column not in layout.optional
    ]
    if missing_headers:
        raise ValueError(
            f"{path} lacks the columns {missing_headers}; it has {header_names}"
        )

    def get_cell(header: str) -> Column:
        return (
            cell_text("cells", header_names.index(header))
            if header in header_names
            else F.lit(None).cast("string")
        )

    cells_df = with_columns_no_pushdown(
        records_df.filter(F.col("line_text") != ""),
        cells=split_raw_cells(F.col("line_text"), loose=True),
    )
    is_well_formed = F.coalesce(
        F.array_size("cells") <= len(header_names), F.lit(False)
    )
    valid_df = cells_df.filter(is_well_formed).select(
        F.col("line_no").alias("line_id"),
        F.lit(Location(spark, path).name).alias("file_name"),
        *(get_cell(header).alias(column) for column, header in layout.headers.items()),
    )
    return CsvFile(
        path,
        valid_df,
        cells_df.filter(~is_well_formed).select(
            "line_no", F.col("line_text").alias("raw_text")
        ),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV part files with headers to a new folder. File names follow the row order."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return spark.read.options(**READ_BACK_OPTIONS).csv(path, schema)
