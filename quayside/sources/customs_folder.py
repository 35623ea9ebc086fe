"""Read a folder of downloaded customs files into the delivery and line landing schemas."""

import hashlib
import re
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.filesystem import Location
from quayside.scratch import materialize
from quayside.sources.landing import SCHEMAS
from quayside.sources.text_files import (
    assemble_csv_records,
    compute_file_hashes,
    get_header_lines,
    number_lines,
    scan_lines,
    scanned_path,
)

_DATASET_FOLDER = re.compile(r".*/(ctm_[0-9]+_[0-9]+)[^/]*/(?:csv/)?[^/]+")
_NO_LINES = hashlib.md5(usedforsecurity=False).hexdigest()


class CustomsDownloads:
    """Reader for the CSV files in `<dataset id>*/csv/` under a folder.

    `files` has one `customs_files` row per file, including empty files, with the header not yet set.
    File IDs start at `after_file_id` + 1 and are ordered by modification time, then path.
    """

    def __init__(self, spark: SparkSession, folder: str, after_file_id: int = 0):
        self._folder = Location(spark, folder)
        csv_files = sorted(
            (mtime, uri)
            for uri, mtime in self._folder.files()
            if uri.lower().endswith(".csv")
        )
        rows = [
            {
                "file_id": file_id,
                "dataset_id": (
                    match[1] if (match := _DATASET_FOLDER.fullmatch(uri)) else ""
                ),
                "resource_name": uri.rpartition("/")[2],
                "resource_format": "CSV",
                "resource_url": uri,
                "landed_at": datetime(1970, 1, 1) + timedelta(milliseconds=mtime),
            }
            for file_id, (mtime, uri) in enumerate(csv_files, after_file_id + 1)
        ]
        schema = StructType.fromDDL(SCHEMAS["customs_files"])
        self.files = spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    def hashed(self, selected_df: DataFrame) -> DataFrame:
        """Return all `files`, computing `file_hash` for the selected ones in one scan without copying data."""
        hashes_df = compute_file_hashes(self._scan(selected_df)).withColumnRenamed(
            "path", "resource_url"
        )
        return materialize(
            self.files.join(hashes_df, "resource_url", "left").fillna(
                {"file_hash": _NO_LINES}
            )
        )

    def landed(
        self, files_df: DataFrame, selected_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return `files_df` with headers for the selected files, and their records as `customs_lines`."""
        file_ids_df = self.files.select("file_id", F.col("resource_url").alias("path"))
        lines_df = number_lines(self._scan(selected_df).join(file_ids_df, "path"))
        headers_df = get_header_lines(lines_df)
        records_df = assemble_csv_records(lines_df, headers_df).select(
            F.col("line_no").alias("line_id"), "file_id", "line_text"
        )
        return (
            files_df.drop("header_line").join(headers_df, "file_id", "left"),
            records_df,
        )

    def _scan(self, selected_df: DataFrame) -> DataFrame:
        """Scan the lines of the selected files. Spark prunes the other files without opening them."""
        paths = [path for (path,) in selected_df.select("resource_url").collect()]
        text_df = self._folder.spark.read.text(
            self._folder.path, recursiveFileLookup=True
        )
        return scan_lines(text_df.where(scanned_path().isin(paths)))
