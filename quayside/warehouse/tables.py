"""File-based warehouse tables with atomic commits.

Spark cannot merge into Parquet, and its overwrite modes delete data before committing. Each write
therefore goes to a new folder and is committed by a versioned JSON manifest listing the current
folders. A job that fails before writing its manifest leaves the table unchanged, readers keep the
snapshot they opened, and data files are never deleted. Each table supports one writer at a time.
"""

import io
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from functools import cached_property
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.concurrency import wait_for_earlier_steps
from quayside.filesystem import Location
from quayside.operators.columns import conform_to_schema, quoted
from quayside.operators.merge import find_new_rows, upsert
from quayside.sources import csv_files

_READ_OPTIONS = {"csv": csv_files.READ_BACK_OPTIONS}
_WRITE_OPTIONS = {"csv": csv_files.WRITE_OPTIONS, "json": {"ignoreNullFields": "false"}}
# Sorts before every data folder, because Spark infers a directory's schema from its first file.
_SCHEMA_ONLY_FOLDER = "write=-"


@dataclass(frozen=True)
class TableSpec:
    """A table's location, schema (as DDL) and key.

    A table with a `period` column is partitioned by that date or, if `daily` is set, by a derived
    `month` such as 2026-08, and then by the `split_by` columns, whose values must be plain words.
    """

    mart: str
    name: str
    columns: str
    key: Sequence[str] = ()
    period: str | None = None
    daily: bool = False
    split_by: Sequence[str] = ()
    file_format: str = "parquet"

    @property
    def sql_name(self) -> str:
        return f"{self.mart}_{self.name}"

    @property
    def partition_columns(self) -> dict[str, str]:
        """Partition column names mapped to their SQL expressions, in directory order."""
        if not self.period:
            return {"part": "'all'"}
        period_expr = (
            {"month": f"left(string({self.period}), 7)"}
            if self.daily
            else {self.period: self.period}
        )
        return period_expr | {name: name for name in self.split_by}


@dataclass(frozen=True)
class _Version:
    number: int
    #: Paths relative to `data`, such as `write=<batch>.<id>/<partition>`.
    folders: frozenset[str]


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same value."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat()).cast("timestamp_ntz")


class Table:
    """A versioned warehouse table. Every write resolves columns by name."""

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self._data = root / f"{spec.mart}/{spec.name}/data"
        self._versions = root / f"{spec.mart}/{spec.name}/versions"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.spec.columns)

    def version(self) -> int:
        """Return the latest committed version number, or 0 if the table does not exist."""
        latest, step = 0, 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def create(self) -> bool:
        """Create the table if it does not exist. Return True if it was created."""
        current = self._current()
        if not current.number:
            self._commit(current, set())
        return not current.number

    def read(self) -> DataFrame:
        """Read the current snapshot. Columns missing from older files are null.

        Filters on partition columns benefit from partition pruning.
        """
        return self._scan(self._current().folders)

    def read_months(self, start: date, end: date) -> DataFrame:
        """Read the months from `start` to `end`, inclusive, without listing other folders."""
        low = start.isoformat()[:7]
        high = end.isoformat()[:7]
        return self._scan(
            folder
            for folder in self._current().folders
            if low <= _extract_month(folder) <= high
        )

    def read_periods(self, periods_df: DataFrame) -> DataFrame:
        """Read only the partitions referenced by `periods_df`."""
        return self._scan(self._touched(self._current(), periods_df))

    def read_last_period(self) -> DataFrame:
        """Read only the latest month."""
        folders = self._current().folders
        latest_month = max(map(_extract_month, folders), default=None)
        return self._scan(
            folder for folder in folders if _extract_month(folder) == latest_month
        )

    def live_query(self) -> str:
        """Return a Spark SQL query over a Parquet table that resolves the current version on each run.

        Creates the table if needed, along with an empty Parquet file for schema inference.
        """
        self.create()
        partition_cols = self.spec.partition_columns
        placeholders = {
            name: "1970-01-01" if name == self.spec.period else "none"
            for name in partition_cols
        }
        schema_file = self._data / "/".join(
            [
                _SCHEMA_ONLY_FOLDER,
                *map("=".join, placeholders.items()),
                "columns.parquet",
            ]
        )
        if not schema_file.exists():
            buffer = io.BytesIO()
            file_schema = StructType(
                [field for field in self.schema if field.name not in partition_cols]
            )
            pq.write_table(to_arrow_schema(file_schema).empty_table(), buffer)
            schema_file.create(buffer.getvalue())

        columns = ", ".join(
            map(quoted, [*self.schema.names, *["month"] * self.spec.daily])
        )
        folders_sql = f"SELECT from_json(max(value), 'folders array<string>').folders FROM text.{quoted(self._versions.uri)}"
        path_sql = _partition_path_sql(
            {name: name for name in ("write", *partition_cols)}
        )
        return f"SELECT {columns} FROM parquet.{quoted(self._data.uri)} WHERE array_contains(({folders_sql}), {path_sql})"

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`. Unpartitioned tables preserve row order."""
        self._commit(self._current(), self._write(rows))

    def append(self, rows: DataFrame, batch: str | None = None) -> None:
        """Append rows without rewriting existing files. Appending a named `batch` again replaces it."""
        current = self._current()
        replaced = {
            folder
            for folder in current.folders
            if batch and folder.startswith(f"write={batch}.")
        }
        self._commit(
            current, (current.folders - replaced) | self._write_partitions(rows, batch)
        )

    def rewrite(
        self, periods_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the partitions referenced by `periods_df` and overwrite them.

        Other partitions are neither read nor written. Partitions left empty are dropped.
        """
        current = self._current()
        affected = self._touched(current, periods_df)
        self._commit(
            current,
            (current.folders - affected) | self._write(transform(self._scan(affected))),
        )

    def upsert(
        self, rows: DataFrame, periods_df: DataFrame | None = None, **options: Any
    ) -> None:
        """Upsert `rows` on the table's key; see `operators.merge.upsert` for the options.

        Pass `periods_df` to avoid scanning `rows` for affected partitions. It must cover all of them.
        """
        now = utc_now()
        periods_df = rows if periods_df is None else periods_df
        self.rewrite(
            periods_df,
            lambda existing_df: upsert(
                existing_df, rows, self.spec.key, now=now, **options
            ),
        )

    def insert_absent(self, rows: DataFrame) -> None:
        """Insert rows with new keys, leaving existing rows unchanged."""
        if self.spec.period:
            self.upsert(rows, insert_only=rows.columns)
        else:
            self.append(find_new_rows(rows, self.read(), self.spec.key))

    def delete(self, condition: Column, periods_df: DataFrame | None = None) -> None:
        """Delete rows matching `condition` and compact the affected partitions.

        Pass `periods_df` to limit the delete to its partitions and avoid a full table scan.
        """
        matches = F.coalesce(condition, F.lit(False))
        periods_df = self.read().where(matches) if periods_df is None else periods_df
        self.rewrite(periods_df, lambda existing_df: existing_df.where(~matches))

    def folders(self) -> list[str]:
        """Return the current version's data folders, sorted by partition."""
        sorted_folders = sorted(
            self._current().folders,
            key=lambda folder: (_extract_partition(folder), folder),
        )
        return [f"{self._data.path}/{folder}" for folder in sorted_folders]

    def superseded_folders(self) -> list[str]:
        """Return folders used only by older versions or aborted writes; they are safe to expire."""
        all_folders = self._partitions_below(
            set(self._data.names()) - {_SCHEMA_ONLY_FOLDER}
        )
        return [
            f"{self._data.path}/{folder}"
            for folder in sorted(all_folders - self._current().folders)
        ]

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:010d}.json"

    def _current(self) -> _Version:
        number = self.version()
        folders = (
            json.loads(self._version_file(number).read_text())["folders"]
            if number
            else ()
        )
        return _Version(number, frozenset(folders))

    def _commit(self, base: _Version, folders: set[str] | frozenset[str]) -> None:
        if base.number and folders == base.folders:
            return
        wait_for_earlier_steps()
        # The zero-padded version comes first so that the latest manifest sorts last lexicographically.
        manifest = json.dumps(
            {"version": f"{base.number + 1:010d}", "folders": sorted(folders)}
        )
        self._version_file(base.number + 1).create(manifest.encode())

    def _touched(self, version: _Version, periods_df: DataFrame) -> frozenset[str]:
        """Return existing folders for the partitions in `periods_df`. The date range bounds the collect."""
        if not self.spec.period or not version.folders:
            return version.folders
        partitions_df = periods_df.selectExpr(
            _partition_path_sql(self.spec.partition_columns)
        ).distinct()
        partitions = {name for (name,) in partitions_df.collect()}
        return frozenset(
            folder
            for folder in version.folders
            if _extract_partition(folder) in partitions
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in sorted(folders)]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(NULL::array<struct<{self.spec.columns}>>) LIMIT 0"
            )
        options = {
            "basePath": self._data.path,
            **_READ_OPTIONS.get(self.spec.file_format, {}),
        }
        rows = self.spark.read.load(
            paths, self.spec.file_format, self.spec.columns, **options
        )
        return rows.selectExpr(*map(quoted, self.schema.names))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows, self.schema, dict.fromkeys(("created_at", "updated_at"), utc_now())
        )

    def _write(self, rows: DataFrame) -> set[str]:
        if self.spec.period:
            return self._write_partitions(rows)
        folder = f"{_new_write_folder_name()}/part=all"
        self._save(self._conform(rows), folder)
        return {folder}

    def _write_partitions(self, rows: DataFrame, batch: str | None = None) -> set[str]:
        partition_cols = self.spec.partition_columns
        write_folder = _new_write_folder_name(batch)
        output_df = self._conform(rows).withColumns(
            {name: F.expr(expr) for name, expr in partition_cols.items()}
        )
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        self._save(
            output_df.hint("rebalance", *partition_cols),
            write_folder,
            list(partition_cols),
        )
        return self._partitions_below({write_folder})

    def _partitions_below(self, write_folders: set[str]) -> set[str]:
        paths = write_folders
        for _ in self.spec.partition_columns:
            paths = {
                f"{path}/{name}"
                for path in paths
                for name in (self._data / path).names()
                if "=" in name
            }
        return paths

    def _save(
        self, rows: DataFrame, folder: str, partition_by: list[str] | None = None
    ) -> None:
        options = _WRITE_OPTIONS.get(self.spec.file_format, {})
        rows.write.save(
            f"{self._data.path}/{folder}",
            self.spec.file_format,
            partitionBy=partition_by,
            **options,
        )


def _new_write_folder_name(batch: str | None = None) -> str:
    return f"write={batch or ''}.x{uuid.uuid4().hex}"


def _partition_path_sql(partition_cols: dict[str, str]) -> str:
    """Build the SQL for a partition path from partition column names and their expressions."""
    return " || '/' || ".join(
        f"'{name}=' || {expr}" for name, expr in partition_cols.items()
    )


def _extract_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _extract_month(folder: str) -> str:
    return _extract_partition(folder).partition("=")[2][:7]


class Warehouse:
    """All data marts under one root folder. Index by `TableSpec` to get a table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._tables: dict[TableSpec, Table] = {}

    def __getitem__(self, spec: TableSpec) -> Table:
        if spec not in self._tables:
            self._tables[spec] = Table(self.root, spec)
        return self._tables[spec]

    def create(self, specs: Iterable[TableSpec]) -> list[TableSpec]:
        """Create any missing tables and return their specs."""
        return [spec for spec in specs if self[spec].create()]
