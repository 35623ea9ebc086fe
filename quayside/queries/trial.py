"""Temporary sandbox warehouse in which queries run their jobs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.merge import AUDIT_COLUMNS
from quayside.scratch import create_scratch_folder
from quayside.sources.landing import Landing
from quayside.warehouse import Table, Warehouse


def open_sandbox(spark: SparkSession, data_dir: str) -> tuple[Landing, Warehouse]:
    """Return a reader for the landing tables and an empty temporary warehouse."""
    return Landing(spark, data_dir), Warehouse(spark, create_scratch_folder(spark).path)


def drop_audit_timestamps(table: Table) -> DataFrame:
    """Read a table without its audit timestamp columns."""
    return table.read().drop(*AUDIT_COLUMNS)
