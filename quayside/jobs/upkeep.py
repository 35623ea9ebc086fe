"""Warehouse-wide maintenance jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.jobs import Report, catalog
from quayside.plans import periods, quality
from quayside.scratch import frees_scratch, materialize
from quayside.warehouse import TableSpec, Warehouse, schemas


def initialise(warehouse: Warehouse) -> DataFrame:
    """Create any missing mart tables and publish their SQL views.

    Existing rows are unchanged. Returns one row per table with its row count and whether it was created.
    """
    created = warehouse.create(schemas.ALL_MARTS)
    catalog.publish_views(warehouse)

    def describe_table(spec: TableSpec) -> Column:
        metadata = {
            "mart": spec.mart,
            "table_name": spec.name,
            "key_columns": ",".join(spec.key),
            "was_created": spec in created,
        }
        table = warehouse[spec]
        row_count = (
            table.read().agg(F.count("*")).scalar() if table.folders() else F.lit(0)
        )
        return F.struct(
            *(F.lit(value).alias(name) for name, value in metadata.items()),
            row_count.cast("bigint").alias("row_count"),
        )

    table_summaries = F.array(*map(describe_table, schemas.ALL_MARTS))
    return warehouse.spark.range(1, numPartitions=1).select(F.inline(table_summaries))


def build_period_report(
    warehouse: Warehouse, start: date, end: date | None = None
) -> DataFrame:
    """Report each fact table's monthly coverage from `start` to `end`, reading only those partitions."""
    end = end or start
    return periods.summarize_monthly_coverage(
        lambda spec: warehouse[spec].read_months(start, end), start, end
    )


@frees_scratch
def check_quality(warehouse: Warehouse) -> Report:
    """Run all integrity checks on the marts and return the results with an overall verdict."""
    checks = materialize(quality.run_all_checks(lambda spec: warehouse[spec].read()))
    return {"checks": checks, "verdict": quality.summarize_checks(checks)}


def compact(warehouse: Warehouse) -> list[str]:
    """Compact tables with appended batches and return the superseded folders that can be expired.

    Run only while no stream is writing: replayed batches can no longer be detected after compaction.
    """
    tables = [warehouse[spec] for spec in schemas.ALL_MARTS]
    for table in tables:
        if not table.spec.period and len(table.folders()) > 1:
            table.replace(table.read().hint("rebalance"))
    return [folder for table in tables for folder in table.superseded_folders()]
