"""Ingestion logging and failed request tracking for each data mart."""

import time
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.attempts import has_failed
from quayside.operators.merge import find_new_rows
from quayside.operators.ranking import rank_top_n
from quayside.scratch import staged
from quayside.warehouse.tables import Table, utc_now


class AuditLogger:
    """Writes a run's audit log rows, measuring duration from when the logger was created."""

    def __init__(self, log_table: Table, dataset_name: str):
        self._log = log_table
        self._dataset_name = dataset_name
        self._started = time.monotonic()

    def record(
        self,
        entries_df: DataFrame | None = None,
        batch: str | None = None,
        **values: Any
    ) -> None:
        """Append `entries_df` (or a single row if omitted) to the log, with `values` as literal columns.

        Call this last: a log row indicates that all preceding writes have completed.
        """
        entries_df = (
            self._log.spark.range(1, numPartitions=1)
            if entries_df is None
            else entries_df
        )
        constants = {
            "dataset_name": self._dataset_name,
            "duration_seconds": time.monotonic() - self._started,
            "ingested_at": utc_now(),
            **(
                {}
                if "status" in entries_df.columns
                else {"status": load_status(values.get("rejected_lines", 0))}
            ),
            **values,
        }
        log_df = entries_df.withColumns(
            {name: F.lit(value) for name, value in constants.items()}
        )
        self._log.append(log_df, batch)


def load_status(error_count: Column | int) -> Column:
    """Return `PARTIAL` if any requests are still failing or input was rejected, otherwise `SUCCESS`."""
    return F.when(F.lit(error_count) > 0, "PARTIAL").otherwise("SUCCESS")


def get_latest_entries(
    log_table: Table, tiebreaker_col: str = "file_or_source", limit: int = 5
) -> DataFrame:
    """Return the most recent log entries."""
    return rank_top_n(
        log_table.read(), limit, [F.desc("ingested_at"), F.desc(tiebreaker_col)]
    )


def record_failures(failures_table: Table, outcomes_df: DataFrame) -> None:
    """Upsert failed requests from `outcomes_df` into the failures table and remove those that succeeded.

    The write is skipped if the table would be unchanged.
    """
    existing_df = failures_table.read()
    failed_df = outcomes_df.filter(has_failed()).select(existing_df.columns)
    if not failures_table.folders():
        failures_table.append(failed_df)
        return
    unresolved_df = find_new_rows(existing_df, outcomes_df, failures_table.spec.key)
    with staged(
        failures_table.spark, unresolved_df.unionByName(failed_df)
    ) as updated_df:
        diff_df = (
            updated_df.union(existing_df)
            .groupBy(existing_df.columns)
            .count()
            .filter(F.col("count") != 2)
        )
        if not diff_df.isEmpty():
            failures_table.replace(updated_df)
