"""Validity periods and type 2 slowly changing dimensions (SCD2)."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import OPEN_END


def collapse_runs(
    df: DataFrame, key: Sequence[str], date_col: str, value_columns: Sequence[str]
) -> DataFrame:
    """Collapse consecutive rows with equal `value_columns` (null-safe) into validity periods.

    The input has one row per key and day, so the number of days bounds each window partition.
    All steps reuse a single shuffle by key.
    """
    date_window = Window.partitionBy(*key).orderBy(date_col)
    state = F.struct(*value_columns)
    starts_run = ~state.eqNullSafe(F.lag(state).over(date_window))
    runs = (
        df.withColumn("_starts_run", starts_run)
        .withColumn("_run", F.count_if("_starts_run").over(date_window))
        .groupBy(*key, "_run", *value_columns)
        .agg(
            F.min(date_col).alias("valid_from"),
            F.max(date_col).alias("last_seen"),
            F.count("*").alias("observations"),
        )
    )
    valid_to = next_period_start(key, "valid_from").alias("valid_to")
    return runs.select(
        *key, "valid_from", valid_to, "last_seen", "observations", *value_columns
    )


def next_period_start(key: Sequence[str], start_col: str) -> Column:
    """Return the start of the key's next period, or `OPEN_END` if there is none."""
    next_start = F.lead(start_col).over(Window.partitionBy(*key).orderBy(start_col))
    return F.coalesce(next_start, F.lit(OPEN_END))


def apply_scd2_changes(
    history: DataFrame,
    changed_keys: DataFrame,
    effective_date: date,
    changes: Mapping[str, Column],
) -> DataFrame:
    """Close each changed key's current row on `effective_date` and open a new one with `changes`.

    `history` has `from_date` and `to_date`; `changed_keys` holds the key columns. Current rows
    starting on or after `effective_date` are unchanged, which makes the operation idempotent.
    `row_action` labels each row as `kept`, `closed` or `opened`.
    """
    flagged_keys = changed_keys.distinct().withColumn("_chosen", F.lit(True))
    needs_update = (
        F.col("_chosen")
        & (F.col("to_date") == OPEN_END)
        & (F.col("from_date") < effective_date)
    )
    actions = F.when(needs_update, F.lit(["closed", "opened"])).otherwise(
        F.lit(["kept"])
    )

    def set_on_action(action: str, name: str, value: Column | date) -> Column:
        return F.when(F.col("row_action") == action, value).otherwise(F.col(name))

    new_values = {**changes, "from_date": effective_date}
    return (
        history.join(flagged_keys, changed_keys.columns, "left")
        .select(*history.columns, F.explode(actions).alias("row_action"))
        .withColumns(
            {
                name: set_on_action("opened", name, value)
                for name, value in new_values.items()
            }
        )
        .withColumn("to_date", set_on_action("closed", "to_date", effective_date))
    )
