"""Determine which customs deliveries to load and which months each one overwrites.

Customs facts have no primary key: a delivery overwrites whole months. Instead of applying deliveries
sequentially, the final state is computed from one row per delivery and month.
Lines are parsed once, and those superseded by a later delivery are never loaded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.functions.numbers import null_to_zero
from quayside.functions.text import null_to_empty
from quayside.operators.columns import union_all
from quayside.operators.dedup import last_per_key
from quayside.operators.digests import compute_content_digests
from quayside.operators.integrity import with_membership_flag
from quayside.plans.customs_catalog import (
    FILE_KEY,
    build_csv_deliveries,
    with_dataset_kind,
)
from quayside.plans.customs_lines import is_valid, parse_lines
from quayside.scratch import materialize

MONTH_KEY = ["dataset_id", "period_date"]
CONTENT_KEY = [*FILE_KEY, "file_hash"]
# A whole-file checksum would force each file through a single task, so the logged hash differs from md5sum's.
HASH_KIND = "md5 of ordered line hashes"


def with_content_hash(
    deliveries: DataFrame, lines: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Add a `file_hash` of each delivery's header and lines, unless the column already exists.

    If `condition` is given, deliveries that do not match it are hashed on their header only.
    """
    if "file_hash" in deliveries.columns:
        return deliveries
    to_hash = deliveries if condition is None else deliveries.filter(condition)
    body_hashes = compute_content_digests(
        lines.join(to_hash, "file_id", "left_semi"), ["file_id"], F.md5
    )
    file_hash = F.md5(F.concat_ws("\n", null_to_empty("header_line"), "file_hash"))
    return deliveries.join(body_hashes, "file_id", "left").withColumn(
        "file_hash", file_hash
    )


def with_line_totals(deliveries: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Add each delivery's control totals and a `months` map of its row count and value per month."""
    monthly_totals = parsed_lines.groupBy("file_id", "period_date").agg(
        F.count("*").alias("fact_rows"), F.sum("value_thb").alias("total_value_thb")
    )
    has_period = F.col("period_date").isNotNull()
    month_entry = F.struct("period_date", F.struct("fact_rows", "total_value_thb"))
    file_totals = monthly_totals.groupBy("file_id").agg(
        F.map_from_entries(F.collect_list(F.when(has_period, month_entry))).alias(
            "months"
        ),
        F.min("period_date").alias("period_start"),
        F.max("period_date").alias("period_end"),
        F.sum(F.when(has_period, F.col("fact_rows"))).alias("rows_loaded"),
        F.sum(F.when(~has_period, F.col("fact_rows"))).alias("rows_rejected"),
        F.sum("total_value_thb").alias("total_value_thb"),
    )
    return deliveries.join(file_totals, "file_id", "left")


def classify_deliveries(
    delivery_totals: DataFrame, load_log: DataFrame | None = None
) -> DataFrame:
    """Add each delivery's `status`. Duplicates of earlier content in this batch or `load_log` are `SKIPPED`."""
    is_duplicate = F.col("file_id") > F.min("file_id").over(
        Window.partitionBy(*CONTENT_KEY)
    )
    status = _unusable_status().when(is_duplicate, "SKIPPED").otherwise("SUCCESS")
    if load_log is not None:
        loaded_keys = select_loaded_deliveries(load_log).select(CONTENT_KEY).distinct()
        delivery_totals = with_membership_flag(
            delivery_totals, loaded_keys, CONTENT_KEY, "was_loaded"
        )
        status = F.when(F.col("was_loaded"), "SKIPPED").otherwise(status)
    return _with_load_metrics(delivery_totals.withColumn("status", status))


def with_last_loaded(deliveries: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add `logged_hash` from the file's latest successful load, and flag whether it `is_unchanged` since.

    A delivery that predates that load is treated as already processed and takes the logged hash.
    """
    latest_loads = (
        select_loaded_deliveries(load_log)
        .groupBy(FILE_KEY)
        .agg(
            F.max_by("file_hash", F.struct("ingested_at", "file_id")).alias(
                "logged_hash"
            ),
            F.max("file_id").alias("logged_id"),
            F.max("landed_at").alias("logged_landing"),
        )
    )
    is_processed = (F.col("file_id") < F.col("logged_id")) & (
        F.col("landed_at") <= F.col("logged_landing")
    )
    running_window = Window.partitionBy(*FILE_KEY).orderBy("file_id")
    return (
        deliveries.join(latest_loads, FILE_KEY, "left")
        .withColumn(
            "file_hash",
            F.when(is_processed, F.col("logged_hash")).otherwise(F.col("file_hash")),
        )
        .withColumn(
            "is_unchanged",
            F.bool_and(F.equal_null("file_hash", "logged_hash")).over(running_window),
        )
    )


def classify_restatements(delivery_totals: DataFrame) -> DataFrame:
    """Add each delivery's `outcome` and `status`. Requires the columns from `with_last_loaded`.

    After any usable delivery, the stored content matches it whether or not a load was needed.
    Comparing with the previous usable delivery is therefore equivalent to comparing with the last load.
    """
    unusable_status = F.when(~F.col("is_unchanged"), _unusable_status())
    file_window = Window.partitionBy(*FILE_KEY, unusable_status.isNull()).orderBy(
        "file_id"
    )
    previous_hash = F.coalesce(F.lag("file_hash").over(file_window), "logged_hash")
    change_type = (
        F.when(previous_hash.isNull(), "NEW")
        .when(previous_hash == F.col("file_hash"), "UP_TO_DATE")
        .otherwise("RESTATED")
    )
    outcome = F.col("outcome")
    classified_deliveries = delivery_totals.withColumn(
        "outcome", F.coalesce(unusable_status, change_type)
    ).withColumn(
        "status", F.when(outcome.isin("NEW", "RESTATED"), "SUCCESS").otherwise(outcome)
    )
    return _with_load_metrics(classified_deliveries)


def select_loaded_deliveries(classified_deliveries: DataFrame) -> DataFrame:
    """Return the deliveries with status `SUCCESS`, which are the ones that change facts."""
    return classified_deliveries.filter(F.col("status") == "SUCCESS")


def select_loaded_lines(
    classified_deliveries: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Return the valid lines of all loaded deliveries, including lines superseded by a later delivery."""
    return parsed_lines.filter(is_valid()).join(
        select_loaded_deliveries(classified_deliveries), "file_id", "left_semi"
    )


def replaced_months(months: Column) -> Column:
    """Return the months a file overwrites: its month if it has only one, else every month of its years."""

    def expand_year(year: Column) -> Column:
        month_numbers = F.sequence(F.lit(1), F.lit(12))
        return F.transform(
            month_numbers, lambda month: F.make_date(year, month, F.lit(1))
        )

    years = F.array_distinct(F.transform(months, F.year))
    return F.when(F.size(months) == 1, months).otherwise(
        F.flatten(F.transform(years, expand_year))
    )


def explode_covered_months(classified_deliveries: DataFrame) -> DataFrame:
    """Return one row per loaded delivery and month it overwrites, with its row count and value for that month."""
    month_totals = F.try_element_at("months", F.col("period_date"))
    return (
        select_loaded_deliveries(classified_deliveries)
        .withColumn("period_date", F.explode(replaced_months(F.map_keys("months"))))
        .select(
            *MONTH_KEY,
            "file_id",
            null_to_zero(month_totals["fact_rows"]).alias("fact_rows"),
            null_to_zero(month_totals["total_value_thb"], "decimal(28,2)").alias(
                "total_value_thb"
            ),
        )
    )


def with_previous_delivery(
    covered_months: DataFrame, stored_months: DataFrame | None = None
) -> DataFrame:
    """Add `old_file_id` and `old_rows` from the previous delivery for each dataset and month.

    Rows in `stored_months` are ordered before all rows in `covered_months`.
    """
    all_months = covered_months.withColumn("is_new", F.lit(True))
    if stored_months is not None:
        all_months = union_all(
            [all_months, stored_months.withColumn("is_new", F.lit(False))]
        )
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("is_new", "file_id")
    lag_columns = {
        "old_file_id": F.lag("file_id").over(month_window),
        "old_rows": F.lag("fact_rows", default=0).over(month_window),
    }
    return all_months.withColumns(lag_columns).filter("is_new").drop("is_new")


def get_latest_delivery_per_month(covered_months: DataFrame) -> DataFrame:
    """Return the latest delivery covering each dataset and month."""
    return with_dataset_kind(last_per_key(covered_months, MONTH_KEY, ["file_id"]))


def select_latest_delivery_lines(
    lines: DataFrame, latest_deliveries: DataFrame
) -> DataFrame:
    """Return the lines that belong to the latest delivery for their month."""
    return lines.join(latest_deliveries, ["file_id", "period_date"], "left_semi")


def replay_deliveries(
    files: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the classified deliveries and parsed lines for a full load into an empty warehouse.

    Hashes are not logged here, so only files delivered more than once need one.
    """
    delivery_count = F.count("*").over(Window.partitionBy(*FILE_KEY))
    deliveries = materialize(
        build_csv_deliveries(files).withColumn("is_redelivered", delivery_count > 1)
    )
    hashed_deliveries, parsed_lines = run_concurrently(
        files.sparkSession,
        lambda: materialize(
            with_content_hash(deliveries, lines, F.col("is_redelivered"))
        ),
        lambda: materialize(parse_lines(deliveries, lines)),
    )
    return (
        materialize(
            classify_deliveries(with_line_totals(hashed_deliveries, parsed_lines))
        ),
        parsed_lines,
    )


def build_current_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the current facts across all breakdowns after replaying every delivery."""
    deliveries, parsed_lines = replay_deliveries(files, lines)
    return select_latest_delivery_lines(
        parsed_lines, get_latest_delivery_per_month(explode_covered_months(deliveries))
    )


def _unusable_status() -> Column:
    return F.when(~F.col("header_ok"), "FAILED").when(
        F.col("rows_loaded").isNull(), "EMPTY"
    )


def _with_load_metrics(classified_deliveries: DataFrame) -> DataFrame:
    def when_loaded(value: Column) -> Column:
        return F.when(F.col("status") == "SUCCESS", value)

    scope = F.when(F.size("months") == 1, "month").otherwise("year")
    return classified_deliveries.withColumns(
        {
            "replace_scope": when_loaded(scope),
            "period_start": when_loaded(F.col("period_start")),
            "period_end": when_loaded(F.col("period_end")),
            "rows_loaded": null_to_zero(when_loaded(F.col("rows_loaded"))),
            "rows_rejected": null_to_zero(when_loaded(F.col("rows_rejected"))),
            "total_value_thb": null_to_zero(
                when_loaded(F.col("total_value_thb")), "decimal(20,2)"
            ),
        }
    )
