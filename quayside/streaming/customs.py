"""Load customs facts from a stream of lines from new and restated files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.concurrency import run_concurrently
from quayside.jobs.customs import list_breakdowns, keep_rejected
from quayside.operators.columns import conform_to_schema, union_all
from quayside.operators.integrity import with_membership_flag
from quayside.plans import customs_loads
from quayside.plans.customs_catalog import build_csv_deliveries
from quayside.plans.customs_lines import is_valid, parse_lines
from quayside.scratch import materialize, staged
from quayside.streaming import batches
from quayside.warehouse import Warehouse
from quayside.warehouse.schemas import (
    CONTROL_TOTALS,
    DELIVERED_MONTHS,
    TRADE_FACTS_BY_BREAKDOWN,
)

_LINE_KEY = ["file_id", "line_id"]


def restate_facts(
    warehouse: Warehouse,
    files: DataFrame,
    lines: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the facts and their monthly control totals. `files` is a static table.

    Each month uses the delivery with the highest `file_id` that covers it. New lines can only extend
    a delivery's coverage, so superseded lines never become current again and can be discarded.
    """
    parsed = parse_lines(materialize(build_csv_deliveries(files)), lines)
    return batches.start(
        warehouse,
        "customs",
        parsed,
        partial(_write_batch, warehouse),
        interval=interval,
    )


def _write_batch(warehouse: Warehouse, parsed: DataFrame, batch: str) -> None:
    valid_df = parsed.filter(is_valid())
    batch_months_df = valid_df.select("file_id", *customs_loads.MONTH_KEY).distinct()
    warehouse[DELIVERED_MONTHS].insert_absent(batch_months_df)
    with staged(
        warehouse.spark, _resolve_month_owners(warehouse, batch_months_df)
    ) as latest_deliveries_df:
        restated_dfs = run_concurrently(
            warehouse.spark,
            lambda: keep_rejected(warehouse, parsed, batch),
            *(
                partial(
                    _restate_months,
                    warehouse,
                    breakdown,
                    latest_deliveries_df,
                    valid_df,
                )
                for breakdown in list_breakdowns(latest_deliveries_df)
            ),
        )[1:]
        if restated_dfs:
            totals_df = (
                union_all(restated_dfs)
                .groupBy("file_id", "period_date")
                .agg(
                    F.count("*").alias("fact_rows"),
                    F.sum("value_thb").alias("total_value_thb"),
                )
            )
            warehouse[CONTROL_TOTALS].upsert(
                latest_deliveries_df.join(
                    totals_df, ["file_id", "period_date"], "left"
                ).fillna(0)
            )


def _resolve_month_owners(
    warehouse: Warehouse, batch_months_df: DataFrame
) -> DataFrame:
    """Return the months whose latest delivery has lines in this batch.

    `was_owner` is true if that delivery was already the latest one for the month.
    """
    covered_months_df = (
        warehouse[DELIVERED_MONTHS]
        .read()
        .join(batch_months_df, "file_id", "left_semi")
        .groupBy("file_id", "dataset_id")
        .agg(F.collect_set("period_date").alias("months"))
        .withColumn(
            "period_date", F.explode(customs_loads.replaced_months(F.col("months")))
        )
    )
    delivery_month_key = [*customs_loads.MONTH_KEY, "file_id"]
    control_totals_df = warehouse[CONTROL_TOTALS].read()
    latest_deliveries_df = customs_loads.get_latest_delivery_per_month(
        union_all([covered_months_df, control_totals_df]).select(delivery_month_key)
    )
    return with_membership_flag(
        latest_deliveries_df.join(batch_months_df, "file_id", "left_semi"),
        control_totals_df,
        delivery_month_key,
        "was_owner",
    )


def _restate_months(
    warehouse: Warehouse, breakdown: str, won: DataFrame, valid: DataFrame
) -> DataFrame:
    """Restate each month in `won` to exactly its latest delivery's lines, and return those months' facts.

    A month is rewritten only if its latest delivery changed; otherwise new lines are appended.
    """
    table = warehouse[TRADE_FACTS_BY_BREAKDOWN[breakdown]]
    months_df = won.filter(F.col("breakdown") == breakdown)
    rewrite_months_df = months_df.filter(~F.col("was_owner"))
    append_months_df = months_df.filter("was_owner")

    def find_new_lines(deliveries_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return conform_to_schema(
            customs_loads.select_latest_delivery_lines(valid, deliveries_df).join(
                existing_df, _LINE_KEY, "left_anti"
            ),
            table.schema,
        )

    def replace_superseded_lines(existing_df: DataFrame) -> DataFrame:
        return customs_loads.select_latest_delivery_lines(
            existing_df, rewrite_months_df
        ).unionByName(find_new_lines(rewrite_months_df, existing_df))

    if not rewrite_months_df.isEmpty():
        table.rewrite(rewrite_months_df, replace_superseded_lines)
    if not append_months_df.isEmpty():
        table.append(
            find_new_lines(append_months_df, table.read_periods(append_months_df))
        )
    return table.read_periods(months_df)
