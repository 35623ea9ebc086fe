"""Load export facts and service health metrics from a stream of landed trade responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.jobs.exports import upsert_response_facts
from quayside.plans import exports, trade_answers
from quayside.scratch import materialize
from quayside.streaming import batches
from quayside.warehouse import Warehouse
from quayside.warehouse.schemas import FAILED_EXPORT_RESPONSES, FETCH_HEALTH


def upsert_exports(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts export facts and quarantines failed responses."""

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        facts_df = exports.build_full_facts(
            trade_answers.extract_response_rows(batch_df)
        )
        upsert_response_facts(warehouse, materialize(facts_df), "stream")
        warehouse[FAILED_EXPORT_RESPONSES].append(
            batch_df.filter(~F.col("is_good")), batch_label
        )

    validated_df = trade_answers.judge(
        trade_answers.filter_by_run_kind(responses, *trade_answers.EXPORT_RUN_KINDS)
    )
    return batches.start(
        warehouse, "exports", validated_df, write_batch, interval=interval
    )


def watch_health(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts hourly failure metrics for the trade service.

    Streaming state is three counters per run kind and hour, regardless of response volume.
    """

    def write_batch(updated_hours_df: DataFrame, batch_label: str) -> None:
        warehouse[FETCH_HEALTH].upsert(updated_hours_df)

    hourly_health_df = trade_answers.compute_hourly_health(
        trade_answers.judge(responses)
    )
    return batches.start(
        warehouse,
        "fetch_health",
        hourly_health_df,
        write_batch,
        interval=interval,
        output_mode="update",
    )
