"""Write a stream to the warehouse in micro-batches using `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quayside.scratch import frees_scratch, staged
from quayside.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    *,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch and a label that is stable on replay.

    The query triggers every `interval`; without one, it processes all available data and stops. It
    is checkpointed in the warehouse under `checkpoint_name` and resumes from there on restart.
    """

    @frees_scratch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with staged(warehouse.spark, batch_df) as staged_df:
            write_batch(staged_df, f"{query_id}-{batch_id:08d}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option(
            "checkpointLocation", f"{warehouse.root.path}/checkpoints/{checkpoint_name}"
        )
        .trigger(**trigger)
        .start()
    )
