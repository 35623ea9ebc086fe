"""Row numbers and running aggregates that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPAN_BITS = 24
_LOOK_BACK_BITS = 20


def rank_top_n(rows: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top `n` rows by `order_by`, with a 1-based `rank_no`.

    Each task keeps only its local top rows, so just the final `n` are ranked in a single partition.
    """
    top_rows = rows.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
    )


def with_position(
    rows: DataFrame, group_by: Sequence[str], ordinal: str, *, block_bits: int = 16
) -> DataFrame:
    """Add a 1-based `position` within each group, ordered by `ordinal`, an integer unique in the group.

    The ordinal's high bits partition each group into blocks, which are grouped into spans. Rows are
    numbered within their block, then offset by the row counts of preceding blocks and spans. No
    window partition exceeds 2^24 rows, regardless of group size or ordinal distribution.
    """
    rows_with_block = rows.withColumn(
        "_block", F.shiftright(F.col(ordinal).cast("long"), block_bits)
    )
    block_counts = (
        rows_with_block.groupBy(*group_by, "_block")
        .agg(F.count("*").alias("_rows"))
        .withColumn("_span", F.shiftright("_block", _SPAN_BITS))
    )
    span_offsets = (
        block_counts.groupBy(*group_by, "_span")
        .agg(F.sum("_rows").alias("_rows"))
        .select(
            *group_by, "_span", _rows_before(group_by, "_span").alias("_before_span")
        )
    )
    offset = F.col("_before_span") + _rows_before([*group_by, "_span"], "_block")
    block_offsets = block_counts.join(span_offsets, [*group_by, "_span"]).select(
        *group_by, "_block", offset.alias("_offset")
    )
    position_in_block = F.row_number().over(
        Window.partitionBy(*group_by, "_block").orderBy(ordinal)
    )
    return (
        rows_with_block.withColumn("_in_block", position_in_block)
        .join(block_offsets, [*group_by, "_block"])
        .select(
            *rows.columns, (F.col("_offset") + F.col("_in_block")).alias("position")
        )
    )


def with_preceding_max(
    rows: DataFrame, group_by: Sequence[str], ordinal: str, name: str, value: Column
) -> DataFrame:
    """Add column `name`: the maximum `value` over the group's rows with a smaller `ordinal`, a dense integer.

    Combines a running maximum within each block of ordinals with the maxima of preceding blocks.
    """

    def preceding_max(partition_by: Sequence[str], order_by: str) -> Column:
        preceding_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("_value").over(preceding_window)

    rows_with_block = rows.withColumns(
        {"_block": F.shiftright(ordinal, _LOOK_BACK_BITS), "_value": value}
    )
    block_maxima = rows_with_block.groupBy(*group_by, "_block").agg(
        F.max("_value").alias("_value")
    )
    preceding_maxima = block_maxima.select(
        *group_by, "_block", preceding_max(group_by, "_block").alias("_carried")
    )
    running_max = F.greatest(preceding_max([*group_by, "_block"], ordinal), "_carried")
    return rows_with_block.join(preceding_maxima, [*group_by, "_block"]).select(
        *rows.columns, running_max.alias(name)
    )


def _rows_before(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("_rows").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - F.col("_rows")
