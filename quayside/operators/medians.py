"""Exact medians of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.scratch import materialize


def exact_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Compute `median` and `group_rows` per group, averaging the middle two values for an even count.

    A mergeable quantile sketch first bounds each median. Clamping values to those bounds preserves
    the median but lets partial aggregation reduce nearly all rows to two counts. Only about
    one in `accuracy / 6` of a group's distinct values still needs sorting.
    """
    margin = 2 / accuracy
    measure = F.col(value_col)
    non_null_rows = df.filter(measure.isNotNull())
    bounds = non_null_rows.groupBy(*group_by).agg(
        F.count("*").alias("group_rows"),
        F.percentile_approx(measure, 0.5 - margin, accuracy).alias("_low"),
        (-F.percentile_approx(-measure, 0.5 - margin, accuracy)).alias("_high"),
    )
    # Grouping directly by the join keys would make the aggregation reuse the join's partitioning,
    # preventing adaptive query execution from splitting skewed partitions.
    group_key = F.struct(*group_by, "group_rows").alias("_group")
    counts = (
        non_null_rows.join(materialize(bounds), list(group_by))
        .groupBy(
            group_key, F.least(F.greatest(measure, "_low"), "_high").alias(value_col)
        )
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_rank",
            F.sum("_rows").over(Window.partitionBy("_group").orderBy(value_col)),
        )
    )

    def min_where(condition: Column) -> Column:
        return F.min(F.when(condition, measure))

    lower = min_where(2 * F.col("_rank") >= F.col("_group.group_rows"))
    upper = min_where(2 * F.col("_rank") > F.col("_group.group_rows"))
    return (
        counts.groupBy("_group")
        .agg(((lower + upper) / 2).alias("median"))
        .select("_group.*", "median")
    )
