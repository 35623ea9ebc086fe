"""Long-to-wide pivots, each implemented as a single aggregation with one shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.dedup import Order, first_non_null


def pivot_first(
    df: DataFrame, key: Sequence[str], measures: Sequence[str], order_by: Order
) -> DataFrame:
    """Pivot on `measure`, taking the first non-null `value` for each of `measures`.

    Keys with no non-null values are dropped.
    """
    return (
        df.filter(F.col("measure").isin(*measures) & F.col("value").isNotNull())
        .groupBy(*key)
        .agg(
            *(
                first_non_null(_measure_value(name), order_by).alias(name)
                for name in measures
            )
        )
    )


def pivot_sum(
    df: DataFrame, key: Sequence[str], measures: Sequence[str], sql_type: str
) -> DataFrame:
    """Pivot on `measure`, summing `value` for each of `measures` and casting to `sql_type`.

    A measure defaults to 0 if it is missing or its sum does not fit the type. `overflowed_sums`
    counts the sums that do not fit, and `source_rows` counts the input rows per key.
    """
    zero = F.lit(0).cast(sql_type)
    totals = {
        name: F.try_sum(F.coalesce(_measure_value(name), F.lit(0))).try_cast(sql_type)
        for name in measures
    }
    return df.groupBy(*key).agg(
        *(F.coalesce(total, zero).alias(name) for name, total in totals.items()),
        sum(total.isNull().cast("int") for total in totals.values()).alias(
            "overflowed_sums"
        ),
        F.count("*").alias("source_rows"),
    )


def _measure_value(measure: str) -> Column:
    return F.when(F.col("measure") == measure, F.col("value"))
