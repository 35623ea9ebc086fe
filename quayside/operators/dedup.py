"""Deduplication by key using an explicit ordering.

These use aggregations rather than window functions: each task partially aggregates its rows before
the shuffle, so a skewed key costs no more than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def first_occurrences(df: DataFrame, columns: Sequence[str], ordinal: str) -> DataFrame:
    """Return each distinct combination of `columns` with its minimum `ordinal`.

    Fact files repeat the same description on every line; this deduplicates them before cleaning.
    """
    return df.groupBy(*columns).agg(F.min(ordinal).alias(ordinal))


def first_non_null(value: Column | str, order_by: Order) -> Column:
    """Build an aggregate for the first non-null value, ordered by `order_by`."""
    return F.min_by(value, F.when(F.isnotnull(value), _sort_key(order_by)))


def last_non_null(value: Column | str, order_by: Order) -> Column:
    """Build an aggregate for the last non-null value, ordered by `order_by`."""
    return F.max_by(value, F.when(F.isnotnull(value), _sort_key(order_by)))


def _sort_key(order_by: Order) -> Column:
    """Build a sort key, leaving a single column unwrapped so fixed-width types can use hash aggregation."""
    if len(order_by) > 1:
        return F.struct(*order_by)
    return F.col(order_by[0]) if isinstance(order_by[0], str) else order_by[0]


def _select_row_per_key(
    df: DataFrame, key: Sequence[str], order_by: Order, agg_fn: Callable[..., Column]
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in key]
    sort_key = _sort_key(order_by)
    if len(order_by) == 1:
        return (
            df.groupBy(*key)
            .agg(*(agg_fn(name, sort_key).alias(name) for name in value_columns))
            .select(df.columns)
        )
    deduplicated = df.groupBy(*key).agg(
        agg_fn(F.struct(*value_columns), sort_key).alias("_row")
    )
    return deduplicated.select(
        [name if name in key else f"_row.{name}" for name in df.columns]
    )
