"""Helpers for adding columns, aligning schemas and combining DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns like `withColumns`, but block predicate pushdown on them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, so they
    would be evaluated once per reference. A single-row generator blocks pushdown on these
    columns, supports whole-stage codegen, and still lets all other filters reach the scan.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).selectExpr(
        *other_columns, f"inline(array(struct({', '.join(columns)})))"
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast the columns of `schema` by name, filling missing ones with a default or null."""
    source_types = dict(rows.dtypes)

    def conform_column(name: str, sql_type: str) -> Column | str:
        if source_types.get(name) == sql_type:
            return quoted(name)
        value = (
            F.col(quoted(name))
            if name in source_types
            else (defaults or {}).get(name, F.lit(None))
        )
        return value.cast(sql_type).alias(name)

    return rows.select(
        [conform_column(field.name, field.dataType.simpleString()) for field in schema]
    )


def quoted(name: str) -> str:
    """Quote and escape `name` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))
