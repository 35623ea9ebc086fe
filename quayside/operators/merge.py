"""Upserts of source rows into a target DataFrame."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# When a key was first inserted, when its values last changed, and when it was last loaded.
AUDIT_COLUMNS = ("created_at", "updated_at", "loaded_at")


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    *,
    defaults: Mapping[str, Any] | None = None,
    keep_known: bool = False,
    insert_only: Sequence[str] = (),
    version: Sequence[str] = (),
    version_scope: str | None = None,
    now: Column | None = None,
) -> DataFrame:
    """Return `target` with `source` upserted into it. Keys must be unique and non-null on each side.

    Columns are matched by name. For an existing key, source values overwrite target values, even
    when null. Columns missing from `source` are unchanged. These options adjust that behavior:

    defaults: initial values to use instead of null for a new key, before its source row is applied.
    keep_known: if true, source nulls never overwrite target values.
    insert_only: columns that are set on insert and never updated.
    version: columns that order a key's rows. Source rows older than the target row are ignored,
        which makes the upsert idempotent and independent of arrival order.
    version_scope: a column that must match for versions to be compared; otherwise the source row applies.
    now: the timestamp for any `AUDIT_COLUMNS` present in `target`.
    """
    audit_columns = [
        name for name in target.columns if name in AUDIT_COLUMNS and now is not None
    ]
    value_columns = [
        name for name in target.columns if name not in (*key, *audit_columns)
    ]
    shared_columns = [name for name in value_columns if name in source.columns]

    updates = source.select(
        *key, F.struct(F.lit(True).alias("_present"), *shared_columns).alias("_new")
    )
    joined = target.withColumn("_stored", F.lit(True)).join(updates, list(key), "full")
    is_insert = F.col("_stored").isNull()
    should_apply = F.col("_new").isNotNull()
    if version:
        not_older = F.struct(*(f"_new.{name}" for name in version)) >= F.struct(
            *version
        )
        if version_scope:
            not_older |= ~F.equal_null(f"_new.{version_scope}", version_scope)
        should_apply = is_insert | (should_apply & not_older)

    def merge_column(name: str) -> Column:
        target_value = F.col(name)
        if defaults and name in defaults:
            target_value = F.when(is_insert, defaults[name]).otherwise(target_value)
        if name not in shared_columns:
            return target_value
        new_value = (
            F.coalesce(f"_new.{name}", target_value)
            if keep_known
            else F.col(f"_new.{name}")
        )
        return F.when(
            is_insert if name in insert_only else should_apply, new_value
        ).otherwise(target_value)

    merged_columns = {name: merge_column(name) for name in value_columns}
    has_changed = reduce(
        operator.or_,
        (~merged_columns[name].eqNullSafe(F.col(name)) for name in shared_columns),
        is_insert,
    )
    for name, should_refresh in zip(
        AUDIT_COLUMNS, (is_insert, has_changed, should_apply)
    ):
        if name in audit_columns:
            merged_columns[name] = F.when(should_refresh, now).otherwise(F.col(name))
    return joined.withColumns(merged_columns).select(target.columns)


def find_new_rows(
    source: DataFrame, target: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in `target`, using a null-safe anti join."""
    existing_keys = target.select([F.col(name).alias(f"_known_{name}") for name in key])
    join_condition = [F.col(name).eqNullSafe(F.col(f"_known_{name}")) for name in key]
    return source.join(existing_keys, join_condition, "left_anti")


def row_action(since: Column) -> Column:
    """Use audit columns to label a row as `inserted`, `updated` or `kept` by loads at or after `since`."""
    was_loaded = F.col("loaded_at") >= since
    return (
        F.when(
            was_loaded & F.col("created_at").between(since, F.col("loaded_at")),
            "inserted",
        )
        .when(was_loaded, "updated")
        .otherwise("kept")
        .alias("row_action")
    )
