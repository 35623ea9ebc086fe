"""Membership tests, data quality checks and load audit metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, key: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether each row's key is in `lookup`, which must have unique keys."""
    flagged_keys = lookup.select(*key, F.lit(True).alias(flag_col))
    return df.join(flagged_keys, list(key), "left").select(
        *df.columns, F.col(flag_col).isNotNull().alias(flag_col)
    )


def load_coverage_aggs(date_col: Column | str) -> list[Column]:
    """Build load log aggregates: the minimum date, maximum date and count of non-null dates."""
    return [
        F.min(date_col).alias("period_start"),
        F.max(date_col).alias("period_end"),
        F.count(date_col).alias("total_rows"),
    ]


def total_coverage_aggs() -> list[Column]:
    """Build aggregates that roll up partial `load_coverage_aggs` results for a whole load."""
    return [
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        F.coalesce(F.sum("total_rows"), F.lit(0)).alias("total_rows"),
    ]


def run_checks(df: DataFrame, failure_conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row per check with its checked and failed row counts and a `passed` flag.

    All checks run in a single pass over the data.
    """
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(condition).alias("bad_rows"),
        )
        for name, condition in failure_conditions.items()
    ]
    return (
        df.agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
        .withColumn("passed", F.col("bad_rows") == 0)
    )


def count_line_outcomes(
    lines: DataFrame, failure_conditions: Mapping[str, Column], key: Sequence[str] = ()
) -> DataFrame:
    """Count lines by `outcome`: the name of the first failed check, or `loaded` if none fail.

    If `key` is given, one valid line per key counts as `loaded` and its duplicates as `superseded`.
    """
    first_failure = F.coalesce(
        *(F.when(condition, name) for name, condition in failure_conditions.items())
    )
    classified = lines.select(
        F.coalesce(first_failure, F.lit("loaded")).alias("outcome"), *key
    )
    if not key:
        return classified.groupBy("outcome").agg(F.count("*").alias("line_count"))
    is_loaded = F.col("outcome") == "loaded"
    key_count = F.count_distinct(*(F.when(is_loaded, F.col(name)) for name in key))
    duplicate_count = F.when(is_loaded, F.count("*") - key_count).otherwise(0)
    counts = F.create_map(
        "outcome", F.count("*") - duplicate_count, F.lit("superseded"), duplicate_count
    )
    return (
        classified.groupBy("outcome")
        .agg(counts.alias("counts"))
        .select(F.explode("counts").alias("outcome", "line_count"))
        .filter(F.col("line_count") > 0)
    )
