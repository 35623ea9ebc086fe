"""Monthly coverage of the fact tables in all marts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month, months_between
from quayside.functions.numbers import null_to_zero
from quayside.operators.columns import union_all
from quayside.plans.customs_lines import commodity_code
from quayside.warehouse import TableSpec
from quayside.warehouse.schemas import (
    DAILY_PRICES,
    FOOD_EXPORTS,
    RATES,
    TRADE_FACTS_BY_BREAKDOWN,
)


def summarize_monthly_coverage(
    read_table: Callable[[TableSpec], DataFrame], start: date, end: date
) -> DataFrame:
    """Return one row per fact table and month from `start` to `end`, including months with no facts.

    `read_table` must return a table's facts for those months. Trade totals are null for rates and prices.
    """
    if start.replace(day=1) > end:
        raise ValueError("The first month must not come after the last.")
    trade_tables = {
        FOOD_EXPORTS: ["hs_11_code", F.lit("EXPORT"), "value_thb"],
        **{
            spec: [commodity_code(), "trade_type", "value_thb"]
            for spec in TRADE_FACTS_BY_BREAKDOWN.values()
        },
    }
    fact_tables = {
        RATES: ["currency_code"],
        DAILY_PRICES: ["product_id"],
        **trade_tables,
    }
    column_names = ["fact_table", "day", "item", "trade_type", "value_thb"]
    facts = union_all(
        read_table(spec)
        .select(F.lit(spec.name), spec.period, *columns)
        .toDF(*column_names[: 2 + len(columns)])
        for spec, columns in fact_tables.items()
    )
    month_spine = (
        facts.sparkSession.range(1, numPartitions=1)
        .select(
            F.explode(F.lit([spec.name for spec in fact_tables])).alias("fact_table")
        )
        .withColumn("month_date", F.explode(F.lit(list(months_between(start, end)))))
    )

    def sum_trade_value(trade_type: str) -> Column:
        value = null_to_zero(
            F.sum(F.when(F.col("trade_type") == trade_type, F.col("value_thb"))),
            "decimal(30,4)",
        )
        return F.when(
            F.col("fact_table").isin([spec.name for spec in trade_tables]), value
        )

    return (
        union_all(
            [facts.withColumn("month_date", truncate_to_month("day")), month_spine]
        )
        .groupBy("fact_table", "month_date")
        .agg(
            F.count("day").alias("fact_rows"),
            F.count_distinct("item").alias("item_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            sum_trade_value("IMPORT").alias("import_thb"),
            sum_trade_value("EXPORT").alias("export_thb"),
        )
    )
