"""Integrity checks for each mart and reconciliation of input line counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import union_all
from quayside.operators.integrity import (
    count_line_outcomes,
    run_checks,
    with_membership_flag,
)
from quayside.plans import exports, fx, fx_reports, price_reports, prices
from quayside.scratch import materialize
from quayside.warehouse import TableSpec, schemas


def run_all_checks(read_table: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Run two integrity checks per mart, loading each table with `read_table`."""
    is_orphan = ~F.col("is_known")

    def check_facts(
        facts: DataFrame, dimension: TableSpec, **failure_conditions: Column
    ) -> DataFrame:
        flagged_facts = with_membership_flag(
            facts, read_table(dimension), dimension.key, "is_known"
        )
        return run_checks(flagged_facts, failure_conditions)

    trade_facts = _with_known_commodity_flag(
        read_table(schemas.TRADE_FACTS_BY_BREAKDOWN["country"]),
        read_table(schemas.CUSTOMS_CODES),
    ).withColumn("country_code", F.upper("country_code"))
    check_results = [
        check_facts(
            read_table(schemas.RATES),
            schemas.CURRENCIES,
            fx_all_null=fx_reports.has_no_rate(),
            fx_orphans=is_orphan,
        ),
        check_facts(
            read_table(schemas.DAILY_PRICES),
            schemas.PRODUCTS,
            price_orphans=is_orphan,
            price_inverted=price_reports.is_inverted(),
        ),
        check_facts(
            trade_facts,
            schemas.CUSTOMS_COUNTRIES,
            customs_unmatched_codes=~F.col("has_code"),
            customs_unknown_countries=is_orphan,
        ),
        check_facts(
            read_table(schemas.FOOD_EXPORTS),
            schemas.TARIFF_CODES,
            export_zero_rows=exports.is_zero_fact(),
            export_orphan_codes=is_orphan,
        ),
    ]
    return union_all(check_results)


def check_commodity_integrity(country_facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Check that every country fact's commodity exists in the customs tariff dimension."""
    flagged_facts = _with_known_commodity_flag(country_facts, codes)
    return run_checks(flagged_facts, {"customs_unmatched_codes": ~F.col("has_code")})


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Return one row with the check count, the names of failed checks and whether all passed."""
    failed_checks = F.collect_list(F.when(~F.col("passed"), F.col("check_name")))
    return check_results.agg(
        F.count("*").alias("checks"),
        F.array_join(F.sort_array(failed_checks), ",").alias("failed_checks"),
        F.bool_and("passed").alias("passed"),
    )


def summarize_line_outcomes(
    fx_lines: DataFrame, price_lines: DataFrame, export_history: DataFrame
) -> DataFrame:
    """Count each history file's loaded lines and its rejected lines by reason."""
    fx_rules = {
        "bad_date": F.isnull("rate_date"),
        "no_key": F.isnull("currency_code"),
        "out_of_scope": F.isnull("measure"),
        "bad_value": F.isnull("value"),
    }
    price_rules = {"bad_date": F.isnull("price_date"), "no_key": F.isnull("product_id")}
    counts_by_source = {
        "fx": count_line_outcomes(
            fx.parse_long(fx_lines), fx_rules, [*fx.KEY, "measure"]
        ),
        "price": count_line_outcomes(
            prices.parse_history(price_lines), price_rules, prices.KEY
        ),
        "export": count_line_outcomes(
            exports.parse_history(export_history), exports.history_reject_rules()
        ),
    }
    return union_all(
        counts.select(F.lit(source).alias("source_name"), "*")
        for source, counts in counts_by_source.items()
    )


def _with_known_commodity_flag(facts: DataFrame, codes: DataFrame) -> DataFrame:
    commodities = codes.select(
        F.col("hs_8_code").alias("hs_code"), "stat_code"
    ).distinct()
    return with_membership_flag(
        facts, materialize(commodities), commodities.columns, "has_code"
    )
