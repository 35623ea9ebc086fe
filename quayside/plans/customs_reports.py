"""Reports over customs facts. `facts` may contain several breakdowns, identified by the `breakdown` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import null_to_zero
from quayside.operators.columns import union_all
from quayside.operators.dedup import first_non_null
from quayside.operators.ranking import rank_top_n
from quayside.plans.countries import UNSPECIFIED_REGION
from quayside.plans.customs_catalog import BREAKDOWNS
from quayside.plans.customs_lines import commodity_code
from quayside.plans.customs_loads import explode_covered_months, with_previous_delivery

_TOTAL_TYPE = "decimal(28,2)"
_STATUS_BY_COUNT_COLUMN = {
    "files_loaded": "SUCCESS",
    "files_failed": "FAILED",
    "files_skipped": "SKIPPED",
    "files_empty": "EMPTY",
}


def summarize_facts(facts: DataFrame) -> DataFrame:
    """Summarize row count, year range and import and export value per breakdown, including empty ones."""
    all_breakdowns = facts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(BREAKDOWNS))).alias("breakdown")
    )
    return (
        union_all([facts, all_breakdowns])
        .groupBy("breakdown")
        .agg(
            F.count("line_id").alias("total_rows"),
            F.min("period_year").alias("min_year"),
            F.max("period_year").alias("max_year"),
            _flow_total("IMPORT").alias("total_import_thb"),
            _flow_total("EXPORT").alias("total_export_thb"),
        )
    )


def with_current_rows(load_log: DataFrame, control_totals: DataFrame) -> DataFrame:
    """Add `rows_current`, the number of each logged delivery's rows that have not been superseded."""
    current_counts = control_totals.groupBy("file_id").agg(
        F.sum("fact_rows").alias("rows_current")
    )
    return load_log.join(current_counts, "file_id", "left").fillna({"rows_current": 0})


def summarize_datasets(load_log: DataFrame) -> DataFrame:
    """Summarize files, rows, value and the latest load per dataset from the output of `with_current_rows`."""
    status = F.col("status")
    load_order = F.when(status == "SUCCESS", F.col("file_id"))
    return load_log.groupBy("dataset_id", "trade_type").agg(
        *(
            F.count_if(status == value).alias(name)
            for name, value in _STATUS_BY_COUNT_COLUMN.items()
        ),
        F.sum("rows_loaded").alias("total_rows"),
        F.sum("rows_current").alias("current_rows"),
        F.sum("total_value_thb").alias("total_value_thb"),
        F.max_by("file_name", load_order).alias("last_file_name"),
        F.max_by("landed_at", load_order).alias("last_landed_at"),
    )


def summarize_loads(load_log: DataFrame) -> DataFrame:
    """Return one row with the file count, row count and total value of all successful loads."""
    return load_log.filter(F.col("status") == "SUCCESS").agg(
        F.count("*").alias("files_loaded"),
        null_to_zero(F.sum("rows_loaded")).alias("total_rows"),
        null_to_zero(F.sum("total_value_thb"), "decimal(30,2)").alias(
            "total_value_thb"
        ),
    )


def rank_top_exports(
    country_facts: DataFrame, codes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Rank the top export subheadings by value. Descriptions are joined last to avoid double counting."""
    totals = (
        country_facts.filter(F.col("trade_type") == "EXPORT")
        .groupBy("hs_code")
        .agg(F.sum("value_thb").alias("total_fob_thb"))
    )
    descriptions = codes.groupBy(F.col("hs_8_code").alias("hs_code")).agg(
        first_non_null("desc_8_th", ["hs_11_code"]).alias("desc_th")
    )
    return (
        rank_top_n(totals, top_n, [F.desc("total_fob_thb"), "hs_code"])
        .join(descriptions, "hs_code", "left")
        .select("rank_no", "hs_code", "desc_th", "total_fob_thb")
    )


def trade_balance(country_facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute yearly imports, exports and balance per partner, ranked by turnover within its region."""
    imports = F.col("import_thb")
    exports = F.col("export_thb")
    yearly_totals = country_facts.groupBy(
        "period_year", F.upper("country_code").alias("country_code")
    ).agg(
        _flow_total("IMPORT").alias("import_thb"),
        _flow_total("EXPORT").alias("export_thb"),
    )
    balances = yearly_totals.join(countries, "country_code", "left").select(
        "period_year",
        "country_code",
        F.coalesce("country_name", "country_code").alias("country_name"),
        F.coalesce("iso_region", F.lit(UNSPECIFIED_REGION)).alias("iso_region"),
        imports,
        exports,
        (exports - imports).cast(_TOTAL_TYPE).alias("balance_thb"),
    )
    region_window = Window.partitionBy("period_year", "iso_region")
    rank_window = region_window.orderBy((imports + exports).desc(), "country_code")
    return balances.withColumn("region_rank", F.row_number().over(rank_window))


def reconcile_breakdowns(facts: DataFrame) -> DataFrame:
    """Compare the breakdowns' totals per month, trade type and subheading, and report the largest gap."""
    sums = {
        f"{breakdown}_thb": F.sum(
            F.when(F.col("breakdown") == breakdown, F.col("value_thb"))
        )
        for breakdown in BREAKDOWNS
    }
    values = [null_to_zero(name, _TOTAL_TYPE) for name in sums]
    has_all_breakdowns = F.size(F.array_compact(F.array(*sums))) == len(sums)
    return (
        facts.groupBy("period_date", "trade_type", "hs_code")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .withColumn(
            "gap_thb", (F.greatest(*values) - F.least(*values)).cast(_TOTAL_TYPE)
        )
        .withColumn("agrees", has_all_breakdowns & (F.col("gap_thb") == 0))
    )


def diff_restatements(
    classified_deliveries: DataFrame, parsed_lines: DataFrame
) -> DataFrame:
    """Return the commodities that each delivery added, cancelled or revised in the months it overwrote.

    A delivery's month is the new side of at most one comparison and the old side of at most one
    other, so both sides can be computed in a single pass over the lines.
    """
    comparisons = with_previous_delivery(
        explode_covered_months(classified_deliveries)
    ).filter(F.col("old_rows") > 0)
    comparison_sides = comparisons.select(
        "file_id",
        "period_date",
        "old_file_id",
        F.explode(F.array("file_id", "old_file_id")).alias("source_id"),
    )
    lines = parsed_lines.select(
        F.col("file_id").alias("source_id"),
        "period_date",
        commodity_code(),
        "value_thb",
    )
    is_new = F.col("source_id") == F.col("file_id")
    old_rows = F.col("old_rows")
    new_rows = F.col("new_rows")
    change_kind = (
        F.when(old_rows == 0, "added")
        .when(new_rows == 0, "cancelled")
        .otherwise("revised")
    )
    return (
        lines.join(comparison_sides, ["source_id", "period_date"])
        .groupBy("file_id", "period_date", "hs_11_code", "old_file_id")
        .agg(
            F.count_if(~is_new).alias("old_rows"),
            F.count_if(is_new).alias("new_rows"),
            _total_where(~is_new).alias("old_value_thb"),
            _total_where(is_new).alias("new_value_thb"),
        )
        .filter(
            (old_rows != new_rows) | (F.col("old_value_thb") != F.col("new_value_thb"))
        )
        .withColumn("change_kind", change_kind)
    )


def _total_where(condition: Column) -> Column:
    return null_to_zero(F.sum(F.when(condition, F.col("value_thb"))), _TOTAL_TYPE)


def _flow_total(trade_type: str) -> Column:
    return _total_where(F.col("trade_type") == trade_type)
