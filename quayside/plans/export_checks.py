"""Data quality checks that flag export facts for review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month, month_sequence
from quayside.functions.numbers import null_to_zero, safe_divide
from quayside.operators.columns import union_all
from quayside.operators.history import next_period_start
from quayside.operators.medians import exact_medians
from quayside.plans.customs_lines import commodity_code
from quayside.plans.exports import KEY, TOTAL_TYPE
from quayside.plans.fx_reports import USD_CODE
from quayside.plans.tariff import FOOD_CHAPTERS
from quayside.scratch import materialize

_MEASURE_BY_RUNNING_SUM = {
    "run_quantity": "quantity",
    "run_usd": "value_usd",
    "run_thb": "value_thb",
}


def year_to_date_mismatches(facts: DataFrame) -> DataFrame:
    """Return facts whose reported year-to-date values differ from the running sum of the stored months.

    Each window partition holds one year of one country and code, which the key limits to one row per date.
    """
    series_window = Window.partitionBy(
        "country_code", "hs_11_code", F.year("export_date")
    )
    ytd_window = series_window.orderBy("export_date")
    ytd_columns = [f"acc_{measure}" for measure in _MEASURE_BY_RUNNING_SUM.values()]
    has_nonzero_ytd = (F.greatest(*ytd_columns) != 0) | (F.least(*ytd_columns) != 0)
    is_mismatch = F.array(*ytd_columns).cast(f"array<{TOTAL_TYPE}>") != F.array(
        *_MEASURE_BY_RUNNING_SUM
    )
    return facts.select(
        *KEY,
        *ytd_columns,
        *(
            F.sum(measure).over(ytd_window).alias(name)
            for name, measure in _MEASURE_BY_RUNNING_SUM.items()
        ),
        F.count("*").over(ytd_window).alias("months_stored"),
    ).filter(has_nonzero_ytd & is_mismatch)


def find_implied_rate_mismatches(
    facts: DataFrame, mid_rates: DataFrame, tolerance_percent: int = 5
) -> DataFrame:
    """Return facts whose THB value deviates from their USD value converted at the latest monthly mid rate.

    Each rate is forward-filled until the next one takes effect, which turns the as-of join
    into an equi-join on month.
    """
    usd = F.col("value_usd")
    thb = F.col("value_thb")
    expected_thb = F.col("expected_thb")
    last_month = facts.agg(F.max("export_date")).scalar()
    valid_until = F.least(
        F.date_sub(next_period_start(["currency_code"], "rate_month"), 1), last_month
    )
    rates = (
        mid_rates.filter(F.col("currency_code") == USD_CODE)
        .select(
            "rate_month",
            F.col("avg_mid").alias("usd_rate"),
            valid_until.alias("holds_until"),
        )
        .filter(F.col("holds_until") >= F.col("rate_month"))
        .withColumn(
            "month",
            F.explode(month_sequence(F.col("rate_month"), F.col("holds_until"))),
        )
    )
    # Safe to broadcast: one row per month of a four-digit year is at most 120,000 small rows for any input.
    converted_facts = (
        facts.filter((usd > 0) & (thb > 0))
        .withColumn("month", truncate_to_month("export_date"))
        .join(F.broadcast(rates), "month")
        .select(*KEY, usd, thb, "rate_month", "usd_rate")
        .withColumn("expected_thb", (usd * F.col("usd_rate")).cast(TOTAL_TYPE))
    )
    exceeds_tolerance = (
        F.abs(thb - expected_thb) * 100 > expected_thb * tolerance_percent
    )
    return converted_facts.filter(exceeds_tolerance).withColumn(
        "implied_rate", safe_divide(thb, usd)
    )


def unit_value_outliers(
    facts: DataFrame, factor: float = 10, min_peers: int = 5
) -> DataFrame:
    """Return facts whose unit value is over `factor` times above or below the median for their code and year."""
    group_keys = ["hs_11_code", "export_year"]
    unit_values = facts.filter(
        (F.col("quantity") > 0) & (F.col("value_usd") > 0)
    ).select(
        *KEY,
        F.year("export_date").alias("export_year"),
        safe_divide(F.col("value_usd"), F.col("quantity")).alias("unit_value"),
    )
    medians = exact_medians(unit_values, group_keys, "unit_value").filter(
        F.col("group_rows") >= min_peers
    )
    value = F.col("unit_value")
    median = F.col("median")
    direction = F.when(value > median * factor, "high").when(
        value < median / factor, "low"
    )
    return (
        unit_values.join(materialize(medians), group_keys)
        .select(
            *KEY,
            value,
            median.alias("median_unit_value"),
            F.col("group_rows").alias("peer_rows"),
            direction.alias("side"),
        )
        .dropna(subset=["side"])
    )


def customs_reconciliation(
    facts: DataFrame, country_facts: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Reconcile warehouse and customs THB totals per month and food code, for months present in both."""
    warehouse_exports = facts.select(
        truncate_to_month("export_date").alias("period_date"),
        "hs_11_code",
        F.col("value_thb").alias("warehouse_thb"),
    )
    customs_exports = country_facts.filter(F.col("trade_type") == "EXPORT").select(
        "period_date", commodity_code(), F.col("value_thb").alias("customs_thb")
    )
    value_columns = ["warehouse_thb", "customs_thb"]
    # Non-food chapters are only needed to detect which months a source covers, so group them under a null code.
    food_code = F.when(
        F.substring("hs_11_code", 1, 2).isin(*FOOD_CHAPTERS), F.col("hs_11_code")
    )
    totals = materialize(
        union_all([warehouse_exports, customs_exports])
        .groupBy("period_date", food_code.alias("hs_11_code"))
        .agg(*(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in value_columns))
    )
    shared_months = (
        totals.groupBy("period_date").agg(*map(F.max, value_columns)).dropna()
    )
    warehouse_thb, customs_thb = map(F.col, value_columns)
    match_status = (
        F.when(customs_thb.isNull(), "only_warehouse")
        .when(warehouse_thb.isNull(), "only_customs")
        .when(
            F.abs("gap_thb") * 100 <= F.abs(customs_thb) * tolerance_percent, "agrees"
        )
        .otherwise("differs")
    )
    return (
        totals.dropna(subset=["hs_11_code"])
        .join(shared_months, "period_date", "left_semi")
        .withColumn(
            "gap_thb",
            (
                null_to_zero(warehouse_thb, TOTAL_TYPE)
                - null_to_zero(customs_thb, TOTAL_TYPE)
            ).cast(TOTAL_TYPE),
        )
        .withColumn("verdict", match_status)
    )
