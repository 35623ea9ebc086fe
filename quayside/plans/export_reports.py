"""Datasets and summaries of the export facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month, month_sequence
from quayside.functions.numbers import null_to_zero, safe_divide
from quayside.functions.text import lookup_value
from quayside.operators.columns import cross_join_summaries, union_all
from quayside.plans import countries, tariff
from quayside.plans.exports import BILLION, KEY, TOTAL_TYPE
from quayside.plans.trade_answers import MONTHLY_MEASURES, has_trade
from quayside.scratch import materialize

# Facts of every active product group. Defined as SQL so that a view on it reflects changes to both tables.
GROUP_FACTS_SQL = """
    SELECT f.export_date, year(f.export_date) AS export_year, month(f.export_date) AS export_month,
           f.country_code, f.hs_11_code, g.group_key, g.group_name,
           f.quantity, f.value_usd, f.value_thb AS value_baht, f.unit_code
    FROM {facts} AS f JOIN {groups} AS g ON g.hs_11_code = f.hs_11_code AND g.is_active = 1
"""

_LEVEL_ABOVE = {**tariff.PARENT_LEVEL, 2: 0}


def build_chapter_dataset(
    facts: DataFrame,
    partners: DataFrame,
    codes: DataFrame,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the facts with trade for the given master `codes`, enriched with descriptions and sorted by key.

    If the dimensions fit within `max_broadcast_bytes`, only the narrow fact rows are range-partitioned
    and the dimensions are broadcast-joined afterwards. Otherwise the enriched rows are shuffled.
    """
    trade_facts = facts.filter(has_trade()).select(*KEY, *MONTHLY_MEASURES)
    codes, partners = codes.select(tariff.DESCRIPTION), partners.select(
        "country_code", *countries.DESCRIPTION_COLUMNS
    )
    columns = [
        "export_date",
        _export_year(),
        _export_month(),
        *partners.columns,
        *codes.columns,
        *MONTHLY_MEASURES,
    ]

    row_bytes = F.octet_length(F.to_json(F.struct("*"))).alias("bytes")
    row_sizes = union_all(
        dimension.select(row_bytes) for dimension in (codes, partners)
    )
    if (row_sizes.agg(F.sum("bytes")).first()[0] or 0) > max_broadcast_bytes:
        return (
            trade_facts.join(codes, "hs_11_code")
            .join(partners, "country_code")
            .select(columns)
            .orderBy(KEY)
        )
    matched_facts = trade_facts.join(F.broadcast(codes), "hs_11_code", "left_semi")
    return (
        matched_facts.repartitionByRange(*KEY)
        .join(F.broadcast(codes), "hs_11_code")
        .join(F.broadcast(partners), "country_code")
        .select(columns)
        .sortWithinPartitions(KEY)
    )


def join_product_groups(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per fact and active product group that contains its code."""
    return facts.sparkSession.sql(GROUP_FACTS_SQL, facts=facts, groups=groups)


def build_verification_summary(facts: DataFrame, codes: DataFrame) -> DataFrame:
    """Return one row with the tariff hierarchy profile and the fact row count."""
    return cross_join_summaries(
        tariff.profile_hierarchy(codes), facts.agg(F.count("*").alias("fact_rows"))
    )


def summarize_by_year(facts: DataFrame) -> DataFrame:
    """Summarize row count, distinct codes, distinct destinations and value in billions per year."""
    return facts.groupBy(_export_year()).agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("hs_11_code").alias("distinct_hs"),
        F.count_distinct("country_code").alias("distinct_countries"),
        safe_divide(F.sum("value_thb"), F.lit(BILLION)).alias(
            "total_export_billion_thb"
        ),
        safe_divide(F.sum("value_usd"), F.lit(BILLION)).alias(
            "total_export_billion_usd"
        ),
    )


def summarize_by_month(facts: DataFrame) -> DataFrame:
    """Count rows, distinct codes and distinct destinations per month to help detect incomplete loads."""
    return facts.groupBy(_export_year(), _export_month()).agg(
        F.count("*").alias("rows_count"),
        F.count_distinct("hs_11_code").alias("hs_count"),
        F.count_distinct("country_code").alias("country_count"),
    )


def hierarchy_rollup(facts: DataFrame, code_levels: DataFrame) -> DataFrame:
    """Roll up yearly value to every tariff level, with each node's share of its parent."""
    value_aggs = [
        F.sum(name).cast(TOTAL_TYPE).alias(name) for name in ("value_usd", "value_thb")
    ]
    code_totals = facts.groupBy(_export_year(), "hs_11_code").agg(
        F.count("*").alias("fact_rows"), *value_aggs
    )
    nodes = materialize(
        code_totals.withColumn("hs_level", F.explode(F.lit([0, *sorted(_LEVEL_ABOVE)])))
        .groupBy(
            "export_year", "hs_level", F.left("hs_11_code", "hs_level").alias("hs_code")
        )
        .agg(F.sum("fact_rows").alias("fact_rows"), *value_aggs)
    )
    parents = nodes.filter(F.col("hs_level").isin(*_LEVEL_ABOVE.values())).select(
        "export_year",
        F.col("hs_level").alias("parent_level"),
        F.col("hs_code").alias("parent_code"),
        F.col("value_usd").alias("parent_usd"),
    )
    descriptions = code_levels.select(
        F.col("digits").alias("hs_level"), "hs_code", "description_en"
    )
    return (
        nodes.withColumn("parent_level", lookup_value("hs_level", _LEVEL_ABOVE))
        .withColumn("parent_code", F.left("hs_code", "parent_level"))
        .join(parents, ["export_year", "parent_level", "parent_code"], "left")
        .join(descriptions, ["hs_level", "hs_code"], "left")
        .select(
            *nodes.columns[:3],
            "description_en",
            *nodes.columns[3:],
            safe_divide(F.col("value_usd"), F.col("parent_usd")).alias(
                "share_of_parent"
            ),
        )
    )


def compute_group_growth(group_facts: DataFrame) -> DataFrame:
    """Compute monthly, year-to-date and trailing 12-month value and the year-on-year ratio per product group."""
    month = F.col("month_date")
    value = F.col("value_usd")
    group_window = Window.partitionBy("group_key").orderBy("month_date")
    fill_end_month = F.coalesce(
        F.add_months(F.lead(month).over(group_window), -1), month
    )
    gap_filled_totals = (
        group_facts.groupBy(
            "group_key", truncate_to_month("export_date").alias("month_date")
        )
        .agg(F.sum(value).alias("value_usd"))
        .withColumn("months", month_sequence(month, fill_end_month))
        .select("group_key", value, F.posexplode("months").alias("gap", "month_date"))
        .withColumn(
            "value_usd", null_to_zero(F.when(F.col("gap") == 0, value), TOTAL_TYPE)
        )
    )
    ytd_window = Window.partitionBy("group_key", F.year(month)).orderBy(month)
    prior_year_value = F.lag(value, 12).over(group_window)
    return gap_filled_totals.select(
        "group_key",
        month,
        value,
        F.sum(value).over(ytd_window).cast(TOTAL_TYPE).alias("ytd_usd"),
        F.sum(value)
        .over(group_window.rowsBetween(-11, 0))
        .cast(TOTAL_TYPE)
        .alias("trailing_usd"),
        prior_year_value.alias("prior_year_usd"),
        F.when(prior_year_value > 0, safe_divide(value, prior_year_value)).alias(
            "yoy_ratio"
        ),
    )


def market_concentration(facts: DataFrame) -> DataFrame:
    """Compute top destination shares and the Herfindahl-Hirschman index (HHI) per commodity and year.

    Each task emits only its top three markets per commodity along with partial sums,
    so no step has to hold all markets of one commodity.
    """
    group_keys = ["export_year", "hs_11_code"]
    value = F.col("value_usd")
    markets = (
        facts.filter(value > 0)
        .groupBy(_export_year(), "hs_11_code", "country_code")
        .agg(F.sum(value).alias("value_usd"))
    )
    totals = markets.groupBy(group_keys).agg(
        F.sum(value).cast(TOTAL_TYPE).alias("total_usd"),
        F.count("*").alias("markets"),
        F.sum(value.cast("double") ** 2).alias("squares"),
    )
    rank_window = Window.partitionBy(group_keys).orderBy(value.desc(), "country_code")
    top_markets = (
        markets.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= 3)
        .groupBy(group_keys)
        .agg(
            F.min_by("country_code", "place").alias("top_country"),
            F.max(value).alias("top_usd"),
            F.sum(value).alias("top_three_usd"),
        )
    )
    total = F.col("total_usd")
    return totals.join(top_markets, group_keys).select(
        *group_keys,
        total,
        "markets",
        "top_country",
        safe_divide(F.col("top_usd"), total).alias("top_share"),
        safe_divide(F.col("top_three_usd"), total).alias("top_three_share"),
        (F.col("squares") / total.cast("double") ** 2).alias("hhi"),
    )


def _export_year() -> Column:
    return F.year("export_date").alias("export_year")


def _export_month() -> Column:
    return F.month("export_date").alias("export_month")
