"""Reports over daily exchange rates and the currency dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import safe_divide
from quayside.operators.columns import cross_join_summaries
from quayside.operators.ranking import rank_top_n
from quayside.plans.fx import KEY, RATES
from quayside.scratch import materialize

USD_CODE = "USD"


def has_no_rate() -> Column:
    """Return whether all three rates in a row are null."""
    return F.coalesce(*RATES).isNull()


def build_verification_summary(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Summarize counts and date coverage in one row; `passed` requires at least one rate per fact row."""
    coverage = rates.agg(
        F.count("*").alias("fact_rows"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        F.count_distinct("rate_date").alias("trading_days"),
        F.count_if(has_no_rate()).alias("all_null_rows"),
    )
    currency_count = currencies.agg(F.count("*").alias("currency_count"))
    return cross_join_summaries(currency_count, coverage).withColumn(
        "passed", F.col("all_null_rows") == 0
    )


def compute_currency_stats(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Compute coverage and mean rates for every currency in the dimension, including those never quoted."""
    stats = rates.groupBy("currency_code").agg(
        F.count("*").alias("total_records"),
        F.min("rate_date").alias("first_date"),
        F.max("rate_date").alias("last_date"),
        safe_divide(F.sum("buying_transfer"), F.count("buying_transfer")).alias(
            "avg_transfer_rate"
        ),
        safe_divide(F.sum("selling"), F.count("selling")).alias("avg_selling_rate"),
    )
    currency_dim = currencies.select(
        "currency_code", "country_name", "currency_name", "unit_multiplier"
    )
    return currency_dim.join(stats, "currency_code", "left").fillna(
        {"total_records": 0}
    )


def get_latest_rates(
    rates: DataFrame, currencies: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the latest `limit` rates across known currencies, with country and currency names."""
    enriched_rates = rates.join(currencies, "currency_code").select(
        *KEY, "country_name", "currency_name", *RATES
    )
    return rank_top_n(enriched_rates, limit, [F.desc("rate_date"), "currency_code"])


def monthly_mid_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Compute the min, max, closing and mean mid rate per currency and month, in quoted units."""
    mid_rates = rates.select(*KEY, _mid_rate().alias("mid")).dropna()
    mean = F.sum("mid") / F.count("*").cast("int")
    monthly_stats = mid_rates.groupBy(
        "currency_code", truncate_to_month("rate_date").alias("rate_month")
    ).agg(
        F.count("*").alias("quoted_days"),
        F.min("mid").alias("min_mid"),
        F.max("mid").alias("max_mid"),
        F.max_by("mid", "rate_date").alias("closing_mid"),
        mean.cast("decimal(14,6)").alias("avg_mid"),
    )
    return _with_unit_multiplier(monthly_stats, currencies).select(
        "currency_code", "rate_month", "unit_multiplier", *monthly_stats.columns[2:]
    )


def calendar_rates(rates: DataFrame, currencies: DataFrame) -> DataFrame:
    """Compute THB and USD per currency unit for every day between a currency's first and last quote.

    Each quote is forward-filled until the next one, so no as-of join is needed. A currency has at
    most one quote a day, which bounds the size of its window partition.
    """
    valid_rates = rates.filter((F.col("buying_transfer") > 0) & (F.col("selling") > 0))
    next_quote_date = F.lead("rate_date").over(
        Window.partitionBy("currency_code").orderBy("rate_date")
    )
    quotes = materialize(
        _with_unit_multiplier(valid_rates, currencies).select(
            "currency_code",
            F.col("rate_date").alias("quote_date"),
            F.coalesce(F.date_sub(next_quote_date, 1), "rate_date").alias(
                "holds_until"
            ),
            safe_divide(_mid_rate(), F.col("unit_multiplier")).alias("thb_per_unit"),
        )
    )
    daily_rates = quotes.withColumn(
        "calendar_date", F.explode(F.sequence("quote_date", "holds_until"))
    )
    usd_rates = daily_rates.filter(F.col("currency_code") == USD_CODE).select(
        "calendar_date", F.col("thb_per_unit").alias("thb_per_dollar")
    )
    # Safe to broadcast: one date and one double per day, and four-digit years keep it under 3.7 million rows.
    return daily_rates.join(F.broadcast(usd_rates), "calendar_date", "left").select(
        "currency_code",
        "calendar_date",
        "quote_date",
        F.datediff("calendar_date", "quote_date").alias("age_days"),
        "thb_per_unit",
        (F.col("thb_per_unit") / F.col("thb_per_dollar")).alias("usd_per_unit"),
    )


def _mid_rate() -> Column:
    return ((F.col("buying_transfer") + F.col("selling")) / 2).cast("decimal(13,5)")


def _with_unit_multiplier(df: DataFrame, currencies: DataFrame) -> DataFrame:
    multipliers = currencies.select("currency_code", "unit_multiplier")
    return df.join(multipliers, "currency_code", "left").fillna({"unit_multiplier": 1})
