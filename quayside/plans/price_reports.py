"""Reports over daily prices and the product dimension.

Prices have one row per product and day, so the number of days bounds each product's window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import safe_divide
from quayside.operators.columns import cross_join_summaries
from quayside.operators.history import collapse_runs
from quayside.operators.integrity import with_membership_flag
from quayside.operators.ranking import rank_top_n
from quayside.plans.prices import ATTRIBUTE_WIDTHS, PRICE_COLUMNS

GROUP_KEY = ["category_name", "group_name"]
UNNAMED_GROUP = "Other"

_SATANG_PER_BAHT = 100
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def is_inverted() -> Column:
    """Return whether `price_min` exceeds `price_max`."""
    return F.col("price_min") > F.col("price_max")


def build_verification_summary(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Summarize counts and coverage in one row; `passed` requires no orphaned facts or inverted ranges."""
    coverage = with_membership_flag(prices, products, ["product_id"], "is_known").agg(
        F.count("*").alias("fact_rows"),
        F.count_distinct("price_date").alias("date_count"),
        F.count_distinct("product_id").alias("active_products"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count_if(~F.col("is_known")).alias("orphan_rows"),
        F.count_if(is_inverted()).alias("inverted_rows"),
    )
    passed = F.col("orphan_rows") + F.col("inverted_rows") == 0
    return cross_join_summaries(_count_products(products), coverage).withColumn(
        "passed", passed
    )


def compute_totals(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with the product count, fact count and date range."""
    coverage = prices.agg(
        F.count("*").alias("fact_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )
    return cross_join_summaries(_count_products(products), coverage)


def rank_largest_groups(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top groups by product count. Null names are replaced with `Other` only after ranking."""
    product_counts = products.groupBy(*GROUP_KEY).agg(
        F.count("*").alias("total_products")
    )
    sort_order = [F.desc("total_products"), *map(F.asc_nulls_last, GROUP_KEY)]
    return rank_top_n(product_counts, limit, sort_order).fillna(
        UNNAMED_GROUP, GROUP_KEY
    )


def get_latest_observations(
    prices: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the latest `limit` observations for each known product, with its attributes."""
    recency_window = Window.partitionBy("product_id").orderBy(F.desc("price_date"))
    return (
        prices.withColumn("rank_no", F.row_number().over(recency_window))
        .filter(F.col("rank_no") <= limit)
        .join(products, "product_id")
        .select(
            "product_id", "rank_no", "price_date", *ATTRIBUTE_WIDTHS, *PRICE_COLUMNS
        )
    )


def validity_periods(prices: DataFrame) -> DataFrame:
    """Return the contiguous periods in which each product's price range was unchanged."""
    non_null_prices = prices.dropna(subset=["price_avg"])
    return collapse_runs(
        non_null_prices, ["product_id"], "price_date", ["price_min", "price_max"]
    )


def group_index(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per group and month, starting at 100.

    Each link is the geometric mean of the price ratios of products priced in both months, so
    products entering or leaving the sample do not affect the index.
    """
    # Sum as integer satang: the result is exact and partial sums are a quarter the size of decimal ones.
    price_satang = (F.col("price_avg") * _SATANG_PER_BAHT).cast("long")
    monthly_prices = (
        prices.filter(F.col("price_avg") > 0)
        .groupBy("product_id", truncate_to_month("price_date").alias("month_date"))
        .agg(
            safe_divide(F.sum(price_satang) / _SATANG_PER_BAHT, F.count("*")).alias(
                "price"
            )
        )
    )
    product_window = Window.partitionBy("product_id").orderBy("month_date")
    is_consecutive_month = F.lag("month_date").over(product_window) == F.add_months(
        "month_date", -1
    )
    log_change = F.when(
        is_consecutive_month,
        F.log(F.col("price") / F.lag("price").over(product_window)),
    )
    links = (
        _with_group(
            monthly_prices.withColumn("log_change", log_change), products, "inner"
        )
        .groupBy(*GROUP_KEY, "month_date")
        .agg(
            F.count("*").alias("priced_products"),
            F.count("log_change").alias("matched_products"),
            F.coalesce(F.avg("log_change"), F.lit(0.0)).alias("log_link"),
        )
    )
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy(*GROUP_KEY).orderBy("month_date")
    )
    return links.withColumns(
        {
            "link_ratio": F.exp("log_link"),
            "price_index": 100 * F.exp(cumulative_log_link),
        }
    ).drop("log_link")


def yearly_quantiles(
    prices: DataFrame, products: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate price quantiles per group and year, with a relative rank error of at most 1/`accuracy`."""
    quantiles = F.percentile_approx("price_avg", list(_QUANTILES.values()), accuracy)
    return (
        _with_group(prices.dropna(subset=["price_avg"]), products, "left")
        .groupBy(*GROUP_KEY, F.year("price_date").alias("price_year"))
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def _count_products(products: DataFrame) -> DataFrame:
    return products.agg(F.count("*").alias("product_count"))


def _with_group(df: DataFrame, products: DataFrame, how: str) -> DataFrame:
    joined = df.join(products.select("product_id", *GROUP_KEY), "product_id", how)
    return joined.fillna(UNNAMED_GROUP, GROUP_KEY)
