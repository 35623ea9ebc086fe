"""Build the product dimension and daily prices from the product master and price history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_loose_date
from quayside.functions.numbers import midpoint, ordered_range, to_decimal
from quayside.functions.text import clean_text
from quayside.operators.columns import with_columns_no_pushdown
from quayside.operators.dedup import first_non_null, first_occurrences, last_per_key

KEY = ["price_date", "product_id"]
PRICE_COLUMNS = ["price_min", "price_max", "price_avg"]
PRICE_TYPE = "decimal(10,2)"

# Widths of the product dimension's columns.
PRODUCT_ID_WIDTH = 20
ATTRIBUTE_WIDTHS = {
    "product_name": 255,
    "category_name": 100,
    "group_name": 100,
    "unit_name": 50,
}


def product_key(column: Column | str) -> Column:
    """Normalize a product ID to its stored form: cleaned and uppercased."""
    return F.upper(clean_text(column, PRODUCT_ID_WIDTH))


def to_price(column: Column | str) -> Column:
    """Parse a price in baht to two decimal places, returning null for non-numeric text."""
    return to_decimal(column, 10, 2)


def build_product_dim(lines: DataFrame) -> DataFrame:
    """Build one row per product from its first history line with a name, filling nulls from the master."""
    descriptions = first_occurrences(
        lines, ["file_kind", "product_id", *ATTRIBUTE_WIDTHS], "line_id"
    )
    valid_lines = with_columns_no_pushdown(
        descriptions.filter(F.col("file_kind").isin("master", "history")),
        product_id=product_key("product_id"),
        **{name: clean_text(name, width) for name, width in ATTRIBUTE_WIDTHS.items()},
    ).dropna(subset=["product_id", "product_name"])

    def get_first_attributes(file_kind: str) -> Column:
        attributes = F.when(
            F.col("file_kind") == file_kind, F.struct(*ATTRIBUTE_WIDTHS)
        )
        return first_non_null(attributes, ["line_id"]).alias(file_kind)

    products = valid_lines.groupBy("product_id").agg(
        get_first_attributes("master"), get_first_attributes("history")
    )
    return products.select(
        "product_id",
        *(
            F.coalesce(f"history.{name}", f"master.{name}").alias(name)
            for name in ATTRIBUTE_WIDTHS
        ),
    )


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse history lines into date, product ID and price range; invalid values become null."""
    return with_columns_no_pushdown(
        lines.filter(F.col("file_kind") == "history"),
        price_date=parse_loose_date("date_text"),
        product_id=product_key("product_id"),
        price_min=to_price("min_text"),
        price_max=to_price("max_text"),
    ).select("line_id", *KEY, "price_min", "price_max")


def build_history_prices(lines: DataFrame) -> DataFrame:
    """Return the price range from the last history line for each day and product."""
    return with_normalized_range(
        last_per_key(parse_history(lines).dropna(subset=KEY), KEY, ["line_id"]).drop(
            "line_id"
        )
    )


def with_normalized_range(df: DataFrame) -> DataFrame:
    """Swap inverted price bounds and set `price_avg` to their midpoint, overwriting any source value."""
    price_min, price_max = ordered_range(F.col("price_min"), F.col("price_max"))
    price_avg = midpoint(F.col("price_min"), F.col("price_max")).cast(PRICE_TYPE)
    return df.withColumns(
        {"price_min": price_min, "price_max": price_max, "price_avg": price_avg}
    )
