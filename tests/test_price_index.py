"""Edge-case tests for the price index. All prices are synthetic."""

from datetime import date
from decimal import Decimal

from quayside.plans.price_reports import group_index
from tests.support import assert_same_rows, make_df, collect_rows

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


def test_price_index_preserves_precision_with_extreme_values_duplicates_and_null_keys(
    spark,
):
    min_price = Decimal("0.01")
    max_price = Decimal("99999999.99")
    low_price_rows = [
        ("cheap", JANUARY, min_price),
        *2 * [("cheap", FEBRUARY, Decimal("0.29"))],
        ("cheap", FEBRUARY, min_price),
    ]
    high_price_rows = [
        *31 * [("dear", JANUARY, max_price)],
        ("dear", FEBRUARY, max_price),
        ("dear", FEBRUARY, None),
    ]
    price_rows = [*low_price_rows, *high_price_rows, (None, JANUARY, min_price)]
    product_rows = [("cheap", None, "low"), ("dear", None, "high"), (None, None, None)]
    prices_df = make_df(
        spark, "product_id string, price_date date, price_avg decimal(10,2)", price_rows
    )
    products_df = make_df(
        spark,
        "product_id string, category_name string, group_name string",
        product_rows,
    )
    expected = [
        ("Other", "low", JANUARY, 1, 0, 1.0, 100.0),
        ("Other", "low", FEBRUARY, 1, 1, 59 / 3, 5900 / 3),
        ("Other", "high", JANUARY, 1, 0, 1.0, 100.0),
        ("Other", "high", FEBRUARY, 1, 1, 1.0, 100.0),
    ]
    assert_same_rows(collect_rows(group_index(prices_df, products_df)), expected)
    assert collect_rows(group_index(prices_df.limit(0), products_df)) == []
