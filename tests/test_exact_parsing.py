"""Tests that parsing preserves numeric precision and JSON elements in edge cases. All responses are synthetic."""

import random
from decimal import ROUND_HALF_EVEN, Context, Decimal

from quayside.functions.numbers import to_decimal, to_decimal_half_even, to_integer
from quayside.operators.digests import compute_landed_digests
from quayside.plans import price_answers, trade_answers
from tests.answers import AUGUST
from tests.support import evaluate, make_df, collect_rows


def parse_response_rows(spark, *bodies):
    responses = [
        {"response_id": index, "http_status": 200, "body": body}
        for index, body in enumerate(bodies)
    ]
    parsed_df = trade_answers.extract_response_rows(
        trade_answers.judge(make_df(spark, "trade_responses", responses))
    )
    return collect_rows(parsed_df, "response_id", "row_no", "country_code", "quantity")


def test_to_decimal_handles_exponents_of_any_length(spark):
    zeros = [
        "1e-10000",
        "0e39",
        "-0.0e99999999999999",
        "7e-999999999",
        "๑e-๙๙๙๙๙๙๙๙๙๙๙๙๙",
    ]
    threes = [f"3{'0' * 12000}e-12000", f"0.{'0' * 12000}3e12001"]
    expected = (
        dict.fromkeys(zeros, 0) | dict.fromkeys(threes, 3) | {"1e999999999": None}
    )
    assert evaluate(spark, lambda text: to_decimal(text, 10, 2), expected) == expected


def test_only_exact_ties_round_to_even(spark):
    rng = random.Random(0)
    decimal_context = Context(prec=200, rounding=ROUND_HALF_EVEN)
    suffixes = ["", "000", "0" * 40 + "1"]
    midpoints = (
        f"{rng.choice('-+')}{rng.randrange(999)}.{rng.randrange(99)}5"
        for _ in range(300)
    )
    texts = [
        f"{midpoint}{rng.choice(suffixes)}e{rng.randint(-5, 1)}"
        for midpoint in midpoints
    ]
    texts += [
        "0.00005",
        "0.00015",
        "250e-6",
        "0.00005000000000000000000000001",
        "0.00014" + "9" * 40,
    ]
    expected = {
        text: decimal_context.quantize(Decimal(text), Decimal("0.0001"))
        for text in texts
    }
    assert (
        evaluate(spark, lambda text: to_decimal_half_even(text, 18, 4), texts)
        == expected
    )


def test_to_integer_truncates_toward_zero(spark):
    expected = {"-6." + "9" * 40: -6, "0.12" + "9" * 40 + "e2": 12}
    assert evaluate(spark, to_integer, expected) == expected


def test_json_numbers_preserve_precision(spark):
    assert parse_response_rows(
        spark,
        '[{"note":"a\\": 1e5, b","quantity": 1.23456789012345678e13,"country_code":"US"}]',
        '[{"country_code":"US","x":1,"x":2,"quantity":12345678901234.5678}]',
        '[{"country_code":"US","quantity":01e5}]',
    ) == [
        (response_id, 1, "US", Decimal("12345678901234.5678")) for response_id in (0, 1)
    ]


def test_duplicate_keys_and_non_object_elements_do_not_drop_valid_elements(spark):
    non_objects = r'5,"{\"country_code\":\"XX\"}"'
    json_array = (
        '[{"country_code":"US","quantity":1,"x":1,"x":2},'
        + non_objects
        + ',{"country_code":"JP","quantity":2}]'
    )
    assert parse_response_rows(spark, json_array, f'{{"data":{json_array}}}') == [
        (response_id, *row)
        for response_id in (0, 1)
        for row in [(1, "US", 1), (4, "JP", 2)]
    ]
    body = '{"unit":"a","unit":"b","price_list":[{"price_min":1},5,{"price_min":2}]}'
    validated_df = price_answers.validate_responses(
        make_df(
            spark, "price_responses", [(1, None, "api", "P1", *AUGUST, 200, None, body)]
        )
    )
    assert collect_rows(
        price_answers.extract_api_rows(validated_df), "row_no", "price_min"
    ) == [(1, 1), (2, None), (3, 2)]


def test_identical_content_produces_same_digest(spark):
    lines = [
        (1, "a", "x"),
        (2, "a", "y"),
        (70, "b", "x"),
        (90, "b", "y"),
        (3, "c", "y"),
        (4, "c", "x"),
    ]
    digests = dict(
        collect_rows(
            compute_landed_digests(
                make_df(spark, "line_id long, file string, cell string", lines),
                ["file"],
            )
        )
    )
    assert digests["a"] == digests["b"] != digests["c"]
