"""Tests for column functions. All inputs are synthetic, and many are intentionally malformed."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions import codes, csv_records, dates, html_tables, numbers, text
from tests.support import evaluate, make_df, collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_outputs(function, expected):
        assert evaluate(session, function, expected) == expected

    return assert_outputs


def to_decimals(expected):
    return {
        input_text: value and Decimal(value) for input_text, value in expected.items()
    }


def test_trimming_handles_all_unicode_whitespace(check):
    padded = {f"{space}a b{space}": "a b" for space in text.WHITE_SPACE}
    check(text.trimmed, {**padded, "\u200ba": "\u200ba", "\x1fa": "\x1fa", None: None})
    check(
        lambda value: text.extract_full_match(value, "(a b)"), {**padded, "a b c": None}
    )


def test_clean_text_converts_null_tokens_but_keeps_namibia_code(check):
    null_tokens = dict.fromkeys([" NaN ", "None", "NULL", "n/A", "\xa0", None])
    check(
        lambda value: text.clean_text(value, 3),
        {**null_tokens, "NA": "NA", "nano": "nan", "😀กขค": "😀กข"},
    )
    check(
        lambda value: text.clean_text(value, None, text.MACHINE_NULL_TOKENS),
        {"n/a": "n/a"},
    )


def test_safe_file_name(check):
    check(text.safe_file_name, {'a/b: \t"c"?': "a_b___c__", "a\\b": "a\\b"})


def test_to_decimal_is_exact_and_rounds_half_away_from_zero(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " ๑๒.๕\xa0": "12.5",
        "+.5": "0.5",
        "1.": "1",
    }
    exponents = {"1.5E+2": "150", "25e-3": "0.03", "1e-9999": "0"}
    invalid = dict.fromkeys(
        ["1,234", "NaN", "inf", "1d", "0x10", ".", "1 2", "１２", "9999.995", "", None]
    )
    check(
        lambda value: numbers.to_decimal(value, 6, 2),
        to_decimals(valid | exponents | invalid),
    )


def test_to_decimal_half_even(check):
    ties = {
        "1,234.56785": "1234.5678",
        "0.00015": "0.0002",
        "-0.00025": "-0.0002",
        "25e-5": "0.0002",
    }
    other_cases = {
        "0.000250000001": "0.0003",
        "12": "12",
        "100000000000000": None,
        "-": None,
    }
    check(
        lambda value: numbers.to_decimal_half_even(numbers.remove_commas(value), 18, 4),
        to_decimals(ties | other_cases),
    )


def test_to_integer_truncates_toward_zero(check):
    expected = {"7.0": 7, "6.9999999999": 6, "-2.9": -2, "๒๕๖๘": 2568, "1e3": 1000}
    check(numbers.to_integer, {**expected, "2147483648": None, "x": None})


def test_ordered_range_and_midpoint(spark):
    bounds_df = make_df(
        spark, "low int, high int", [(120, 100), (10, None), (None, 5), (None, None)]
    )
    result_df = bounds_df.select(
        *numbers.ordered_range(*bounds_df), numbers.midpoint(*bounds_df)
    )
    assert collect_rows(result_df) == [
        (10, None, 10),
        (100, 120, 110),
        (None, 5, 5),
        (None, None, None),
    ]


def test_parse_date_with_fixed_format(check):
    invalid = dict.fromkeys(
        ["13/01/2002", "2/30/2002", "1/2/02", "1-2-2002", "1/2/0000", "x\n1/2/2002", ""]
    )
    valid = dict.fromkeys(["01/02/2002", "\xa01/2/2002\n"], date(2002, 1, 2))
    check(
        lambda value: dates.parse_date(value, "m/d/y"), valid | invalid | {None: None}
    )


def test_parse_loose_date(check):
    date_strings = [
        "2026-01-05T00:00:00",
        " 2026-1-5 08:30",
        "05/01/2026",
        "2026/01/05",
        "5-1-2026",
    ]
    invalid = dict.fromkeys(["2026-02-31", "2026-01", "2026-01/05", "nan"])
    check(
        dates.parse_loose_date, dict.fromkeys(date_strings, date(2026, 1, 5)) | invalid
    )


def test_parse_thai_date(check):
    months = {
        f"2 {name} 2569": date(2026, month, 2)
        for month, name in enumerate(dates.THAI_MONTHS, 1)
    }
    edge_cases = {"๒๙\xa0ก.พ.  ๒๕๖๗": date(2024, 2, 29), "1 ?? 2569": date(2026, 9, 1)}
    invalid = dict.fromkeys(
        ["29 ก.พ. 2569", "1 ก.ย.", "1 ก.ย. 69", "1 ก.ย. 2569 x", "1 ก.ย. 0543", None]
    )
    check(dates.parse_thai_date, months | edge_cases | invalid)


def test_buddhist_years(check):
    check(
        lambda value: dates.format_buddhist_date(value.cast("date")),
        {"2026-08-01": "01/08/2569"},
    )
    check(
        lambda value: dates.to_common_era_year(value.cast("int")),
        {"2568": 2025, "2400": 2400},
    )
    check(
        lambda value: dates.contains_buddhist_year(value, range(2024, 2026)),
        {
            "ปี2567": True,
            "x 68.csv": True,
            "12568": False,
            "2569": False,
            "1967": False,
            None: False,
        },
    )


def test_month_arithmetic():
    assert dates.month_bounds(date(2024, 2, 10)) == (
        date(2024, 2, 1),
        date(2024, 2, 29),
    )
    assert dates.months_between(date(2025, 12, 31), date(2026, 1, 1)) == [
        date(2025, 12, 1),
        date(2026, 1, 1),
    ]


def test_codes_are_zero_padded(check):
    check(
        lambda code: codes.zero_pad(code, 4),
        {" 701": "0701", "123456": "123456", " ": None},
    )
    check(
        lambda code: codes.normalize_code(code, 8),
        {
            "1061900.0": "01061900",
            "๑-2": "00000012",
            "123456789": "12345678",
            None: "00000000",
        },
    )
    assert codes.format_chapter_codes([7, "20"]) == ["07", "20"]


def test_csv_parsing_enforces_strict_quoting(check):
    long_cell = 'x,""' * 50_000
    check(
        lambda record: F.transform(
            csv_records.split_raw_cells(record), csv_records.unquoted
        ),
        {
            "": [""],
            "a,,": ["a", "", ""],
            ',"1,234.50","say ""hi""",""': ["", "1,234.50", 'say "hi"', ""],
            f'"{long_cell}"': [long_cell.replace('""', '"')],
            **dict.fromkeys(['a"b', '"open', '"a"b', ' "a"']),
        },
    )


def test_exact_header_match_takes_precedence_over_substring_match_on_preferred_name(
    check,
):
    def make_header_finder(allow_substring):
        return lambda line: csv_records.find_header_position(
            csv_records.parse_header(line),
            F.lit(["value baht", "value"]),
            F.lit(allow_substring),
        )

    check(
        make_header_finder(True),
        {"\ufeffValue Baht (x), value ": 2, "x,VALUES,my value": 2, '"x': None},
    )
    check(
        make_header_finder(False),
        {"x,VALUES": None, "value,value baht,value baht": 2, None: None},
    )


def test_html_tables(check):
    page = """<!-- <tr><td>gone</td></tr> --><TABLE><tr><th>heading</th></tr><track>
        <TR title="a>b"><TD class='n'>&nbsp;<b>1</b> &lt;b&gt; </td><td></td><td>2 < 3</td></TR>"""
    check(
        lambda markup: F.transform(
            html_tables.extract_table_rows(markup), html_tables.cell_texts
        ),
        {page: [[], ["1 <b>", "", "2 < 3"]], "<tr><td>cut off" * 50_000: []},
    )


def test_html_entities(check):
    unchanged = {
        value: value for value in ["A&B", "&nosuch;", "&#xD800;", "&#9999999;", "&"]
    }
    decoded = {
        "&amp;lt;": "&lt;",
        "&#3585;&#x1F600;x": "ก😀x",
        "caf&eacute; &amp b": "café & b",
    }
    check(html_tables.decode_entities, unchanged | decoded)
