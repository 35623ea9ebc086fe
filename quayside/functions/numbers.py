"""Parse text into exact decimals. Invalid input yields null regardless of ANSI mode."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import SPACE, extract_full_match, anchor_pattern

# Java's decimal parser handles Thai digits natively; this pattern rejects digits from other scripts.
_DIGIT = "[0-9๐-๙]"
_NUMBER = (
    rf"([+-]?(?:{_DIGIT}++(?:\.{_DIGIT}*+)?|\.{_DIGIT}++)(?:[eE][+-]?{_DIGIT}++)?)"
)
_MAX_PRECISION = 38
# Java's parser rejects zero with a large exponent and would expand a very large negative exponent digit
# by digit. Both values are 0 in any decimal type, as the exponent far exceeds the integer digit count.
_UNDERFLOW_PATTERNS = (
    rf"{_DIGIT}{{0,{10**power - _MAX_PRECISION - 2}}}+(?:\.{_DIGIT}*+)?[eE]-[0๐]*+{_DIGIT}{{{power + 1},}}+"
    for power in range(2, 10)
)
_ROUNDS_TO_ZERO_PATTERN = (
    rf"\A(?=[^eE]*+[eE])[+-]?(?:[0๐.]++[eE].*|{'|'.join(_UNDERFLOW_PATTERNS)})"
)


def to_decimal(text: Column | str, precision: int, scale: int) -> Column:
    """Parse a number with an optional sign, decimal point and exponent, rounding half away from zero.

    Any other input yields null, including commas, `NaN`, `inf` and values that overflow the type.
    """
    number = F.regexp_extract(text, anchor_pattern(_NUMBER), 1)
    return F.nullif(
        F.regexp_replace(number, _ROUNDS_TO_ZERO_PATTERN, "0"), F.lit("")
    ).try_cast(f"decimal({precision},{scale})")


def to_decimal_half_even(text: Column | str, precision: int, scale: int) -> Column:
    """Parse like `to_decimal`, but round half to even (banker's rounding)."""
    sql_type = f"decimal({precision},{scale})"

    def parse_and_round(number: Column) -> Column:
        is_possible_tie = _decimal_places(number) == scale + 1
        rounded_half_even = F.bround(
            to_decimal(number, precision + 1, scale + 1), scale
        ).try_cast(sql_type)
        return F.when(is_possible_tie, rounded_half_even).otherwise(
            to_decimal(number, precision, scale)
        )

    fast_path_match = extract_full_match(text, rf"([0-9]++(?:\.[0-9]{{0,{scale}}})?)")
    return F.coalesce(
        fast_path_match.try_cast(sql_type),
        _parse_without_codegen(parse_and_round, text),
    )


def to_integer(text: Column | str) -> Column:
    """Parse a number and truncate it toward zero, so `7.0` from a spreadsheet export becomes 7."""

    def parse_and_truncate(number: Column) -> Column:
        # Rounding to 28 places can only carry into the integer part through a run of nines, so break up such runs.
        value = to_decimal(
            F.regexp_replace(number, "(?<=[9๙.]{15})[9๙]", "8"), _MAX_PRECISION, 28
        )
        return (value - value % 1).try_cast("int")

    fast_path_match = extract_full_match(text, r"([0-9]++)(?:\.[0-9]*+)?")
    return F.coalesce(
        fast_path_match.try_cast("int"),
        _parse_without_codegen(parse_and_truncate, text),
    )


def is_above_zero(number: Column | str) -> Column:
    """Check whether a numeric string is strictly positive, regardless of magnitude."""
    return F.regexp_like(number, F.lit(rf"\A{SPACE}*+\+?[0๐.]*+[1-9๑-๙]"))


def remove_commas(text: Column | str) -> Column:
    """Remove thousands separators."""
    return F.replace(text, F.lit(","))


def null_to_zero(amount: Column | str, sql_type: str = "bigint") -> Column:
    """Cast a count or sum to `sql_type`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(sql_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ordered_range(low: Column, high: Column) -> tuple[Column, Column]:
    """Return the bounds of a range, swapping them if `low` exceeds `high`."""
    is_inverted = low > high
    return F.when(is_inverted, high).otherwise(low), F.when(is_inverted, low).otherwise(
        high
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the midpoint of a range, or the other bound if one is null."""
    return F.coalesce((low + high) / 2, low, high)


def _decimal_places(number: Column) -> Column:
    """Count the decimal places after applying the exponent, ignoring trailing zeros."""
    fraction_length = F.length(F.regexp_extract(number, rf"\.({_DIGIT}*+)", 1))
    digits = F.regexp_extract(F.replace(number, F.lit(".")), f"{_DIGIT}++", 0)
    exponent = F.regexp_extract(number, rf"[eE]([+-]?{_DIGIT}++)", 1).try_cast(
        "decimal(18,0)"
    )
    return (
        fraction_length
        - (F.length(digits) - F.length(F.rtrim(digits, F.lit("0๐"))))
        - F.coalesce(exponent, F.lit(0))
    )


def _parse_without_codegen(
    parse: Callable[[Column], Column], text: Column | str
) -> Column:
    """Evaluate `parse(text)` in a higher-order function to keep a large, rarely used expression out of codegen."""
    return F.transform(F.array(text), parse)[0]
