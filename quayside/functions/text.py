"""String trimming, null token handling and literal map lookups."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_ASCII_WHITE_SPACE = "\t\n\x0b\x0c\r "
WHITE_SPACE = _ASCII_WHITE_SPACE + (
    "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Tokens that sources use for missing values. "NA" is excluded because it is Namibia's country code.
NULL_TOKENS = ("nan", "none", "null", "n/a")
MACHINE_NULL_TOKENS = ("nan", "none", "null")


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` only strips ASCII spaces."""
    # Trim cost grows with the size of the trim character set, and most values are ASCII.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.btrim(text, F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Trim the text and return null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if `pattern` matches the entire trimmed text, otherwise null."""
    return F.nullif(F.regexp_extract(text, anchor_pattern(pattern), 1), F.lit(""))


def anchor_pattern(pattern: str) -> str:
    """Anchor `pattern` to the whole string, allowing surrounding whitespace."""
    return rf"\A{SPACE}*+{pattern}{SPACE}*+\z"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def clean_text(
    text: Column | str,
    max_length: int | None = None,
    null_words: Sequence[str] = NULL_TOKENS,
) -> Column:
    """Trim, convert blanks and null tokens (case-insensitive) to null, and truncate to `max_length`."""
    value = trimmed(text)
    exceeds_token_length = F.octet_length(value) > max(map(len, null_words))
    has_value = exceeds_token_length | ~F.lower(value).isin("", *null_words)
    return F.when(has_value, F.substring(value, 1, max_length) if max_length else value)


def safe_file_name(name: Column | str) -> Column:
    """Replace each reserved character and each run of whitespace with an underscore."""
    return F.regexp_replace(name, rf'[/:*?"<>|]|{SPACE}+', "_")


def lookup_value(key: Column | str, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small constant mapping, returning null if it is missing."""
    map_col = F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))
    return F.try_element_at(map_col, F.col(key) if isinstance(key, str) else key)
