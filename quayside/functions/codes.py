"""Tariff code helpers for restoring leading zeros and deriving parent codes."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import blank_to_null, null_to_empty

# Prefix lengths of a code's subheading, heading and chapter.
PARENT_LEVELS = (8, 4, 2)


def normalize_thai_digits(text: Column | str) -> Column:
    """Replace Thai digits with ASCII 0-9."""
    return F.translate(text, "๐๑๒๓๔๕๖๗๘๙", "0123456789")


def zero_pad(code: Column | str, width: Column | int) -> Column:
    """Trim a code and left-pad it with zeros to `width`, without truncating. Blank codes become null."""
    trimmed_code = blank_to_null(code)
    return F.lpad(trimmed_code, F.greatest(F.length(trimmed_code), F.lit(width)), "0")


def normalize_code(code: Column | str, width: int) -> Column:
    """Normalize a spreadsheet-formatted code, such as `1061900.0`, to exactly `width` digits."""
    text = null_to_empty(code)
    digits = F.regexp_replace(
        normalize_thai_digits(F.substring_index(text, ".", 1)), "[^0-9]+", ""
    )
    return F.lpad(F.when(text.rlike("[^0-9]"), digits).otherwise(text), width, "0")


def get_parent_codes(
    code: Column | str, levels: Iterable[int] = PARENT_LEVELS
) -> dict[str, Column]:
    """Return the ancestors of `code` in the tariff hierarchy, keyed by column name."""
    return {f"hs_{level}_code": F.substring(code, 1, level) for level in levels}


def format_chapter_codes(chapters: Iterable[int | str]) -> list[str]:
    """Format chapter numbers as two-digit codes, so 7 becomes 07."""
    return [str(chapter).strip().zfill(2) for chapter in chapters]
