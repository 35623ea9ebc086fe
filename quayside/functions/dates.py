"""Date helpers for numeric formats and the Thai Buddhist calendar."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.codes import normalize_thai_digits
from quayside.functions.text import SPACE, extract_full_match, trimmed, anchor_pattern

BUDDHIST_ERA_OFFSET = 543
LAST_COMMON_ERA_YEAR = 2400
OPEN_END = date(9999, 1, 1)

# Thai month abbreviations, January to December, and the fallback month for unrecognised names.
THAI_MONTHS = "ม.ค. ก.พ. มี.ค. เม.ย. พ.ค. มิ.ย. ก.ค. ส.ค. ก.ย. ต.ค. พ.ย. ธ.ค.".split()
UNKNOWN_THAI_MONTH = 9

_DATE_PART_PATTERNS = {
    "y": "(?<y>(?!0000)[0-9]{4})",
    "m": "(?<m>[0-9]{1,2})",
    "d": "(?<d>[0-9]{1,2})",
}


def parse_date(text: Column | str, *formats: str) -> Column:
    """Parse a date using the first matching format, such as `d/m/y`.

    Return null if no format matches or the date is invalid. Years must have four digits; days and
    months may have one or two.
    """

    def to_iso_string(date_format: str) -> Column:
        pattern = "".join(_DATE_PART_PATTERNS.get(part, part) for part in date_format)
        if date_format == "y-m-d":
            return extract_full_match(text, f"({pattern})")
        # The second regex alternative consumes non-matching input, leaving only the dashes.
        reordered = F.regexp_replace(
            text, rf"(?s){anchor_pattern(pattern)}|\A.*", "${y}-${m}-${d}"
        )
        return F.nullif(reordered, F.lit("--"))

    return F.coalesce(*map(to_iso_string, formats)).try_cast("date")


def parse_loose_date(text: Column | str) -> Column:
    """Parse a day-first or year-first date separated by `-` or `/`, ignoring any trailing time."""
    date_text = F.substring_index(F.substring_index(trimmed(text), "T", 1), " ", 1)
    return parse_date(date_text, "y-m-d", "d/m/y", "y/m/d", "d-m-y")


def parse_thai_date(text: Column | str) -> Column:
    """Parse a date such as `1 ก.ย. 2569`, in Thai or Arabic digits. Return null for other input."""
    normalized = normalize_thai_digits(trimmed(text))
    pattern = rf"\A([0-9]{{1,2}}){SPACE}++([^{SPACE}]++){SPACE}++([0-9]{{4}})\z"
    day, month_name, buddhist_year = (
        F.regexp_extract(normalized, pattern, group) for group in (1, 2, 3)
    )
    position = F.array_position(F.lit(THAI_MONTHS), month_name)
    month = F.when(position > 0, position).otherwise(UNKNOWN_THAI_MONTH)
    year = F.nullif(buddhist_year, F.lit("")).cast("int") - BUDDHIST_ERA_OFFSET
    iso_date = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month, day)
    return F.when(year > 0, iso_date.try_cast("date"))


def to_common_era_year(year: Column) -> Column:
    """Convert a Buddhist Era year to the Common Era, leaving Common Era years unchanged."""
    return F.when(year > LAST_COMMON_ERA_YEAR, year - BUDDHIST_ERA_OFFSET).otherwise(
        year
    )


def format_buddhist_date(date_col: Column | str) -> Column:
    """Format a date as DD/MM/YYYY using the Buddhist Era year."""
    return F.format_string(
        "%02d/%02d/%04d",
        F.dayofmonth(date_col),
        F.month(date_col),
        F.year(date_col) + BUDDHIST_ERA_OFFSET,
    )


def contains_buddhist_year(text: Column | str, years: range) -> Column:
    """Check whether `text` contains any of `years` as a full or two-digit Buddhist year with no adjacent digits."""
    buddhist_years = [str(year + BUDDHIST_ERA_OFFSET) for year in years]
    year_pattern = "|".join(
        buddhist_years + [full_year[-2:] for full_year in buddhist_years]
    )
    return F.coalesce(
        F.regexp_like(text, F.lit(f"(?<![0-9])(?:{year_pattern})(?![0-9])")),
        F.lit(False),
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.substring_index(truncate_to_month(date_col).cast("string"), "-", 2)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array of month start dates from the month of `start` to the month of `end`, inclusive."""
    return F.sequence(
        truncate_to_month(start), truncate_to_month(end), F.expr("INTERVAL 1 MONTH")
    )


def month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing `day`."""
    return day.replace(day=1), day.replace(
        day=calendar.monthrange(day.year, day.month)[1]
    )


def months_between(start: date, end: date) -> list[date]:
    """List the month start dates from the month of `start` to the month of `end`, inclusive."""
    month_indices = range(12 * start.year + start.month - 1, 12 * end.year + end.month)
    return [date(index // 12, index % 12 + 1, 1) for index in month_indices]
