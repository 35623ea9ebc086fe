"""Strict parsing of CSV records whose schema varies from row to row.

`from_csv` requires one schema for all rows and tolerates malformed quoting. Each customs file has
its own header, and malformed lines must be distinguished from valid ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import trimmed

# Possessive quantifiers keep matching time linear and stack depth constant for cells of any length.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LOOSE_CELL = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_raw_cells(record: Column, loose: bool = False) -> Column:
    """Split a record into cells, preserving quotes. Return null if it is not a single valid CSV record.

    If `loose` is true, unquoted cells may contain quotes, as in `5" pipe`.
    """
    cell = _LOOSE_CELL if loose else _CELL
    extracted_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({cell}),")
    )
    simple_split = F.when(~record.contains('"'), F.split(record, ","))
    return simple_split.when(record.rlike(rf"\A{cell}(?:,{cell})*+\z"), extracted_cells)


def has_unpaired_quote(line: Column | str) -> Column:
    """Check for an odd number of quotes, which means a quoted cell starts or ends on another line."""
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    return quote_count % 2 == 1


def count_delimiters(
    line: Column | str, *, starts_quoted: bool = False, ends_quoted: bool = False
) -> Column:
    """Count the delimiters in one line of a record. Return null if it is malformed for the given quote state."""
    balanced_line = F.concat(F.lit('"' * starts_quoted), line, F.lit('"' * ends_quoted))
    return F.array_size(split_raw_cells(balanced_line)) - 1


def unquoted(cell: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes in a cell from `split_raw_cells`."""
    unescaped = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unescaped).otherwise(cell)


def parse_header(header_line: Column | str) -> Column:
    """Parse a header line into trimmed column names. Return null if it is missing or malformed."""
    cells = split_raw_cells(F.regexp_replace(header_line, "\\A\ufeff", ""))
    return F.transform(cells, lambda cell: trimmed(unquoted(cell)))


def find_header_position(
    headers: Column, accepted_names: Column, loose: Column
) -> Column:
    """Return the 1-based position of the header that best matches `accepted_names`, or null if none does.

    Exact matches take precedence. When `loose` is true, fall back to headers that contain an
    accepted name, ignoring case.
    """

    def find_substring_match(name: Column) -> Column:
        matches = F.transform(
            headers, lambda header: F.lower(header).contains(F.lower(name))
        )
        return F.when(loose, F.array_position(matches, True))

    exact_positions = F.transform(
        accepted_names, lambda name: F.array_position(headers, name)
    )
    candidates = F.concat(
        exact_positions, F.transform(accepted_names, find_substring_match)
    )
    return F.get(F.filter(candidates, lambda position: position > 0), 0).cast("int")
