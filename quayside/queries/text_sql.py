"""DuckDB SQL expression builders for cleaning and parsing raw text."""

SPACE = r"[\t-\r\x{85}\pZ]"
_DATE_PARTS = {
    "y": ("[0-9]{4}", "%Y"),
    "m": ("[0-9]{1,2}", "%m"),
    "d": ("[0-9]{1,2}", "%d"),
}


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def non_blank(expr: str) -> str:
    return f"nullif({trim(expr)}, '')"


def clean(
    expr: str, max_length: int | None = None, null_pattern: str = "nan|none|null|n/a"
) -> str:
    value = f"nullif(regexp_replace({trim(expr)}, '^({null_pattern})$', '', 'i'), '')"
    return f"left({value}, {max_length})" if max_length else value


def clean_machine_text(expr: str, max_length: int | None = None) -> str:
    return clean(expr, max_length, "nan|none|null")


def normalize_digits(expr: str) -> str:
    return f"translate({expr}, '๐๑๒๓๔๕๖๗๘๙', '0123456789')"


def number(expr: str, precision: int, scale: int) -> str:
    pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    value = f"regexp_extract({normalize_digits(trim(expr))}, '{pattern}')"
    return f"TRY_CAST({value} AS DECIMAL({precision}, {scale}))"


def parse_integer(expr: str) -> str:
    return f"TRY_CAST(trunc({number(expr, 38, 20)}) AS INTEGER)"


def parse_date(expr: str, date_format: str) -> str:
    parts = [_DATE_PARTS.get(token, (token, token)) for token in date_format]
    pattern, strptime_format = ("".join(fragments) for fragments in zip(*parts))
    return f"try_strptime(regexp_extract({trim(expr)}, '^{pattern}$'), '{strptime_format}')::DATE"


def zero_fill(expr: str, width: int | str) -> str:
    value = non_blank(expr)
    return f"(repeat('0', {width} - length({value})) || {value})"


def pad_code(expr: str, width: int) -> str:
    integer_part = normalize_digits(f"split_part(coalesce({expr}, ''), '.', 1)")
    return f"lpad(regexp_replace({integer_part}, '[^0-9]', '', 'g'), {width}, '0')"
