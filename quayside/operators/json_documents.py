"""Strict JSON parsing into a declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from quayside.operators.columns import with_columns_no_pushdown

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Spark parses numbers with an exponent or many digits as doubles, which can lose precision.
_INEXACT_NUMBER_PATTERN = r"-?(?=[0-9.]{16}|[0-9.]++[eE])(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"


def with_parsed_json(
    df: DataFrame, text: Column, schema: str, envelope: str | None = None
) -> DataFrame:
    """Add the parsed `document` and `is_json`, true if `text` is exactly one standard JSON value.

    If the value is an object and `envelope` is given, the document is read from that field. Values
    that do not match `schema` become null individually, so one invalid element does not null the
    whole array. Numbers in fields that are read as strings keep their full precision.

    Spark's parsers ignore trailing content after the first value. To detect it, a sentinel is
    appended to the text; it only parses in the expected position if there is no such content.
    """
    quoted_numbers = _replace_values(text, ":", _INEXACT_NUMBER_PATTERN, ",}", '"$2"')
    lossless_text = F.when(
        text.rlike("[0-9](?:[eE]|[0-9.]{15})"), quoted_numbers
    ).otherwise(text)
    with_sentinel = df.withColumn("_text", lossless_text).withColumn(
        "_seal", F.xxhash64("_text")
    )
    parsed = with_columns_no_pushdown(
        with_sentinel,
        _pair=F.try_parse_json(_concat_template("[", "_text", ",", "_seal", "]")),
    )
    variant_failed = F.col("_pair").isNull()

    # The variant parser also rejects duplicate keys, which are valid JSON, so fall back to `from_json`.
    # Embed the text twice: only a single complete value is valid as both a field and an array element.
    validation_json = _concat_template(
        '{"field":', "_text", ',"element":[', "_text", '],"seal":', "_seal", "}"
    )
    parsed_sentinel = F.when(
        variant_failed,
        F.from_json(validation_json, "seal bigint", _STRICT_JSON_OPTIONS)["seal"],
    ).otherwise(F.try_variant_get("_pair", "$[1]", "bigint"))
    validated = with_columns_no_pushdown(
        parsed, is_json=parsed_sentinel.eqNullSafe(F.col("_seal"))
    )

    # Null out string array elements so that strings containing JSON are not mistaken for objects.
    sanitized_text = _replace_values(
        F.col("_text"), r"\[,", _STRING_PATTERN, r",\]", "null"
    )
    data_type = DataType.fromDDL(schema)

    def extract_value(path: str, fallback: Column) -> Column:
        return F.when(
            variant_failed, _parse_array_elements(fallback, data_type)
        ).otherwise(F.try_variant_get("_pair", path, schema))

    value = extract_value(
        "$[0]",
        F.from_json(
            sanitized_text, _relax_array_types(data_type), _STRICT_JSON_OPTIONS
        ),
    )
    if envelope:
        field = F.from_json(
            sanitized_text,
            StructType().add(envelope, _relax_array_types(data_type)),
            _STRICT_JSON_OPTIONS,
        )[envelope]
        value = F.when(
            starts_with_bracket("_text", "{"), extract_value(f"$[0].{envelope}", field)
        ).otherwise(value)
    document = F.when(F.col("is_json"), value)
    return validated.select(*df.columns, "is_json", document.alias("document"))


def explode_with_row_number(df: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per `element`, with a 1-based `row_no`.

    The outer generator stops Catalyst from adding an empty-array filter that would parse the JSON again.
    """
    exploded = df.select(
        "*", F.posexplode_outer(array_col).alias("row_no", "element")
    ).drop(array_col)
    return exploded.dropna(subset=["row_no"]).withColumn("row_no", F.col("row_no") + 1)


def starts_with_bracket(text: Column | str, bracket: str) -> Column:
    """Check whether JSON text starts as an object (`{`) or an array (`[`), ignoring leading whitespace."""
    return F.ltrim(text, F.lit(" \t\r\n")).startswith(bracket)


def _replace_values(
    text: Column,
    left_delimiters: str,
    pattern: str,
    right_delimiters: str,
    replacement: str,
) -> Column:
    """Replace matches of `pattern` between a left and a right delimiter, skipping matches inside strings."""
    target_pattern = rf"{pattern}(?=\s*+[{right_delimiters}])"
    skip_pattern = rf'(?:[^"{left_delimiters}]++|{_STRING_PATTERN}|[{left_delimiters}](?!\s*+{target_pattern}))*+'
    return F.regexp_replace(
        text,
        rf"\G({skip_pattern}[{left_delimiters}]\s*+)({target_pattern})",
        f"$1{replacement}",
    )


def _relax_array_types(data_type: DataType) -> DataType:
    """Change array element types to string, since one mismatched element makes `from_json` null the array."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _relax_array_types(field.dataType))
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else data_type


def _parse_array_elements(value: Column, data_type: DataType) -> Column:
    """Parse each array element separately as an object, for a value read using `_relax_array_types`."""
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                _parse_array_elements(value[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda text: F.when(
                text.startswith("{"), F.from_json(text, data_type.elementType)
            ),
        )
    return value


def _concat_template(*parts: str) -> Column:
    """Concatenate `parts`, which alternate between string literals and column names."""
    return F.concat(
        *(F.col(part) if index % 2 else F.lit(part) for index, part in enumerate(parts))
    )
