"""Customs catalog: classify delivered files and map their headers to fields."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.csv_records import parse_header, find_header_position
from quayside.functions.text import lookup_value, null_to_empty, safe_file_name, trimmed
from quayside.operators.columns import with_columns_no_pushdown
from quayside.operators.digests import compute_file_checksums

BREAKDOWNS = ("country", "transport", "port", "office")
# Identifies a file across repeated deliveries.
FILE_KEY = ["dataset_id", "file_name"]

# The breakdown and trade type of each published dataset.
DATASETS = {
    "ctm_06_11": ("country", "IMPORT"),
    "ctm_06_12": ("country", "EXPORT"),
    "ctm_06_13": ("office", "IMPORT"),
    "ctm_06_14": ("office", "EXPORT"),
    "ctm_06_15": ("port", "IMPORT"),
    "ctm_06_16": ("port", "EXPORT"),
    "ctm_06_17": ("transport", "IMPORT"),
    "ctm_06_18": ("transport", "EXPORT"),
}


@dataclass(frozen=True)
class Field:
    """A column in the customs files. If `loose` is set, headers can also match by substring."""

    name: str
    accepted: Sequence[str]
    breakdowns: Sequence[str] = BREAKDOWNS
    loose: bool = False
    required: bool = True


# Known header aliases for each field, in priority order.
FIELDS = (
    Field("year", ["ปีแม่แบบ"]),
    Field("month", ["เดือนแม่แบบ"]),
    Field("hs", ["พิกัดศุลกากร 8 หลัก"]),
    Field("stat", ["รหัสสถิติ"]),
    Field("unit", ["หน่วยตามรหัสสถิติ", "หน่วยตามรหัสสถิต", "หน่วย"], loose=True),
    Field("quantity", ["น้ำหนัก/ปริมาณสถิติ"], required=False),
    Field(
        "value", ["มูลค่านำเข้าเงินบาท", "มูลค่าส่งออกเงินบาท", "มูลค่า"], loose=True
    ),
    Field(
        "country",
        ["รหัสประเทศกำเนิด", "รหัสประเทศปลายทาง", "รหัสประเทศ"],
        ["country"],
        loose=True,
    ),
    Field("desc_th", ["คำอธิบายไทย"], ["country"], required=False),
    Field("desc_en", ["คำอธิบาย"], ["country"], required=False),
    Field("transport", ["ขนส่งโดยทาง", "ประเภทการขนส่ง"], ["transport"], loose=True),
    Field(
        "transport_name",
        ["คำอธิบายขนส่งโดยทาง", "คำอธิบายประเภทการขนส่ง", "คำอธิบาย"],
        ["transport"],
        loose=True,
    ),
    Field(
        "port",
        [
            "ด่าน/สถานที่ตรวจปล่อย",
            "ด่าน/สถานที่รับบรรทุก",
            "ท่า/ด่านศุลกากร",
            "ด่านศุลกากร",
        ],
        ["port"],
        loose=True,
    ),
    Field(
        "office",
        ["สำนัก/สำนักงานศุลกากร", "สำนักงานศุลกากร"],
        ["port", "office"],
        loose=True,
    ),
)

_FIELD_RULES_SCHEMA = """array<struct<
    name: string, accepted: array<string>, breakdowns: array<string>, loose: boolean,
    required: boolean>>"""


def with_dataset_kind(df: DataFrame) -> DataFrame:
    """Add `breakdown` and `trade_type` based on `dataset_id`; both are null for unknown datasets."""
    breakdowns, trade_types = (
        dict(zip(DATASETS, values)) for values in zip(*DATASETS.values())
    )
    return df.withColumns(
        {
            "breakdown": lookup_value("dataset_id", breakdowns),
            "trade_type": lookup_value("dataset_id", trade_types),
        }
    )


def filter_by_breakdowns(files: DataFrame, breakdowns: Sequence[str]) -> DataFrame:
    """Return the import and export deliveries for the given breakdowns."""
    datasets = [
        dataset
        for dataset, (breakdown, _) in DATASETS.items()
        if breakdown in breakdowns
    ]
    return files.filter(F.col("dataset_id").isin(datasets))


def build_resource_catalog(files: DataFrame) -> DataFrame:
    """Add a `resource_kind` (`csv`, `dictionary` or `other`) and a `file_name` to each delivery."""
    name, url = (
        trimmed(null_to_empty(column)) for column in ("resource_name", "resource_url")
    )
    is_csv = (F.upper(trimmed("resource_format")) == "CSV") | F.lower(url).endswith(
        ".csv"
    )
    kind = (
        F.when((url == "") | F.col("breakdown").isNull(), "other")
        .when(
            F.lower(name).contains("dict") | F.lower(url).contains("dict"), "dictionary"
        )
        .when(is_csv, "csv")
        .otherwise("other")
    )
    url_extension = F.regexp_substr(url, F.lit(r"\.[^./]*\z"))
    extension = F.when(F.col("resource_kind") == "csv", ".csv").when(
        F.col("resource_kind") == "dictionary",
        F.coalesce(url_extension, F.lit(".xlsx")),
    )
    stem = safe_file_name(name)
    has_extension = F.lower(stem).endswith(F.lower(extension))
    return with_columns_no_pushdown(
        with_dataset_kind(files), resource_kind=kind
    ).withColumn(
        "file_name", F.when(has_extension, stem).otherwise(F.concat(stem, extension))
    )


def select_data_files(files: DataFrame) -> DataFrame:
    """Return the CSV entries from `build_resource_catalog`, which contain the trade lines."""
    return build_resource_catalog(files).filter(F.col("resource_kind") == "csv")


def build_csv_deliveries(files: DataFrame) -> DataFrame:
    """Return the data files with their parsing metadata and, if available, their `file_hash`.

    `cell_nos` holds the position of each of `FIELDS` among the `cell_count` cells of a line.
    If a required field is missing, `header_ok` is false and `message` lists the accepted headers.
    """
    missing_fields = F.filter(
        "fields", lambda field: field["is_required"] & field["cell_no"].isNull()
    )

    def format_error(field: Column) -> Column:
        accepted_headers = F.array_join(field["accepted"], " | ")
        return F.format_string(
            "no header for %s (accepted: %s)", field["field_name"], accepted_headers
        )

    message = F.nullif(
        F.array_join(F.transform(missing_fields, format_error), "; "), F.lit("")
    )
    return with_columns_no_pushdown(
        _with_resolved_fields(files), message=message
    ).select(
        "file_id",
        *FILE_KEY,
        "breakdown",
        "trade_type",
        "resource_name",
        "landed_at",
        "header_line",
        *{"file_hash"}.intersection(files.columns),
        F.size("headers").alias("cell_count"),
        F.col("fields.cell_no").alias("cell_nos"),
        F.col("message").isNull().alias("header_ok"),
        "message",
    )


def resolve_headers(files: DataFrame) -> DataFrame:
    """Return the matching header for each field in each data file's breakdown."""
    has_required_fields = F.forall(
        "fields", lambda field: ~field.is_required | field.cell_no.isNotNull()
    )
    return (
        _with_resolved_fields(files)
        .select(
            "file_id",
            "headers",
            has_required_fields.alias("header_ok"),
            F.inline("fields"),
        )
        .filter("applies")
        .select(
            "file_id",
            "field_name",
            "cell_no",
            F.get("headers", F.col("cell_no") - 1).alias("header_name"),
            "is_required",
            "header_ok",
        )
    )


def find_header_errors(files: DataFrame) -> DataFrame:
    """Return data files that are missing a required field, with a message listing the accepted headers."""
    return (
        build_csv_deliveries(files)
        .filter(~F.col("header_ok"))
        .select("file_id", *FILE_KEY, "message")
    )


def build_file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each data file's size, checksums and the ID of its first delivery with identical content."""
    headers = select_data_files(files).select("file_id", *FILE_KEY, "header_line")
    checksums = compute_file_checksums(
        headers, lines.join(headers, "file_id", "left_semi")
    )
    first_file_id = F.min("file_id").over(Window.partitionBy(*FILE_KEY, "sha256_hex"))
    inventory = headers.drop("header_line").join(checksums, "file_id")
    return inventory.withColumn("first_file_id", first_file_id)


def _with_resolved_fields(files: DataFrame) -> DataFrame:
    def resolve_field(rule: Column) -> Column:
        applies = F.array_contains(rule["breakdowns"], F.col("breakdown"))
        position = find_header_position(
            F.col("headers"), rule["accepted"], rule["loose"]
        )
        return F.struct(
            rule["name"].alias("field_name"),
            rule["accepted"].alias("accepted"),
            applies.alias("applies"),
            (applies & rule["required"]).alias("is_required"),
            F.when(applies, position).alias("cell_no"),
        )

    rules_json = json.dumps([asdict(field) for field in FIELDS], ensure_ascii=False)
    files_with_headers = with_columns_no_pushdown(
        select_data_files(files), headers=parse_header("header_line")
    )
    return with_columns_no_pushdown(
        files_with_headers,
        fields=F.transform(
            F.from_json(F.lit(rules_json), _FIELD_RULES_SCHEMA), resolve_field
        ),
    )
