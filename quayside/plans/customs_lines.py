"""Parse raw customs CSV lines into typed trade lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import normalize_code
from quayside.functions.csv_records import split_raw_cells, unquoted
from quayside.functions.dates import LAST_COMMON_ERA_YEAR, to_common_era_year
from quayside.functions.numbers import to_decimal, to_integer, remove_commas
from quayside.functions.text import clean_text, trimmed
from quayside.operators.columns import with_columns_no_pushdown
from quayside.plans.customs_catalog import FIELDS

# Default dimension members for a missing country and for any other missing name (Thai for "not stated").
UNKNOWN_COUNTRY = "UNKNOWN"
NOT_STATED = "ไม่ระบุ"
DESCRIPTION_WIDTH = 500

_MIN_YEAR = 1900
_LINEAGE_COLUMNS = ["line_id", "file_id", "dataset_id", "breakdown", "trade_type"]


def parse_lines(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse the lines of each delivery with a valid header, using that header's column layout.

    Each line is joined to its file's cell positions, so one plan handles all eight datasets and any
    column order. A line with a wrong cell count or an invalid year or month gets a `reject_reason`
    and keeps its `line_text`; all its typed columns are null.
    """
    layouts = deliveries.filter("header_ok").select(
        *_LINEAGE_COLUMNS[1:], "cell_count", "cell_nos"
    )
    cells = F.col("cells")
    field_texts = F.transform(
        "cell_nos", lambda cell_no: unquoted(F.try_element_at(cells, cell_no))
    )
    month = F.when(trimmed(_field_text("month")) == "", 1).otherwise(
        to_integer(_field_text("month"))
    )
    reject_reason = (
        F.when(F.col("texts").isNull(), "shape")
        .when(
            _is_null_or_out_of_range("period_year", _MIN_YEAR, LAST_COMMON_ERA_YEAR),
            "year",
        )
        .when(_is_null_or_out_of_range("period_month", 1, 12), "month")
    )
    validated_lines = (
        lines.join(layouts, "file_id")
        .withColumn("cells", split_raw_cells(F.col("line_text")))
        .withColumn("texts", F.when(F.size(cells) == F.col("cell_count"), field_texts))
        .withColumns(
            {"period_year": to_integer(_field_text("year")), "period_month": month}
        )
        .withColumn("period_year", to_common_era_year(F.col("period_year")))
        .withColumn("reject_reason", reject_reason)
    )
    valid = is_valid()
    masked_columns = {
        name: F.when(valid, F.col(name))
        for name in ("texts", "period_year", "period_month")
    }
    return with_columns_no_pushdown(validated_lines, **masked_columns).select(
        *_LINEAGE_COLUMNS,
        "reject_reason",
        F.when(~valid, F.col("line_text")).alias("line_text"),
        "period_year",
        "period_month",
        *(value.alias(name) for name, value in _typed_columns(valid).items()),
    )


def is_valid() -> Column:
    """Return whether a parsed line passed validation."""
    return F.col("reject_reason").isNull()


def commodity_code() -> Column:
    """Return a line's 11-digit code: its subheading followed by its statistical suffix."""
    return F.concat("hs_code", "stat_code").alias("hs_11_code")


def _typed_columns(valid: Column) -> dict[str, Column]:
    def fill_default(value: Column, default: str | int) -> Column:
        return F.coalesce(value, F.when(valid, default))

    return {
        "period_date": F.make_date("period_year", "period_month", F.lit(1)),
        "hs_code": F.when(valid, normalize_code(_field_text("hs"), 8)),
        "stat_code": F.when(valid, normalize_code(_field_text("stat"), 3)),
        "unit_code": fill_default(clean_text(_field_text("unit"), 10), ""),
        "quantity": to_decimal(remove_commas(_field_text("quantity")), 18, 4),
        "value_thb": fill_default(
            to_decimal(remove_commas(_field_text("value")), 18, 2), 0
        ),
        "country_code": fill_default(
            clean_text(_field_text("country"), 10), UNKNOWN_COUNTRY
        ),
        "desc_th": clean_text(_field_text("desc_th"), DESCRIPTION_WIDTH),
        "desc_en": clean_text(_field_text("desc_en"), DESCRIPTION_WIDTH),
        "transport_code": fill_default(to_integer(_field_text("transport")), 0),
        "transport_name": clean_text(_field_text("transport_name"), 100),
        "port_name": fill_default(clean_text(_field_text("port"), 255), NOT_STATED),
        "office_short_name": clean_text(_field_text("office"), 50),
        "office_name": fill_default(clean_text(_field_text("office"), 255), NOT_STATED),
    }


def _field_text(field_name: str) -> Column:
    return F.get("texts", [field.name for field in FIELDS].index(field_name))


def _is_null_or_out_of_range(column: str, low: int, high: int) -> Column:
    return F.col(column).isNull() | ~F.col(column).between(low, high)
