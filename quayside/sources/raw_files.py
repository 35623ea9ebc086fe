"""Source CSV layouts, and readers that conform them to the landing schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import Location
from quayside.operators.columns import conform_to_schema, union_all
from quayside.sources.csv_files import CsvFile, CsvLayout, read_csv
from quayside.sources.landing import SCHEMAS

# Each layout maps landing column names to source CSV headers.
FX_LONG = CsvLayout(
    {
        "date_text": "Date",
        "currency_id": "Currency_id",
        "currency_label": "Currency",
        "type_label": "Type_id",
        "value_text": "Value",
    }
)
FX_WIDE = CsvLayout(
    {
        "date_text": "Date",
        "currency_id": "สกุลเงิน",
        "sight_text": "ซื้อตั๋วเงิน",
        "transfer_text": "ซื้อเงินโอน",
        "selling_text": "ขาย",
    },
    optional=("sight_text", "transfer_text", "selling_text"),
)
PRODUCT_MASTER = CsvLayout(
    {
        "product_id": "product_id",
        "product_name": "product_name",
        "category_name": "category_name",
        "group_name": "group_name",
        "unit_name": "unit",
    },
    optional=("category_name", "group_name", "unit_name"),
)
PRICE_HISTORY = CsvLayout(
    {
        **PRODUCT_MASTER.headers,
        "date_text": "date",
        "min_text": "price_min",
        "max_text": "price_max",
    },
    optional=("product_name", *PRODUCT_MASTER.optional),
)
TARIFF_MASTER = CsvLayout(
    {
        "hs_11": "HS_11 Digit",
        "hs_8": "HS_8 Digit",
        "hs_4": "HS_4 Digit",
        "hs_2": "HS_2 Digit",
        "desc_11_th": "HS 11 Digit TH_Des",
        "desc_11_en": "HS 11 Digit EN_Des",
        "desc_8_th": "HS 8 Digit TH_Des",
        "desc_8_en": "HS 8 Digit EN_Des",
        "desc_4_en": "HS 4 Digit EN_Des",
        "desc_2_en": "HS 2 Digit EN_Des",
    }
)
COUNTRY_SHEET = CsvLayout(
    {
        "alpha_2": "Alpha-2",
        "alpha_3": "Alpha-3",
        "numeric_text": "Country Code",
        "iso_name": "ISO 3166 NAME",
        "cia_name": "COUNTRY_NAME CIA",
        "cia_region": "REGION_CODE CIA",
        "iso_region": "ISO 3166 Region",
        "iso_sub_region": "ISO 3166 Sub Region",
        "iso_intermediate_region": "ISO 3166 Intermediate Region",
        "iso_3166_2": "ISO 3166",
    }
)
EXPORT_HISTORY = CsvLayout(
    {
        "country_code": "country_code",
        "hs_11_code": "HS_11 Digit",
        "measure_name": "Type",
        "value_text": "Value",
        "date_text": "Date",
    }
)
TARGET_GROUPS = CsvLayout(
    {name: name for name in ("hs_11_code", "group_key", "group_name", "is_active")}
)

_LAYOUTS = {
    ("fx_lines", "history"): FX_LONG,
    ("fx_lines", "recent"): FX_WIDE,
    ("fx_lines", "monthly"): FX_WIDE,
    ("price_lines", "master"): PRODUCT_MASTER,
    ("price_lines", "history"): PRICE_HISTORY,
    ("tariff_master", None): TARIFF_MASTER,
    ("country_sheet", None): COUNTRY_SHEET,
    ("export_history", None): EXPORT_HISTORY,
    ("target_groups", None): TARGET_GROUPS,
}


def land_csv(
    spark: SparkSession, path: str, table: str, file_kind: str | None = None
) -> CsvFile:
    """Read a source CSV file and conform its rows to the landing schema of `table`.

    Raises `FileNotFoundError` for a missing file and `ValueError` for a missing required header.
    """
    csv_file = read_csv(spark, path, _LAYOUTS[table, file_kind])
    return csv_file._replace(
        rows=conform_to_schema(
            csv_file.rows,
            StructType.fromDDL(SCHEMAS[table]),
            {"file_kind": F.lit(file_kind)},
        )
    )


def read_typed_csv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read reference data from a CSV file or a folder of part files, matching headers to the schema.

    Only the first schema column is required. Raises `ValueError` for a malformed line.
    """
    schema = StructType.fromDDL(schema_ddl)
    source = Location(spark, path)
    layout = CsvLayout({name: name for name in schema.names}, schema.names[1:])
    part_paths = sorted(uri for uri, _ in source.files()) if source.exists() else []
    return union_all(
        conform_to_schema(read_csv(spark, part_path, layout).whole(), schema)
        for part_path in part_paths or [path]
    )
