"""Country dimensions for the customs and export marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import to_integer
from quayside.functions.text import MACHINE_NULL_TOKENS, clean_text
from quayside.operators.attempts import RESPONSE_ROW_ORDER
from quayside.operators.columns import union_all
from quayside.operators.dedup import first_per_key
from quayside.operators.merge import upsert
from quayside.plans.customs_lines import UNKNOWN_COUNTRY

UNSPECIFIED_REGION = "Other / Unspecified"
# Default dimension member for trade records without a country.
UNKNOWN_MEMBER = {
    "country_code": UNKNOWN_COUNTRY,
    "alpha_3": "UNK",
    "country_name": "Unknown Country / Region",
    "country_name_cia": "Unknown Country",
    "region_cia": "OTHER",
    "iso_region": UNSPECIFIED_REGION,
    "iso_sub_region": UNSPECIFIED_REGION,
}
# Country attributes included in denormalized datasets.
DESCRIPTION_COLUMNS = [
    "country_name",
    "country_name_th",
    "country_name_en",
    "iso_region",
    "iso_sub_region",
    "region_cia",
]

_ISO_COLUMNS = ["iso_region", "iso_sub_region", "iso_intermediate_region", "iso_3166_2"]


def build_master_countries(sheet: DataFrame) -> DataFrame:
    """Return the first cleaned master sheet row for each country, plus the unknown member."""

    def clean_column(column: str) -> Column:
        return clean_text(column, null_words=MACHINE_NULL_TOKENS)

    code = F.upper(clean_column("alpha_2"))
    sheet_countries = sheet.select(
        code.alias("country_code"),
        F.upper(clean_column("alpha_3")).alias("alpha_3"),
        to_integer("numeric_text").alias("numeric_code"),
        F.coalesce(clean_column("iso_name"), clean_column("cia_name"), code).alias(
            "country_name"
        ),
        clean_column("cia_name").alias("country_name_cia"),
        clean_column("cia_region").alias("region_cia"),
        *(clean_column(column).alias(column) for column in _ISO_COLUMNS),
        "line_id",
    ).dropna(subset=["country_code"])
    unknown_member = sheet.sparkSession.range(1, numPartitions=1).select(
        [F.lit(value).alias(name) for name, value in UNKNOWN_MEMBER.items()]
    )
    sheet_first_order = [F.isnull("line_id"), "line_id"]
    members = first_per_key(
        union_all([sheet_countries, unknown_member]),
        ["country_code"],
        sheet_first_order,
    )
    return members.drop("line_id")


def extract_response_countries(response_rows: DataFrame) -> DataFrame:
    """Extract each country's names from its first trade response row, falling back to its code."""
    name_columns = ["country_name_th", "country_name_en"]
    country_names = response_rows.select(
        "country_code", *name_columns, *RESPONSE_ROW_ORDER
    )
    return (
        first_per_key(country_names, ["country_code"], RESPONSE_ROW_ORDER)
        .select(
            "country_code",
            *(F.coalesce(name, "country_code").alias(name) for name in name_columns),
        )
        .withColumn("country_name", F.col("country_name_en"))
    )


def merge_with_master(response_countries: DataFrame, master: DataFrame) -> DataFrame:
    """Upsert master data into the countries from trade responses, matching columns by name."""
    return upsert(
        union_all([master.limit(0), response_countries]), master, ["country_code"]
    )
