"""Customs dimensions built from trade lines and the tariff master."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import normalize_code, get_parent_codes
from quayside.functions.text import clean_text
from quayside.operators.columns import union_all
from quayside.operators.dedup import first_per_key, last_non_null
from quayside.plans.customs_lines import DESCRIPTION_WIDTH, commodity_code
from quayside.scratch import materialize

_MASTER_TEXT_COLUMNS = [
    "desc_11_th",
    "desc_11_en",
    "desc_8_th",
    "desc_8_en",
    "desc_4_en",
    "desc_2_en",
]
_INHERITED_COLUMNS = [
    "hs_4_code",
    "hs_2_code",
    "desc_8_th",
    "desc_8_en",
    "desc_4_en",
    "desc_2_en",
]


def extract_transport_types(lines: DataFrame) -> DataFrame:
    """Return each positive transport code with its latest non-null name, if any."""
    return (
        lines.filter(F.col("transport_code") > 0)
        .groupBy("transport_code")
        .agg(
            last_non_null("transport_name", ["file_id", "line_id"]).alias(
                "transport_name_th"
            )
        )
    )


def extract_described_codes(lines: DataFrame) -> DataFrame:
    """Build tariff dimension members from the descriptions on country lines, in delivery order.

    Subheading descriptions come from a code's first delivery. Its 11-digit descriptions and unit
    use the latest non-null values.
    """
    attribute_columns = ["desc_th", "desc_en", "unit_code"]
    described_lines = lines.dropna("all", subset=["desc_th", "desc_en"]).select(
        "file_id", commodity_code(), *attribute_columns
    )
    nulls_last_order = [
        sort_key for name in attribute_columns for sort_key in (F.isnull(name), name)
    ]
    codes_per_delivery = first_per_key(
        described_lines, ["hs_11_code", "file_id"], nulls_last_order
    )
    members = codes_per_delivery.groupBy("hs_11_code").agg(
        last_non_null("desc_th", ["file_id"]).alias("desc_11_th"),
        last_non_null("desc_en", ["file_id"]).alias("desc_11_en"),
        F.min_by("desc_th", "file_id").alias("desc_8_th"),
        F.min_by("desc_en", "file_id").alias("desc_8_en"),
        last_non_null("unit_code", ["file_id"]).alias("unit_code"),
    )
    return _with_stat_code(members).withColumns(get_parent_codes("hs_11_code"))


def rebuild_code_dim(master: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the master codes, plus codes found only in `facts` with descriptions from their parent codes."""
    cleaned_master = materialize(
        master.select(
            "line_id",
            *(
                normalize_code(f"hs_{width}", width).alias(f"hs_{width}_code")
                for width in (11, 8, 4, 2)
            ),
            *(
                clean_text(name, DESCRIPTION_WIDTH).alias(name)
                for name in _MASTER_TEXT_COLUMNS
            ),
        )
    )
    master_codes = first_per_key(cleaned_master, ["hs_11_code"], ["line_id"]).drop(
        "line_id"
    )
    unmatched_codes = (
        facts.groupBy(commodity_code())
        .agg(F.min(F.nullif("unit_code", F.lit(""))).alias("unit_code"))
        .join(master_codes, "hs_11_code", "left_anti")
    )
    members = [
        master_codes.withColumn("backfilled", F.lit(False)),
        _inherit_descriptions(unmatched_codes, cleaned_master).withColumn(
            "backfilled", F.lit(True)
        ),
    ]
    return _with_stat_code(union_all(members))


def _inherit_descriptions(codes: DataFrame, master: DataFrame) -> DataFrame:
    def build_lookup(code_col: str, *columns) -> DataFrame:
        candidates = master.select(code_col, "line_id", *columns)
        return first_per_key(candidates, [code_col], ["line_id"]).drop("line_id")

    subheadings = build_lookup(
        "hs_8_code", F.struct(*_INHERITED_COLUMNS).alias("subheading")
    )
    inherited_attributes = F.coalesce(
        "subheading", F.struct(*_INHERITED_COLUMNS)
    ).alias("kin")
    null_string = F.lit(None).cast("string")
    return (
        codes.withColumns(
            {
                **get_parent_codes("hs_11_code"),
                "desc_8_th": null_string,
                "desc_8_en": null_string,
            }
        )
        .join(subheadings, "hs_8_code", "left")
        .join(build_lookup("hs_4_code", "desc_4_en"), "hs_4_code", "left")
        .join(build_lookup("hs_2_code", "desc_2_en"), "hs_2_code", "left")
        .select("hs_11_code", "hs_8_code", "unit_code", inherited_attributes)
        .select("hs_11_code", "hs_8_code", "unit_code", "kin.*")
        .withColumns(
            {"desc_11_th": F.col("desc_8_th"), "desc_11_en": F.col("desc_8_en")}
        )
    )


def _with_stat_code(members: DataFrame) -> DataFrame:
    return members.withColumn("stat_code", F.substring("hs_11_code", 9, 3))
