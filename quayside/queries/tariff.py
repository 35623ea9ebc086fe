"""Queries on the tariff revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import export_dimensions
from quayside.models.chapter_suggestion import check_new_codes
from quayside.plans import exports, tariff
from quayside.queries.trial import open_sandbox, drop_audit_timestamps
from quayside.scratch import materialize
from quayside.sources.landing import Landing
from quayside.warehouse.schemas import TARIFF_CODES


def hs_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the four tariff revisions into one dimension of 11-digit HS codes."""
    landing, warehouse = open_sandbox(spark, data_dir)
    export_dimensions.build_tariff(warehouse, landing.read("tariff_revisions"))
    return drop_audit_timestamps(warehouse[TARIFF_CODES])


def hs_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return code additions, removals, and description or unit changes between revisions."""
    return tariff.diff_revisions(Landing(spark, data_dir).read("tariff_revisions"))


def hs_ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code's ancestors by following parent links, flagging incorrect and broken links."""
    return tariff.build_ancestor_chains(
        Landing(spark, data_dir).read("tariff_revisions")
    )


def hs_hierarchy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest vegetable or cereal codes with descriptions at all four HS levels."""
    return tariff.preview_hierarchy(build_master_codes(Landing(spark, data_dir)))


def hs_chapter_suggest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the chapter of each code added in the latest revision from its description."""
    return check_new_codes(materialize(build_master_codes(Landing(spark, data_dir))))


def export_target_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the HS codes requested by the monthly export load."""
    landing = Landing(spark, data_dir)
    return tariff.select_target_codes(
        build_master_codes(landing), landing.read("target_groups")
    )


def export_late_hs_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving dimension members added for export history codes not in any revision."""
    landing, warehouse = open_sandbox(spark, data_dir)
    export_dimensions.build_tariff(warehouse, landing.read("tariff_revisions"))
    valid_history = exports.select_valid_history(
        landing.read("export_history")
    ).withColumn("source_rows", F.lit(1))
    code_columns = [f"hs_{level}_code" for level in (11, 8, 4, 2)]
    description_columns = ["hs_11_description_th", "hs_11_description_en"]
    late_codes = export_dimensions.add_late_arriving_codes(warehouse, valid_history)
    return late_codes.select(
        *code_columns, *description_columns, *tariff.LATE_CODE_DEFAULTS, "history_rows"
    )


def build_master_codes(landing: Landing) -> DataFrame:
    """Build the tariff dimension without writing it to the warehouse."""
    return tariff.master(
        materialize(tariff.build_code_levels(landing.read("tariff_revisions")))
    )
