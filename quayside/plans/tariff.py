"""Consolidate tariff revisions into a single hierarchy of commodity codes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.codes import (
    PARENT_LEVELS,
    format_chapter_codes,
    get_parent_codes,
    zero_pad,
)
from quayside.functions.text import blank_to_null, lookup_value
from quayside.operators.columns import union_all, with_columns_no_pushdown
from quayside.operators.dedup import last_non_null, last_per_key
from quayside.operators.hierarchy import build_ancestor_closure
from quayside.operators.integrity import with_membership_flag
from quayside.scratch import materialize

REVISIONS = (2007, 2012, 2017, 2022)
LANGUAGES = ("th", "en")
PARENT_LEVEL = {11: 8, 8: 4, 4: 2}

# Tariff chapters for food, and the subset for vegetables, fruit and their preparations.
FOOD_CHAPTERS = (
    "07",
    "08",
    "10",
    "11",
    "15",
    "16",
    "18",
    "19",
    "20",
    "21",
    "22",
    "23",
    "35",
)
PRODUCE_CHAPTERS = ("07", "08", "20")

# Default attributes for late-arriving codes, which are traded but not listed in any revision.
LATE_CODE_DEFAULTS = {
    "unit_code": "KGM",
    "unit_name": "KG",
    "first_seen_revision": 2017,
    "latest_revision": 2022,
    "is_active_2022": 1,
}
# Commodity attributes included in denormalized datasets.
DESCRIPTION = [
    *(
        f"hs_{level}_{part}"
        for level in (11, *PARENT_LEVELS)
        for part in ("code", "description_th", "description_en")
    ),
    "unit_code",
    "unit_name",
]

_REVISION_ORDER = ["revision", "entry_id"]
_TEXT_COLUMNS = ["description_th", "description_en", "unit_code", "unit_name"]
_VALIDITY_COLUMNS = ["first_seen_revision", "latest_revision", "is_active_2022"]


def build_code_levels(revisions: DataFrame) -> DataFrame:
    """Return one row per level and code, with its latest non-null attributes and revision range."""
    return (
        _clean_entries(revisions)
        .groupBy("digits", "hs_code")
        .agg(
            *(
                last_non_null(name, _REVISION_ORDER).alias(name)
                for name in _TEXT_COLUMNS
            ),
            F.max_by("parent_hs_code", F.struct(*_REVISION_ORDER)).alias(
                "parent_hs_code"
            ),
            F.min("revision").alias("first_seen_revision"),
            F.max("revision").alias("latest_revision"),
            F.bool_or(F.col("revision") == REVISIONS[-1])
            .cast("int")
            .alias("is_active_2022"),
        )
    )


def master(code_levels: DataFrame) -> DataFrame:
    """Join each 11-digit code from `build_code_levels` to its subheading, heading and chapter."""
    subheading = F.substring(F.coalesce(zero_pad("parent_hs_code", 8), "hs_code"), 1, 8)
    commodities = (
        code_levels.filter(F.col("digits") == 11)
        .withColumns({**get_parent_codes("hs_code"), "hs_8_code": subheading})
        .withColumnsRenamed(_level_column_names(11))
    )
    return _with_upper_descriptions(commodities, code_levels).select(
        *DESCRIPTION, *_VALIDITY_COLUMNS
    )


def extract_upper_levels(codes: DataFrame) -> DataFrame:
    """Unpivot the master's subheadings, headings and chapters into the `build_code_levels` layout."""
    description_cols = [f"description_{language}" for language in LANGUAGES]
    entries = (
        F.struct(
            F.lit(level).alias("digits"),
            F.col(f"hs_{level}_code").alias("hs_code"),
            *(F.col(f"hs_{level}_{name}").alias(name) for name in description_cols),
        )
        for level in PARENT_LEVELS
    )
    return (
        codes.select("latest_revision", "hs_11_code", F.inline(F.array(*entries)))
        .dropna(subset=["hs_code"])
        .groupBy("digits", "hs_code")
        .agg(
            *(
                last_non_null(name, ["latest_revision", "hs_11_code"]).alias(name)
                for name in description_cols
            )
        )
    )


def infer_late_arriving_codes(
    traded_codes: DataFrame, known_codes: DataFrame, code_levels: DataFrame
) -> DataFrame:
    """Infer dimension members for unknown traded codes, using the nearest ancestor's descriptions."""
    missing_codes = traded_codes.join(
        known_codes, "hs_11_code", "left_anti"
    ).withColumns(get_parent_codes("hs_11_code"))

    def get_ancestor_description(language: str) -> Column:
        description_cols = (
            f"hs_{level}_description_{language}" for level in PARENT_LEVELS
        )
        return F.coalesce(*description_cols)

    descriptions = {
        f"hs_11_description_{language}": get_ancestor_description(language)
        for language in LANGUAGES
    }
    defaults = {name: F.lit(value) for name, value in LATE_CODE_DEFAULTS.items()}
    return _with_upper_descriptions(missing_codes, code_levels).withColumns(
        descriptions | defaults
    )


def with_padded_codes(raw_master: DataFrame) -> DataFrame:
    """Restore leading zeros that a spreadsheet stripped from a CSV master, then deduplicate by code."""
    code_widths = {f"hs_{level}_code": level for level in (11, *PARENT_LEVELS)}
    padded = raw_master.withColumns(
        {name: zero_pad(name, width) for name, width in code_widths.items()}
    )
    return last_per_key(
        padded.dropna(subset=["hs_11_code"]), ["hs_11_code"], padded.columns[::-1]
    )


def filter_by_chapters(codes: DataFrame, chapters: Iterable[int | str]) -> DataFrame:
    """Filter the master codes to the given chapters."""
    return codes.filter(F.col("hs_2_code").isin(format_chapter_codes(chapters)))


def applies_in(year: Column) -> Column:
    """Return whether a master code belongs to the revision in effect in `year`."""
    first = F.col("first_seen_revision")
    latest = F.col("latest_revision")
    return (
        F.when(year < 2017, first <= 2012)
        .when(year < 2022, F.lit(2017).between(first, latest))
        .otherwise(latest >= 2022)
    )


def select_target_codes(codes: DataFrame, groups: DataFrame) -> DataFrame:
    """Select the codes the monthly load requests: active food codes and codes in active groups."""
    food_codes = filter_by_chapters(codes, FOOD_CHAPTERS).filter(
        F.col("is_active_2022") == 1
    )
    group_codes = groups.filter(F.col("is_active") == 1)
    tagged_codes = union_all(
        source.select("hs_11_code", F.lit(is_food).alias("is_food"))
        for source, is_food in ((food_codes, True), (group_codes, False))
    )
    return tagged_codes.groupBy("hs_11_code").agg(
        F.bool_or("is_food").alias("by_chapter"),
        F.bool_or(~F.col("is_food")).alias("by_group"),
    )


def diff_revisions(revisions: DataFrame) -> DataFrame:
    """Find commodities added, removed or changed in unit or description between consecutive revisions."""

    def get_revision_entry(revision: int) -> Column:
        entry = F.when(
            F.col("revision") == revision, F.struct("description_en", "unit_code")
        )
        return last_non_null(entry, ["entry_id"])

    revision_pairs = [
        F.struct(
            F.lit(from_revision).alias("from_revision"),
            F.lit(to_revision).alias("to_revision"),
            get_revision_entry(from_revision).alias("old"),
            get_revision_entry(to_revision).alias("new"),
        )
        for from_revision, to_revision in zip(REVISIONS, REVISIONS[1:])
    ]
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull() & new.isNotNull(), "added")
        .when(old.isNotNull() & new.isNull(), "removed")
        .when(old["unit_code"] != new["unit_code"], "unit_changed")
        .when(old["description_en"] != new["description_en"], "reworded")
    )
    return (
        _clean_entries(revisions.filter(F.col("digits") == 11))
        .groupBy(F.col("hs_code").alias("hs_11_code"))
        .agg(F.array(*revision_pairs).alias("steps"))
        .select("hs_11_code", F.inline("steps"))
        .select(
            "hs_11_code",
            "from_revision",
            "to_revision",
            change_kind.alias("change_kind"),
            old["description_en"].alias("old_description"),
            new["description_en"].alias("new_description"),
            old["unit_code"].alias("old_unit"),
            new["unit_code"].alias("new_unit"),
        )
        .dropna(subset=["change_kind"])
    )


def build_ancestor_chains(revisions: DataFrame) -> DataFrame:
    """Build each code's ancestor chain per revision, flagging unlisted or non-prefix ancestors."""
    parent_level = lookup_value("digits", PARENT_LEVEL)
    parent = F.when(parent_level.isNotNull(), zero_pad("parent_hs_code", parent_level))
    entries = _clean_entries(revisions).select(
        "revision", F.col("hs_code").alias("node"), parent.alias("parent"), "entry_id"
    )
    edges = materialize(last_per_key(entries, ["revision", "node"], ["entry_id"]))
    nodes = edges.withColumnRenamed("node", "ancestor")
    closure = build_ancestor_closure(edges, ["revision"])
    return with_membership_flag(
        closure, nodes, ["revision", "ancestor"], "is_listed"
    ).select(
        "revision",
        F.col("node").alias("hs_code"),
        F.col("ancestor").alias("ancestor_code"),
        "hops",
        "is_listed",
        F.col("node").startswith(F.col("ancestor")).alias("is_prefix"),
    )


def profile_hierarchy(codes: DataFrame) -> DataFrame:
    """Return a single row of code counts for each level of the master."""
    is_active = F.col("is_active_2022").eqNullSafe(1)
    return codes.agg(
        F.count("*").alias("total_codes"),
        F.count_if(is_active).alias("active_codes"),
        F.count_if(~is_active).alias("discontinued_codes"),
        F.count_distinct("hs_2_code").alias("chapters"),
        F.count_distinct("hs_4_code").alias("headings"),
        F.count_distinct("hs_8_code").alias("subheadings"),
    )


def preview_hierarchy(
    codes: DataFrame, chapters: Iterable[int | str] = ("07", "10"), limit: int = 3
) -> DataFrame:
    """Return the lowest codes in `chapters` with Thai descriptions at every level, for spot checks."""
    description_cols = [f"hs_{level}_description_th" for level in (11, *PARENT_LEVELS)]
    preview = filter_by_chapters(codes, chapters).select(
        "hs_11_code", *description_cols, *_VALIDITY_COLUMNS
    )
    return preview.orderBy("hs_11_code").limit(limit)


def _clean_entries(revisions: DataFrame) -> DataFrame:
    padded = with_columns_no_pushdown(
        revisions, hs_code=zero_pad("hs_code", F.col("digits"))
    )
    cleaned_cols = {name: blank_to_null(name) for name in _TEXT_COLUMNS}
    return padded.dropna(subset=["hs_code"]).withColumns(cleaned_cols)


def _level_column_names(level: int) -> dict[str, str]:
    description_cols = {f"description_{language}" for language in LANGUAGES}
    return {
        "hs_code": f"hs_{level}_code",
        **{name: f"hs_{level}_{name}" for name in sorted(description_cols)},
    }


def _with_upper_descriptions(codes: DataFrame, code_levels: DataFrame) -> DataFrame:
    for level in PARENT_LEVELS:
        rename_map = _level_column_names(level)
        descriptions = (
            code_levels.filter(F.col("digits") == level)
            .select(*rename_map)
            .withColumnsRenamed(rename_map)
        )
        codes = codes.join(descriptions, rename_map["hs_code"], "left")
    return codes
