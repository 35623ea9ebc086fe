"""Detect licences by the digest of their canonical form, using only built-in Spark functions.

Normalization follows the SPDX matching guidelines: case, whitespace, punctuation, bullets and
copyright lines are ignored, and spelling variants are standardized. Digests are hash-joined to a
materialized catalogue, which Spark broadcasts if its measured size allows. Texts are never shuffled.
"""

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import corpus
from quayside.llm.corpus import store
from quayside.llm.licence_texts import iter_known_digests, iter_known_texts
from quayside.scratch import frees_scratch

# Equivalent spellings, as they appear after spaces and punctuation are removed.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Only line feeds terminate lines. A wrapped line that happens to start with "copyright" is not a copyright line.
_COPYRIGHT_LINE_OR_BULLET = (
    r"(?dm)^[^\p{L}\p{N}\n©(]*+"
    r"(?:(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[])|©|\(c\)[ \t]*+\d{4}).*|\(?(?:\d{1,2}|[a-z](?=\)))[.)][ \t])"
)
_IGNORED_CHARS_PATTERN = r"[^a-z\n\p{L}\p{N}]+"


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the `licence_id`, `category` and `digest` of common licences and their notices."""
    return _select_digests(
        _create_catalogue_df(spark, iter_known_texts(), "text")
    ).union(_create_catalogue_df(spark, iter_known_digests(), "digest"))


def read_catalogue(
    spark: SparkSession, folder: str, category: str = "unclassified"
) -> DataFrame:
    """Read a catalogue from a folder with one `<licence id>.txt` file per licence, as published by SPDX."""
    return spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt").select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence_id"),
        F.lit(category).alias("category"),
        canonical_digest(F.col("value")).alias("digest"),
    )


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of a text's canonical form."""
    return _hash_normalized_text(_normalize_text(text))


@frees_scratch
def scan_licences(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Match each full text against `catalogue`, and check its paragraphs and lines for licence notices.

    The catalogue must have `licence_id`, `category`, and either the `text` or its canonical `digest`.

    Returns, per document: `doc_id`; `text_digest`, the SHA-256 of its canonical form; `licence_id` if
    the full text matches a known licence, otherwise null; and the sorted `licence_ids` and `categories`
    of all matches. Entries that share a digest are all listed, and the lowest id becomes `licence_id`.

    Null, empty and copyright-only texts get the digest of the empty string and match nothing.
    Null ids and duplicate rows are preserved. Other columns are dropped.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    entries_by_digest = store(
        _select_digests(catalogue)
        .filter(F.col("digest") != F.sha2(F.lit(""), 256))
        .groupBy("digest")
        .agg(F.collect_set(F.struct("licence_id", "category")).alias("entries"))
    )

    normalized = F.col("reduced")
    segments = F.array_distinct(
        F.concat(
            F.array(normalized), F.split(normalized, "\n\n"), corpus.lines(normalized)
        )
    )
    digests = (
        docs.select(
            corpus.document_key(),
            _normalize_text(corpus.text_or_empty()).alias("reduced"),
        )
        .select("document", F.posexplode(segments).alias("index", "part"))
        .select(
            "document",
            (F.col("index") == 0).alias("entire"),
            _hash_normalized_text(F.col("part")).alias("digest"),
        )
    )
    is_full_text = F.col("entire")
    matches = (
        digests.join(entries_by_digest, "digest", "left")
        .filter(is_full_text | F.col("entries").isNotNull())
        .groupBy("document")
        .agg(
            F.count_if(is_full_text).alias("rows"),
            F.min(F.when(is_full_text, F.col("digest"))).alias("text_digest"),
            F.min(F.when(is_full_text, F.array_min("entries.licence_id"))).alias(
                "licence_id"
            ),
            F.flatten(F.collect_set("entries")).alias("entries"),
        )
    )
    return matches.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "document.doc_id",
        "text_digest",
        "licence_id",
        F.sort_array(F.array_distinct("entries.licence_id")).alias("licence_ids"),
        F.sort_array(F.array_distinct("entries.category")).alias("categories"),
    )


def _create_catalogue_df(
    spark: SparkSession, entries: Iterable[tuple[str, str, str]], content_col: str
) -> DataFrame:
    columns = [
        F.from_json(F.lit(json.dumps(values)), "array<string>")
        for values in zip(*entries)
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(F.inline(F.arrays_zip(*columns)))
        .toDF("licence_id", "category", content_col)
    )


def _select_digests(catalogue: DataFrame) -> DataFrame:
    digest = (
        canonical_digest(F.col("text"))
        if "text" in catalogue.columns
        else F.col("digest")
    )
    return catalogue.select("licence_id", "category", digest.alias("digest"))


def _normalize_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and bullets, and keep only letters, digits and line feeds."""
    stripped = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE_OR_BULLET, "")
    return F.regexp_replace(
        F.replace(stripped, F.lit("&"), F.lit("and")), _IGNORED_CHARS_PATTERN, ""
    )


def _hash_normalized_text(normalized: Column) -> Column:
    canonical = reduce(
        lambda text, replacement: F.replace(text, *map(F.lit, replacement)),
        [("\n", ""), *_SPELLING_VARIANTS.items()],
        normalized,
    )
    return F.sha2(canonical, 256)
