"""Suggest a commodity's tariff chapter from its description.

Each token in a description votes for the chapters it appears in, weighted by the squared share of its
occurrences in each chapter, so tokens common to many chapters contribute little. The model is a table
of these votes and scoring is a join against it, so the vocabulary never has to fit on a single node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import safe_divide
from quayside.functions.text import null_to_empty
from quayside.plans.tariff import REVISIONS
from quayside.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Thai has no spaces between words, so it is tokenized into overlapping character n-grams.
_THAI_NGRAM_SIZE = 5
# Scale votes to integers, whose sums, unlike those of doubles, do not depend on aggregation order.
_VOTE_SCALE = 1_000_000


def check_new_codes(codes: DataFrame) -> DataFrame:
    """Suggest chapters for master codes added in the latest revision, training on the older codes."""
    is_new = F.col("first_seen_revision") >= REVISIONS[-1]
    return suggest_chapters(codes.filter(~is_new), codes.filter(is_new))


def suggest_chapters(known_codes: DataFrame, new_codes: DataFrame) -> DataFrame:
    """Predict the most likely chapter for each master code in `new_codes`, training on `known_codes`.

    `confidence` is that chapter's share of all votes. Both are null only if `known_codes` is empty.
    """
    votes = F.col("votes")
    suggestions = (
        _tokens(new_codes)
        .join(materialize(_compute_token_votes(known_codes)), "token")
        .select("hs_11_code", "weight", F.inline("ballot"))
        .groupBy("hs_11_code", "chapter")
        .agg(F.sum(votes * F.col("weight")).alias("votes"))
        .groupBy("hs_11_code")
        .agg(
            F.min_by("chapter", F.struct(-votes, "chapter")).alias("suggested_chapter"),
            safe_divide(F.max(votes), F.sum(votes)).alias("confidence"),
        )
    )
    listed_chapters = new_codes.select(
        "hs_11_code", F.col("hs_2_code").alias("listed_chapter")
    )
    return listed_chapters.join(suggestions, "hs_11_code", "left")


def _compute_token_votes(known_codes: DataFrame) -> DataFrame:
    """Return one row per token, with a `ballot` array of its votes for each chapter it appears in."""

    def compute_vote(chapter_count: Column) -> Column:
        share = chapter_count["count"] / (F.col("total") + 1)
        votes = F.ceil(share * share * _VOTE_SCALE)
        return F.struct(
            chapter_count["hs_2_code"].alias("chapter"), votes.alias("votes")
        )

    return (
        _tokens(known_codes)
        .groupBy("token", "hs_2_code")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("total"),
            F.collect_list(F.struct("hs_2_code", "count")).alias("sightings"),
        )
        .select("token", F.transform("sightings", compute_vote).alias("ballot"))
    )


def _tokens(codes: DataFrame) -> DataFrame:
    """Return each code's distinct tokens, plus an empty token that acts as a prior toward large chapters."""
    english, thai = (
        F.lower(null_to_empty(f"hs_11_description_{lang}")) for lang in ("en", "th")
    )
    words = F.regexp_extract_all(english, F.lit(_WORD_PATTERN), 0)
    ngrams = F.regexp_extract_all(thai, F.lit(f"(?s)(?=(.{{{_THAI_NGRAM_SIZE}}}))"))
    # Each Thai character appears in several n-grams, so weight English words by the n-gram size to match.
    tokens_by_weight = F.create_map(
        F.lit(_THAI_NGRAM_SIZE), words, F.lit(1), F.array_append(ngrams, "")
    )
    code_columns = ["hs_11_code", "hs_2_code"]
    weighted = codes.select(
        *code_columns, F.explode(tokens_by_weight).alias("weight", "tokens")
    )
    return weighted.select(
        *code_columns, "weight", F.explode(F.array_distinct("tokens")).alias("token")
    )
