"""Quality rules, with built-in functions only: repetition inside a text, and a host's boilerplate.

Lines are shuffled as hashes, and counted with partial aggregation, so neither a large host nor a
line on all its pages gathers in one task. Texts are shuffled only if the cleaned text is used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import corpus
from quayside.llm.corpus import let, sequence_from_one, hint_shuffle_join, store
from quayside.scratch import frees_scratch

_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """When a document fails, and when a line is boilerplate."""

    min_words: int = 20
    #: A word is repeated if it is in a window of so many words that the text has twice.
    repeat_window: int = 8
    max_repeat_percent: int = 30
    #: A line is boilerplate above both limits: a count of its host's documents, and their share.
    max_line_documents: int = 5
    max_line_percent: float = 0.5
    #: A document is depleted if boilerplate held more than this share of its words.
    max_removed_percent: int = 50
    #: Above this count of its host's documents a line is boilerplate, however small their share.
    max_line_documents_at_any_share: int = 50


@frees_scratch
def judge_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Measure each whole text, take out its host's boilerplate lines, and decide whether it stays.

    Words are runs between ASCII white space. Beside `doc_id` the result has:

    - `n_words`, `word_chars`, `n_symbols` (of `#*$%&|<>`), `n_dup_lines` (lines with a word that
      equal an earlier line) and `n_repeat_words`, all of the text as given;
    - `base_failed`: too few words or too many repeated ones; `kept`: neither that nor `depleted`;
    - `n_removed_lines`, `n_removed_words`, `depleted`, and `clean_text` without those lines.

    Lines are compared in lower case, with digit runs made alike and white space collapsed. Equal
    texts, repeated rows included, count as one document, so copies do not turn their own lines into
    boilerplate. A count on a limit is within it. Null hosts form one host. Null and empty texts
    have no words and fail; `clean_text` keeps them as they are. Other columns go.
    """
    pages = docs.select(
        "doc_id",
        "text",
        F.xxhash64(host).alias("host"),
        F.xxhash64("text").alias("text_hash"),
    )
    judged = (
        pages.withColumn(
            "measures", _compute_metrics(corpus.text_or_empty(), limits.repeat_window)
        )
        .join(
            hint_shuffle_join(_find_boilerplate(pages, limits)),
            ["host", "text_hash"],
            "left",
        )
        .select("*", "measures.*")
    )
    n_words = F.col("n_words")
    removed_words = F.coalesce("n_removed_words", F.lit(0))
    repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | repetitive
    depleted = 100 * removed_words > limits.max_removed_percent * n_words
    return judged.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        F.size(F.coalesce("removed_lines", F.array()))
        .cast("long")
        .alias("n_removed_lines"),
        removed_words.alias("n_removed_words"),
        depleted.alias("depleted"),
        corpus.remove_lines(F.col("text"), F.col("removed_lines")).alias("clean_text"),
    )


def _compute_metrics(text: Column, window: int) -> Column:
    worded_lines = F.filter(
        corpus.lines(text), lambda line: corpus.strip_whitespace(line) != ""
    )

    def measured(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                worded_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(corpus.words(text), measured)


def _count_repeated_words(words: Column, window: int) -> Column:
    """Windows are compared by 64-bit hash. Only a text in which two are equal has them sorted."""

    def repeated_starts(ranked: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                F.get(ranked, index - 1)["hash"], F.get(ranked, index + 1)["hash"]
            )

        return F.sort_array(F.filter(ranked, has_twin)["start"])

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(window)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    def count(hashes: Column) -> Column:
        placed = F.transform(
            hashes,
            lambda value, index: F.struct(value.alias("hash"), index.alias("start")),
        )
        all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_differ, 0).otherwise(
            let(let(F.sort_array(placed), repeated_starts), covered)
        )

    starts = sequence_from_one(F.size(words) - window + 1)
    return let(
        F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, window))),
        count,
    )


def _find_boilerplate(pages: DataFrame, limits: QualityThresholds) -> DataFrame:
    """For each distinct text of a host that has boilerplate: `removed_lines` and `n_removed_words`."""
    words = corpus.words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    lines = store(
        pages.select(
            "host",
            "text_hash",
            F.posexplode(corpus.lines(F.col("text"))).alias("index", "line"),
        )
        .withColumn("words", words)
        .select(
            "host",
            "text_hash",
            "index",
            F.xxhash64("words").alias("line_hash"),
            F.size("words").alias("n_words"),
        )
    ).filter(F.col("n_words") > 0)

    documents = F.count_distinct("text_hash")
    hosts = store(lines.groupBy("host").agg(documents.alias("of_host")))
    recurring = lines.groupBy("host", "line_hash").agg(documents.alias("with_line"))
    large_share = 100 * F.col("with_line") > limits.max_line_percent * F.col("of_host")
    frequent = store(
        store(recurring.filter(F.col("with_line") > limits.max_line_documents))
        .join(hint_shuffle_join(hosts), "host")
        .filter(
            large_share | (F.col("with_line") > limits.max_line_documents_at_any_share)
        )
        .select("host", "line_hash")
    )
    return store(
        lines.join(hint_shuffle_join(frequent), ["host", "line_hash"], "left_semi")
        .groupBy("host", "text_hash")
        .agg(
            F.collect_set(
                F.struct((F.col("index") + 1).alias("number"), "n_words")
            ).alias("removed")
        )
        .select(
            "host",
            "text_hash",
            F.col("removed.number").alias("removed_lines"),
            F.aggregate(
                "removed.n_words", F.lit(0).cast("long"), lambda total, n: total + n
            ).alias("n_removed_words"),
        )
    )
