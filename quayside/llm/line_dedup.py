"""Deduplicate runs of consecutive lines across the corpus, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the line n-gram with the minimum hash in each
window, so two identical runs of `min_run` lines are guaranteed to share a fingerprint at the same offset.
Positions with a shared fingerprint are extended to the left and right until they span `min_run`
lines, and each extension is joined to its first occurrence. Longer matches are covered by chains
of overlapping extensions. Positions are never compared pairwise: a run shared by a third of
the corpus costs one pre-aggregated minimum and a join that Spark can split.

A line may be a whole paragraph, so a run shorter than a window can still be a long passage or an
entire text. Each such run gets its own fingerprint and is also joined to its first occurrence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import corpus
from quayside.llm.corpus import let, sequence_from_one, hint_shuffle_join, store
from quayside.scratch import frees_scratch

MIN_RUN_LINES = 3
MIN_WORDS = 50
NGRAM_LINES = 2


@frees_scratch
def dedup_lines(
    docs: DataFrame,
    *,
    min_run: int = MIN_RUN_LINES,
    min_words: int = MIN_WORDS,
    gram: int = NGRAM_LINES,
) -> DataFrame:
    """Return `doc_id`, the deduplicated `text`, `n_removed_lines` and `removed_lines` (1-based) per document.

    A line is removed if it is in a run of at least `min_run` lines or `min_words` words that also starts
    earlier, ordered by `doc_id` and then position, including within the same document. A duplicate of an
    entire earlier text is removed regardless of length. Comparison ignores leading and trailing
    whitespace and skips blank lines, which are removed if they fall inside a removed run. Runs are matched
    against the original input. `gram` is the number of lines per fingerprint and only affects performance.

    Null and empty texts are unchanged. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document and each gets its result. Other columns are dropped.
    """
    removed_lines = F.coalesce("removed_lines", F.array())
    return _with_removed_lines(
        docs.select("doc_id", "text"), min_run, min_words, gram
    ).select(
        "row.doc_id",
        _deduplicated_text().alias("text"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        removed_lines.alias("removed_lines"),
    )


@frees_scratch
def drop_repeated_runs(
    docs: DataFrame,
    *,
    min_run: int = MIN_RUN_LINES,
    min_words: int = MIN_WORDS,
    gram: int = NGRAM_LINES,
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, keeping all columns and dropping documents that become blank."""
    return (
        _with_removed_lines(docs, min_run, min_words, gram)
        .filter(
            F.col("removed_lines").isNull()
            | (corpus.strip_whitespace(_deduplicated_text()) != "")
        )
        .select(F.col("row").withField("text", _deduplicated_text()).alias("row"))
        .select("row.*")
    )


def compute_fingerprints(docs: DataFrame, min_run: int, gram: int) -> DataFrame:
    """Return one row per winnowed `fingerprint` of each `document`.

    `around` holds the surrounding lines that a run containing the fingerprint could cover, and `lead`
    is how many of them precede the fingerprint. Ties for the minimum hash resolve to the leftmost n-gram.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must be from 1 to min_run.")
    window_size = min_run - gram + 1

    def hash_line(line: Column, index: Column) -> Column:
        content = corpus.strip_whitespace(line)
        return F.struct(
            (index + 1).alias("number"),
            F.when(content != "", F.xxhash64(content)).alias("hash"),
        )

    def winnow(lines: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            return F.xxhash64(F.slice(lines, start, gram)["hash"])

        def find_min_position(window_start: Column) -> Column:
            starts = [window_start + offset for offset in range(window_size)]
            return F.array_min(
                F.array(
                    *(
                        F.struct(hash_ngram(pos).alias("hash"), pos.alias("at"))
                        for pos in starts
                    )
                )
            )["at"]

        def build_fingerprint(start: Column) -> Column:
            n_preceding = F.least(start - 1, F.lit(window_size - 1))
            context_lines = F.slice(lines, start - n_preceding, n_preceding + min_run)
            return F.struct(
                hash_ngram(start).alias("fingerprint"),
                n_preceding.alias("lead"),
                context_lines.alias("around"),
            )

        return F.transform(
            F.array_distinct(
                F.transform(
                    sequence_from_one(F.size(lines) - min_run + 1), find_min_position
                )
            ),
            build_fingerprint,
        )

    non_blank_lines = F.filter(
        F.transform(corpus.lines(F.col("text")), hash_line),
        lambda line: line["hash"].isNotNull(),
    )
    return docs.select(corpus.document_key(), "text").select(
        "document", F.inline(let(non_blank_lines, winnow))
    )


def _extract_short_passages(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return runs shorter than `min_run` lines that have at least `min_words` words or span the whole `document`."""

    def summarize_line(line: Column, index: Column) -> Column:
        line_hash = F.xxhash64(corpus.strip_whitespace(line))
        n_words = F.size(corpus.words(line))
        return F.struct(
            (index + 1).alias("number"),
            line_hash.alias("hash"),
            n_words.alias("n_words"),
        )

    def summarize_run(run: Column) -> Column:
        return F.struct(
            F.xxhash64(run["hash"]).alias("fingerprint"),
            F.aggregate(run["n_words"], F.lit(0), lambda total, n: total + n).alias(
                "n_words"
            ),
            run[0]["number"].alias("first"),
            F.element_at(run, -1)["number"].alias("last"),
        )

    def select_passages(lines: Column) -> Column:
        def select_runs_of_length(length: Column) -> Column:
            runs = F.transform(
                sequence_from_one(F.size(lines) - length + 1),
                lambda start: F.slice(lines, start, length),
            )
            is_full_text = length == F.size(lines)
            return F.filter(
                F.transform(runs, summarize_run),
                lambda run: is_full_text | (run["n_words"] >= min_words),
            )

        return F.flatten(
            F.transform(sequence_from_one(F.lit(min_run - 1)), select_runs_of_length)
        )

    non_blank_lines = F.filter(
        F.transform(corpus.lines(F.col("text")), summarize_line),
        lambda line: line["n_words"] > 0,
    )
    return docs.select(corpus.document_key(), "text").select(
        "document", F.inline(let(non_blank_lines, select_passages))
    )


def _with_removed_lines(
    docs: DataFrame, min_run: int, min_words: int, gram: int
) -> DataFrame:
    return corpus.pack_rows_with_key(docs).join(
        hint_shuffle_join(_find_duplicate_lines(docs, min_run, min_words, gram)),
        "document",
        "left",
    )


def _find_duplicate_lines(
    docs: DataFrame, min_run: int, min_words: int, gram: int
) -> DataFrame:
    fingerprints = store(compute_fingerprints(docs, min_run, gram))
    shared_fingerprints = store(
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .select("fingerprint")
    )

    run = F.slice("around", F.col("lead") - F.col("to_left") + 1, min_run)
    candidate_runs = store(
        fingerprints.join(
            hint_shuffle_join(shared_fingerprints), "fingerprint", "left_semi"
        )
        .withColumn("to_left", F.explode(F.sequence(F.lit(0), "lead")))
        .filter(F.size(run) == min_run)
        .select(
            "document",
            *(run[i]["hash"].alias(f"hash_{i}") for i in range(min_run)),
            run[0]["number"].alias("first"),
            run[min_run - 1]["number"].alias("last"),
        )
    )
    duplicate_runs = _find_duplicate_runs(
        candidate_runs, [f"hash_{i}" for i in range(min_run)]
    )
    duplicate_passages = _find_duplicate_runs(
        store(_extract_short_passages(docs, min_run, min_words)),
        ["fingerprint", "n_words"],
    )
    return store(
        duplicate_runs.union(duplicate_passages)
        .select("document", F.explode(F.sequence("first", "last")).alias("number"))
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )


def _find_duplicate_runs(runs: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the `document`, `first` and `last` line of each run that matches an earlier run on `key_cols`."""
    position = F.struct(
        F.col("document.doc_id").isNull().alias("unnumbered"), "document", "first"
    )
    run_counts = runs.groupBy(key_cols).agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    first_occurrences = store(run_counts.filter(F.col("count") > 1).drop("count"))
    return (
        runs.join(hint_shuffle_join(first_occurrences), key_cols)
        .filter(position > F.col("earliest"))
        .select("document", "first", "last")
    )


def _deduplicated_text() -> Column:
    return corpus.remove_lines(F.col("row.text"), F.col("removed_lines"))
