"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages but the last preserve the input columns, regardless of name. Empty input yields empty output.

Run as `corpus_pipeline.py --tables FOLDER --output FOLDER` to checkpoint each stage's output. An
interrupted run resumes from the first incomplete stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    stages,
)
from quayside.llm.corpus import read_table, get_tokenizer_path
from quayside.llm.queries import BYTE_BPE_FILE


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus labels and keep documents mostly in one known language.

    Texts that are null or contain no letters are dropped. Rows with a null `lang` are classified like
    any other; if no row is labelled, all texts containing a letter are kept. Null ids and duplicate
    rows pass through.
    """
    return language_id.keep_identified(docs, language_id.fit_language_model(docs))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents left empty as a result.

    The first occurrence is kept, ordered by `doc_id` (nulls last), then by position in the text. Null
    and empty texts are kept, and identical rows are not deduplicated against each other. `n_chars` is
    recomputed.
    """
    return line_dedup.drop_repeated_runs(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    The lowest `doc_id` is kept (nulls last), and identical rows are deduplicated. Texts that are null
    or contain no words never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or near match of an item in the `benchmark` table.

    Null and empty texts are kept. Rows are checked independently, so null ids and duplicates pass through.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `token_ids`, `n_tokens` and the SHA-256 of the decoded text.

    Every input row produces an output row. Null or empty text yields no tokens.
    """
    encoded = bpe.encode_and_decode(docs, get_tokenizer_path(BYTE_BPE_FILE))
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`. Each stage's output is written as Parquet and read by the next."""
    return stages.run_through(spark, STAGES, sf_dir)


if __name__ == "__main__":
    stages.main(STAGES)
