"""Queries that run each corpus operator with production settings on the `documents` table in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language_id,
    licences,
    line_dedup,
    quality_rules,
    suffix_dedup,
    token_counts,
    token_files,
)
from quayside.llm.byte_level import LibraryEncoder
from quayside.llm.corpus import read_table, get_tokenizer_path
from quayside.scratch import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the `benchmark` items in each document, allowing an edit distance of up to 10% of their length."""
    return decontamination.find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect known licences and licence notices in each document."""
    return licences.scan_licences(_read_documents(spark, sf_dir))


def repeated_byte_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining text.

    `shares_passage` flags documents that share more than 50 consecutive words with another, whether or not removed.
    """
    return suffix_dedup.remove_repeats(
        _read_documents(spark, sf_dir), passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        "shares_passage",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        _read_documents(spark, sf_dir), get_tokenizer_path(BYTE_BPE_FILE)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component and link count at a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_join.jaccard_components(
        _read_documents(spark, sf_dir), words=3, percent=90
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% `held_out` split.

    Documents with a null id are scored but excluded from training, and their `held_out` is null.
    """
    docs = _read_documents(spark, sf_dir)
    model = language_id.fit_language_model(docs.filter(~_is_held_out()))
    return language_id.identify_languages(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags, using its source as the host."""
    return quality_rules.judge_quality(_read_documents(spark, sf_dir)).drop(
        "clean_text"
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in the best unigram segmentation of each document."""
    scores = token_counts.read_piece_scores(
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    return token_counts.count_tokens(_read_documents(spark, sf_dir), scores)


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of at least three lines or 50 words, and duplicate full texts, keeping first occurrences."""
    return line_dedup.dedup_lines(_read_documents(spark, sf_dir))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and token id checksum."""
    folder = create_scratch_folder(spark).path
    encoder = LibraryEncoder(get_tokenizer_path(BYTE_BPE_FILE))
    token_files.write_token_files(
        _read_documents(spark, sf_dir), folder, encoder, end_id=0
    )
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("packed_ids").alias("ids_crc32")
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
