"""CLI for the corpus operators: `python -m quayside.llm <command> --documents PATH --output PATH`."""

import argparse
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame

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
from quayside.scratch import frees_scratch
from quayside.session import build_session


def find_leaks(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the benchmark items in each document."""
    operator = (
        decontamination.drop_contaminated
        if options.drop
        else decontamination.find_contamination
    )
    return operator(
        docs,
        docs.sparkSession.read.parquet(options.benchmark),
        error_percent=options.error_percent,
    )


def scan_licences(docs: DataFrame, options: Namespace) -> DataFrame:
    """List the licences and licence notices in each document."""
    catalogue = licences.built_in_catalogue(docs.sparkSession)
    if options.more_licences:
        catalogue = catalogue.union(
            licences.read_catalogue(docs.sparkSession, options.more_licences)
        )
    return licences.scan_licences(docs, catalogue)


def remove_repeats(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove long byte strings that occur more than once."""
    return suffix_dedup.remove_repeats(docs, min_bytes=options.min_bytes)


def encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return bpe.encode(docs, options.tokenizer)


def find_similar(docs: DataFrame, options: Namespace) -> DataFrame:
    """Cluster near-duplicate documents."""
    operator = (
        jaccard_join.drop_near_duplicates
        if options.drop
        else jaccard_join.jaccard_components
    )
    return operator(docs, words=options.words, percent=options.percent)


def learn_languages(docs: DataFrame, options: Namespace) -> None:
    """Train a language identification model on the lang column and save it as a single file."""
    language_id.save_language_model(
        docs.sparkSession, language_id.fit_language_model(docs), options.output
    )


def identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Label each document and its spans with a model from learn-languages."""
    operator = (
        language_id.keep_identified if options.drop else language_id.identify_languages
    )
    return operator(
        docs, language_id.load_language_model(docs.sparkSession, options.model)
    )


def judge_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Remove per-host boilerplate and report which documents pass the quality rules."""
    return quality_rules.judge_quality(docs, options.host_column)


def count_tokens(docs: DataFrame, options: Namespace) -> DataFrame:
    """Count the tokens in each document using a SentencePiece vocabulary."""
    return token_counts.count_tokens(
        docs, token_counts.read_piece_scores(options.tokenizer)
    )


def dedup_lines(docs: DataFrame, options: Namespace) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence."""
    operator = line_dedup.drop_repeated_runs if options.drop else line_dedup.dedup_lines
    ngram_lines = min(line_dedup.NGRAM_LINES, options.min_run)
    return operator(
        docs, min_run=options.min_run, min_words=options.min_words, gram=ngram_lines
    )


def write_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write token ids to flat files for model training."""
    token_files.write_token_files(
        docs, options.output, LibraryEncoder(options.tokenizer), end_id=options.end_id
    )


def _int_option(default: int) -> dict:
    return {"type": int, "default": default, "help": f"default: {default}"}


_COMMON_OPTIONS = {
    "--documents": {"required": True, "help": "Parquet with doc_id and text"},
    "--output": {"required": True, "help": "a path that holds no result yet"},
    "--spark-master": {"help": "leave out under spark-submit"},
}
_DROP_OPTION = {
    "--drop": {
        "action": "store_true",
        "help": "write the documents that stay instead of a report",
    }
}
_TOKENIZER_OPTION = {
    "--tokenizer": {"required": True, "help": "path of the vocabulary file"}
}

COMMANDS = {
    find_leaks: {
        "--benchmark": {"required": True, "help": "Parquet with item_id and text"},
        "--error-percent": _int_option(decontamination.ERROR_PERCENT),
        **_DROP_OPTION,
    },
    scan_licences: {
        "--more-licences": {
            "help": "folder with a file <licence id>.txt for each further licence"
        }
    },
    remove_repeats: {"--min-bytes": _int_option(suffix_dedup.MIN_BYTES)},
    encode: _TOKENIZER_OPTION,
    find_similar: {
        "--words": _int_option(jaccard_join.SHINGLE_WORDS),
        "--percent": _int_option(jaccard_join.MIN_SIMILARITY_PERCENT),
        **_DROP_OPTION,
    },
    learn_languages: {},
    identify_languages: {
        "--model": {"required": True, "help": "the file that learn-languages wrote"},
        **_DROP_OPTION,
    },
    judge_quality: {"--host-column": {"default": "source", "help": "default: source"}},
    count_tokens: _TOKENIZER_OPTION,
    dedup_lines: {
        "--min-run": _int_option(line_dedup.MIN_RUN_LINES),
        "--min-words": _int_option(line_dedup.MIN_WORDS),
        **_DROP_OPTION,
    },
    write_tokens: {
        "--end-id": {
            "type": int,
            "required": True,
            "help": "the id that ends a document",
        },
        **_TOKENIZER_OPTION,
    },
}


@frees_scratch
def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write any resulting DataFrame as Parquet. Existing output is never overwritten."""
    parser = argparse.ArgumentParser(prog="python -m quayside.llm")
    subparsers = parser.add_subparsers(required=True)
    for handler, command_options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option, settings in (_COMMON_OPTIONS | command_options).items():
            subparser.add_argument(option, **settings)
    options = parser.parse_args(argv)
    result = options.run(
        build_session(options.spark_master).read.parquet(options.documents), options
    )
    if result is not None:
        result.write.parquet(options.output)
