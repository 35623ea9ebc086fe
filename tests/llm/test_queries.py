"""Validate queries on the supplied documents against SQL, reference libraries, brute force or held-out labels."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quayside.llm import queries, queries_sql
from quayside.llm.corpus import get_tokenizer_path
from tests.llm.support import collect_sorted_by_id
from tests.llm.test_suffix_dedup import brute_force, brute_force_overlap_flags
from tests.support import assert_same_rows, collect_rows, run_sql

SQL_BY_QUERY = {
    queries.similar_document_groups: queries_sql.SIMILAR_DOCUMENT_GROUPS,
    queries.quality_verdicts: queries_sql.QUALITY_VERDICTS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def table(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pydict()


@pytest.fixture(scope="module")
def token_ids(table):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_BPE_FILE))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in table["text"]
    ]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_queries_match_reference_sql(spark, folder, query):
    result, (columns, rows) = query(spark, folder), run_sql(folder, SQL_BY_QUERY[query])
    assert result.columns == columns
    assert_same_rows(collect_rows(result), rows)


def test_finds_all_verbatim_benchmark_items_with_few_extra_matches(
    spark, folder, table
):
    items = pq.read_table(f"{folder}/benchmark.parquet").to_pylist()
    exact_matches = [
        {(item["item_id"], 0) for item in items if item["text"] in text}
        for text in table["text"]
    ]
    result = collect_sorted_by_id(queries.benchmark_contamination(spark, folder))
    assert all(
        expected <= set(row.matches)
        for expected, row in zip(exact_matches, result, strict=True)
    )
    assert (
        0
        < sum(row.contaminated for row in result)
        <= 1.2 * sum(map(bool, exact_matches))
    )


def test_licence_lines_are_recognised(spark, folder, table):
    expected = [
        "Released under the MIT License." in text.split("\n") for text in table["text"]
    ]
    actual = [
        "MIT" in row.licence_ids
        for row in collect_sorted_by_id(queries.licence_scan(spark, folder))
    ]
    assert any(expected) and actual == expected


def test_repeated_byte_spans_match_brute_force(spark, folder, table):
    rows = list(zip(table["doc_id"], table["text"]))
    expected = zip(brute_force(rows, 400), brute_force_overlap_flags(rows, 51))
    assert collect_sorted_by_id(queries.repeated_byte_spans(spark, folder)) == [
        (*row[:4], sha256(row[5]), has_overlap) for row, has_overlap in expected
    ]


def test_token_digests_match_reference_tokenizer(spark, folder, table, token_ids):
    assert collect_sorted_by_id(queries.bpe_round_trip(spark, folder)) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in zip(table["doc_id"], table["text"], token_ids)
    ]


def test_token_files_match_reference_tokenizer(spark, folder, table, token_ids):
    ids_with_eos = [np.array([*ids, 0], "<u4") for ids in token_ids]
    offsets = np.cumsum([0, *map(len, ids_with_eos)]).tolist()
    expected = list(
        zip(
            table["doc_id"],
            offsets,
            map(len, ids_with_eos),
            map(zlib.crc32, ids_with_eos),
        )
    )
    assert collect_sorted_by_id(queries.token_file_index(spark, folder)) == expected


def test_predicts_language_of_held_out_documents(spark, folder, table):
    result = collect_sorted_by_id(queries.document_languages(spark, folder))
    assert [row.held_out for row in result] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in table["doc_id"]
    ]
    assert (
        np.mean(
            [
                row.lang_pred == lang
                for row, lang in zip(result, table["lang"])
                if row.held_out
            ]
        )
        > 0.97
    )


def test_unigram_token_counts_approximate_sentencepiece(spark, folder, table):
    reference_ids = SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    ).encode(table["text"], num_threads=1)
    total = sum(
        row.n_tokens for row in queries.unigram_token_counts(spark, folder).collect()
    )
    assert total == pytest.approx(sum(map(len, reference_ids)), rel=0.05)
