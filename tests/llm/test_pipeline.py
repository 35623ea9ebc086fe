import hashlib

import pytest

import corpus_pipeline
from quayside.llm.corpus import read_table, store
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tests.support import write_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text("item", 30)


def write_tables(folder, rows):
    document_rows = [
        (doc_id, text, "xx", None, len(text or "")) for doc_id, text in rows
    ]
    write_parquet(folder / "documents.parquet", DOCUMENTS_SCHEMA, document_rows)
    write_parquet(
        folder / "benchmark.parquet", "item_id long, text string", [(0, BENCHMARK_ITEM)]
    )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    passage = "\n".join(random_text(seed, 8) for seed in "abc")
    near_duplicates = [random_text(4, 99), f"{random_text(4, 99)} more"]
    texts = [
        passage,
        "12345",
        f"{passage}\n{random_text(2, 20)}",
        passage,
        *near_duplicates,
        f"{random_text(6, 40)} {BENCHMARK_ITEM}",
    ]
    folder = write_tables(tmp_path, list(enumerate(texts)))

    docs, ids_by_stage = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder))
        assert docs.dtypes == read_table(spark, folder, "documents").dtypes
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert ids_by_stage == [
        [0, 2, 3, 4, 5, 6],
        [0, 2, 4, 5, 6],
        [0, 2, 4, 6],
        [0, 2, 4],
    ]
    assert [(row.text, row.n_chars) for row in collect_sorted_by_id(docs)][1] == (
        random_text(2, 20),
        len(random_text(2, 20)),
    )


@pytest.mark.parametrize(
    "rows, kept",
    [(EDGE_CASE_ROWS, [*EDGE_CASE_ROWS[3:5], *EDGE_CASE_ROWS[6:]]), ([], [])],
    ids=["odd", "empty"],
)
def test_end_to_end_token_ids_decode_to_retained_texts(spark, tmp_path, rows, kept):
    result = corpus_pipeline.run(spark, write_tables(tmp_path, rows)).collect()
    expected = {
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in kept
    }
    assert (
        len(result) == len(kept)
        and {(row.doc_id, row.decoded_sha256) for row in result} == expected
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", EDGE_CASE_ROWS[3:]),
        ("line_dedup", EDGE_CASE_ROWS),
        ("jaccard_join", [*EDGE_CASE_ROWS[:5], *EDGE_CASE_ROWS[6:]]),
        ("decontamination", EDGE_CASE_ROWS),
        ("bpe", EDGE_CASE_ROWS),
    ],
)
def test_each_stage_handles_edge_case_rows_null_columns_and_name_collisions(
    spark, tmp_path, name, kept
):
    docs = documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENTS_SCHEMA
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_tables(tmp_path, []))
    assert [row.doc_id for row in collect_sorted_by_id(result)] == [
        doc_id for doc_id, _ in kept
    ]
    assert name == "bpe" or result.dtypes == docs.dtypes
