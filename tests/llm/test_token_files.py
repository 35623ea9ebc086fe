import subprocess
import sys

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm.byte_level import LibraryEncoder
from quayside.llm.corpus import get_tokenizer_path
from quayside.llm.token_files import read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows, write_parquet

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = LibraryEncoder(TOKENIZER_PATH)


@pytest.mark.parametrize("end_id, dtype", [(0, "<u2"), (70_000, "<u4")])
def test_shards_store_all_documents_contiguously_in_id_order(
    spark, tmp_path, end_id, dtype
):
    rows = EDGE_CASE_ROWS + [
        (doc_id, random_text(doc_id, 9)) for doc_id in range(-40, 400, 13)
    ]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, rows), str(output_dir), ENCODER, end_id=end_id, shard_tokens=50
    )

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    token_ids = [np.frombuffer(row.packed_ids, "<u4").tolist() for row in actual]
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None]
    assert [row.n_tokens for row in actual] == [
        len(doc_tokens) for doc_tokens in token_ids
    ]
    assert [row.start for row in actual] == np.cumsum(
        [0, *map(len, token_ids[:-1])]
    ).tolist()
    expected = [
        (doc_id, [*LIBRARY.encode(text or "").ids, end_id]) for doc_id, text in rows
    ]
    assert_same_rows(zip((row.doc_id for row in actual), token_ids), expected)

    shards = spark.read.parquet(str(output_dir / "manifest")).orderBy("shard").collect()
    stream = np.concatenate(
        [
            np.memmap(output_dir / f"shards/{shard.name}.tokens", dtype, "r")
            for shard in shards
        ]
    )
    starts = [
        shard.base
        + np.fromfile(output_dir / f"shards/{shard.name}.offsets", "<u8")[:-1]
        for shard in shards
    ]
    assert len(shards) > 1 and stream.tolist() == [
        token for doc_tokens in token_ids for token in doc_tokens
    ]
    assert np.concatenate(starts).tolist() == [row.start for row in actual]


def test_ignores_orphaned_shards_and_refuses_to_overwrite_dataset(spark, tmp_path):
    (tmp_path / "shards").mkdir()
    (tmp_path / "shards/000000000000-lost.tokens").write_bytes(b"\1\0")
    write_token_files(documents(spark, ["a"]), str(tmp_path), ENCODER, end_id=0)
    assert [row[:3] for row in read_token_files(spark, str(tmp_path)).collect()] == [
        (0, 0, 2)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["b"]), str(tmp_path), ENCODER, end_id=0)


def test_worker_crash_causes_no_data_loss_or_duplicates(spark, tmp_path, pytestconfig):
    rows = [(doc_id, random_text(doc_id, 9)) for doc_id in range(40)]
    output_dir = tmp_path / "tokens"
    write_parquet(tmp_path / "documents", "doc_id long, text string", rows)
    command = [
        sys.executable,
        "-m",
        "tests.llm.losing_workers",
        tmp_path / "documents",
        output_dir,
        TOKENIZER_PATH,
    ]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=300)

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [(doc_id, [*LIBRARY.encode(text).ids, 0]) for doc_id, text in rows]
    assert [
        (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist()) for row in actual
    ] == expected
    assert (
        len(list(output_dir.glob("shards/*.tokens")))
        > spark.read.parquet(str(output_dir / "manifest")).count()
    )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), ENCODER, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
