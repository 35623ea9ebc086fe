import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import bpe, byte_level
from quayside.llm.corpus import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, get_executed_plan
from tests.support import assert_same_rows, make_df, collect_rows

TOKENIZER_PATH = get_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
SPECULATIVE_ENCODER = bpe.SpeculativeEncoder(TOKENIZER_PATH)
FRAGMENTS = [
    *" \n\t 　\x1c\x85'stdmSa1²!é東🙂",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
)


def reference_token_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "encoder",
    [SPECULATIVE_ENCODER, byte_level.LibraryEncoder(TOKENIZER_PATH)],
    ids=type,
)
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference_token_ids(text) for text in texts
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text("aeinrst", min_size=1, max_size=14) | st.text("a", min_size=1),
        min_size=1,
    )
)
def test_verification_flags_exactly_the_incorrect_proposals(words):
    tokens, offsets = SPECULATIVE_ENCODER.propose(pa.array(words))
    proposed = [tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    mismatched_indices = [
        index
        for index, word in enumerate(words)
        if proposed[index] != reference_token_ids(word)
    ]
    assert (
        SPECULATIVE_ENCODER.failing_words(tokens, offsets).tolist()
        == mismatched_indices
    )


def test_full_word_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(byte_level, "_CACHE_BYTES", 0)
    for text in ("one two<|endoftext|>", "two three<|endoftext|>"):
        assert SPECULATIVE_ENCODER.encode(pa.array([text])).to_pylist() == [
            reference_token_ids(text)
        ]


def test_edge_case_rows_round_trip(spark):
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), TOKENIZER_PATH)
    expected = [
        (doc_id, ids := reference_token_ids(text), len(ids), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        collect_rows(
            encoded_df.withColumn(
                "text", bpe.decode(F.col("token_ids"), TOKENIZER_PATH)
            )
        ),
        expected,
    )
    assert_same_rows(
        collect_rows(
            bpe.encode_and_decode(documents(spark, EDGE_CASE_ROWS), TOKENIZER_PATH)
        ),
        expected,
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_ids = reference_token_ids("🙂🙂")[:1]
    rows = [
        (0, None),
        (1, []),
        (2, [64, None, -1, 10**6, 65]),
        (3, partial_emoji_ids),
        (4, [50256]),
    ]
    decoded_df = make_df(spark, "n int, ids array<int>", rows).select(
        "n", bpe.decode(F.col("ids"), TOKENIZER_PATH)
    )
    assert [text for _, text in collect_rows(decoded_df)] == [
        "",
        "",
        "ab",
        REFERENCE_TOKENIZER.decode(partial_emoji_ids),
        "<|endoftext|>",
    ]


def test_encodes_empty_input_without_shuffle(spark):
    encoded_df = bpe.encode(
        make_df(spark, "doc_id long, text string", []), TOKENIZER_PATH
    )
    assert encoded_df.collect() == [] and "Exchange" not in get_executed_plan(
        encoded_df
    )


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.SpeculativeEncoder(get_tokenizer_path("word_bpe_49k.json"))
    definition = byte_level.read_tokenizer_definition(TOKENIZER_PATH)
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="from earlier ones"):
        bpe.SpeculativeEncoder(str(tmp_path / "reversed.json"))
