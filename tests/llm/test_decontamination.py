import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import decontamination
from quayside.llm.corpus import store
from quayside.llm.decontamination import (
    PigeonholeMatcher,
    drop_contaminated,
    find_contamination,
    substring_distance,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, collect_sorted_by_id, documents
from tests.support import make_df

# Synthetic benchmark questions written for these tests.
QUESTION = "Which river of the north flows past seven mills before it reaches the sea?"
SPANISH_QUESTION = "¿Cuántos años cumple el faro el año próximo?"


def items(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=200))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent", [0, 1, 10, 25, 60])
def test_finds_all_matches_within_max_edit_distance(percent):
    rng = random.Random(percent)

    def random_string(length):
        return "".join(rng.choices("abcéд", k=length))

    def apply_random_edits(text):
        for _ in range(rng.randint(0, len(text) * percent // 70 + 1)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + random_string(rng.randint(0, 1))
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    patterns = [random_string(length) for length in (5, 20, 41, 64, 65, 140)]
    texts = [
        apply_random_edits(pattern).join(
            random_string(rng.choice([0, 30])) for _ in "<>"
        )
        for pattern in patterns * 8
    ]
    result = (
        PigeonholeMatcher(list(enumerate(patterns)), percent, 1)
        .search(pa.array(texts))
        .to_pylist()
    )
    for text, matches in zip(texts, result):
        distances = {
            item_id: reference_edit_distance(pattern, text)
            for item_id, pattern in enumerate(patterns)
        }
        expected = {
            item_id: edits
            for item_id, edits in distances.items()
            if edits <= len(patterns[item_id]) * percent // 100
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize("block_chars", [80, 10_000])
def test_detects_contamination_despite_case_punctuation_and_edits(spark, block_chars):
    benchmark = items(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (2, SPANISH_QUESTION),
            (3, None),
            (4, ""),
            (5, "no id"),
        ],
    )
    texts = [
        f"Before. {QUESTION} After.",
        QUESTION.upper().replace(" ", " | "),
        QUESTION.replace("seven", "eleven"),
        f"{LONG_TEXT} {SPANISH_QUESTION}\n{QUESTION}",
        QUESTION[:40],
        QUESTION[40:],
    ]
    result = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts).coalesce(1), benchmark, block_chars=block_chars
        )
    )
    assert [row.matches for row in result] == [
        [(1, 0)],
        [(1, 0)],
        [(1, 2)],
        [(1, 0), (2, 0)],
        [],
        [],
    ]
    assert [row.contaminated for row in result] == [True] * 4 + [False] * 2


@pytest.mark.parametrize("block_chars", [30, 10_000])
def test_short_items_require_exact_whole_word_match(spark, block_chars):
    # Short synthetic benchmark questions written for this test.
    benchmark = items(
        spark,
        [(1, "Seven mills?"), (2, "seven mills"), (3, "灯台は何歳"), (4, QUESTION)],
    )
    texts = [
        "SEVEN, mills",
        QUESTION,
        "この灯台は何歳ですか",
        "seven millstones",
        "seven hills",
        "seven",
        " mills",
    ]
    result = collect_sorted_by_id(
        find_contamination(
            documents(spark, texts).coalesce(1), benchmark, block_chars=block_chars
        )
    )
    assert [row.matches for row in result] == [
        [(1, 0), (2, 0)],
        [(1, 0), (2, 0), (4, 0)],
        [(3, 0)],
        [],
        [],
        [],
        [],
    ]


def test_drop_contaminated_preserves_clean_edge_case_rows_and_all_columns(spark):
    clean_df = drop_contaminated(
        documents(spark, [*EDGE_CASE_ROWS, (9, QUESTION)]),
        items(spark, [(None, QUESTION)]),
    )
    assert collect_sorted_by_id(clean_df) == collect_sorted_by_id(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_text_is_not_materialized_between_item_blocks(spark, monkeypatch):
    stored_columns = []
    monkeypatch.setattr(
        decontamination,
        "store",
        lambda df: stored_columns.append(df.columns) or store(df),
    )
    contaminated_rows = [
        (None, QUESTION),
        (5, SPANISH_QUESTION),
        (9, QUESTION),
        (9, QUESTION),
    ]
    benchmark = items(
        spark,
        [
            (None, QUESTION),
            (2, SPANISH_QUESTION),
            (3, "an item that no document holds"),
        ],
    )
    clean_df = drop_contaminated(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows]),
        benchmark,
        block_chars=1,
    )
    assert collect_sorted_by_id(clean_df) == collect_sorted_by_id(
        documents(spark, EDGE_CASE_ROWS)
    )
    assert stored_columns == [
        ["document", "match"],
        ["document", "match"],
        ["document", "earlier"],
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), items(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    for item_rows in ([], [(1, "?")]):
        assert find_contamination(
            documents(spark, [QUESTION]), items(spark, item_rows)
        ).collect() == [(0, False, [])]
