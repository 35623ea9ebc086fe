import random
from itertools import combinations

import pytest

from quayside.llm.line_dedup import (
    dedup_lines,
    drop_repeated_runs,
    compute_fingerprints,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tests.support import assert_same_rows, collect_rows


def brute_force(texts, min_run, min_words=50):
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(non_blank_indices) + 1), 2):
            indices = non_blank_indices[start:end]
            run = tuple(lines[i].strip() for i in indices)
            is_eligible = (
                len(run) == min_run
                or len(" ".join(run).split()) >= min_words
                or indices == non_blank_indices
            )
            if len(run) > min_run or not is_eligible:
                continue
            if run in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        yield "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), sorted(n + 1 for n in removed)


@pytest.mark.parametrize("min_run, gram", [(1, 1), (3, 2), (5, 2)])
def test_winnowing_finds_all_duplicate_runs(spark, min_run, gram):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "d", "e", ""]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(150)]
    result = collect_sorted_by_id(
        dedup_lines(documents(spark, texts), min_run=min_run, gram=gram)
    )
    assert [(row.text, row.removed_lines) for row in result] == list(
        brute_force(texts, min_run)
    )
    assert all(row.n_removed_lines == len(row.removed_lines) for row in result)


@pytest.mark.parametrize("min_run", [3, 5])
def test_finds_all_duplicate_passages_regardless_of_line_length(spark, min_run):
    rng = random.Random(min_run)
    lines = [
        random_text(n_words, n_words) for n_words in (0, 1, 2, 4, 9, 10, 11, 19, 20)
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 7))) for _ in range(150)]
    result = collect_sorted_by_id(
        dedup_lines(documents(spark, texts), min_run=min_run, min_words=20)
    )
    assert [(row.text, row.removed_lines) for row in result] == list(
        brute_force(texts, min_run, 20)
    )


def test_deduplicates_long_passages_and_whole_documents_below_min_run(spark):
    one_line = random_text(1, 50)
    two_lines = f"{random_text(2, 25)}\n\n{random_text(3, 25)}"
    short_line = random_text(4, 49)
    originals = [one_line, f"a\n{two_lines}\nb", f"c\n{short_line}", "just this"]
    duplicates = [
        f"d\n{one_line}\ne",
        f"{two_lines}\nf",
        f"{short_line}\ng",
        "just this",
        one_line,
        "just this\nh",
    ]
    result = collect_sorted_by_id(dedup_lines(documents(spark, originals + duplicates)))
    assert [row.text for row in result] == [
        *originals,
        "d\ne",
        "f",
        f"{short_line}\ng",
        "",
        "",
        "just this\nh",
    ]


def test_winnowing_selects_expected_fraction_of_ngrams(spark):
    assert compute_fingerprints(
        documents(spark, [LONG_TEXT]), 10, 2
    ).count() == pytest.approx(3000 * 2 / 10, rel=0.1)


def test_edge_case_rows_are_preserved_and_null_ids_sort_last(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "x\ny\nz\nown"),
        (9, "x\ny\nz"),
        (9, "x\ny\nz"),
        (10, f"own\n{LONG_TEXT}"),
    ]
    expected = [
        *EDGE_CASE_ROWS,
        (None, "own"),
        (9, "x\ny\nz"),
        (9, "x\ny\nz"),
        (10, "own"),
    ]
    assert_same_rows(
        collect_rows(dedup_lines(documents(spark, rows)), "doc_id", "text"), expected
    )


def test_filter_preserves_columns_and_drops_only_documents_emptied_by_dedup(spark):
    deduped_df = drop_repeated_runs(
        documents(spark, ["a\nb\nc", "a\nb\nc\n", "a\nb\n\nc\nd", "", None])
    )
    assert collect_sorted_by_id(deduped_df) == collect_sorted_by_id(
        documents(spark, [(0, "a\nb\nc"), (2, "d"), (3, ""), (4, None)])
    )


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
