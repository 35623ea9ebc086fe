import random
import re
from collections import Counter

import pytest

from quayside.llm.queries import repeated_byte_spans
from quayside.llm.suffix_dedup import remove_repeats, plan_shard_layout
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tests.support import assert_same_rows, collect_rows, write_parquet


def brute_force(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(data[pos : pos + window])
        for data in texts
        for pos in range(len(data) - window + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - window + 1):
            if counts[hash(data[pos : pos + window])] > 1:
                duplicate_mask[pos : pos + window] = b"\1" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), len(data) - len(deduped), len(spans), spans, deduped


def brute_force_overlap_flags(rows, window):
    hashes_by_row = {}
    for row in rows:
        words = tuple((row[1] or "").encode().split())
        hashes_by_row[row] = {
            hash(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        }
    counts = Counter(
        ngram_hash for hashes in hashes_by_row.values() for ngram_hash in hashes
    )
    return [
        any(counts[ngram_hash] > 1 for ngram_hash in hashes_by_row[row]) for row in rows
    ]


@pytest.mark.parametrize(
    "window, options", [(1, {}), (12, {"batch": 64}), (40, {"shard_bytes": 400})]
)
def test_random_overlapping_texts_match_brute_force(spark, window, options):
    rng = random.Random(window)
    source = "".join(rng.choices("aé\0", k=300))

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(0, 60)] + "".join(
            rng.choices("aèb", k=rng.randint(0, 9))
        )

    rows = [(doc_id, sample_excerpt() + sample_excerpt()) for doc_id in range(40)]
    result = remove_repeats(documents(spark, rows), min_bytes=window, **options)
    assert_same_rows(collect_rows(result), brute_force(rows, window))


def test_boundary_lengths_periodic_texts_and_edge_case_rows_with_default_min_bytes(
    spark,
):
    at_threshold = random_text(1, 99)[:400]
    below_threshold = random_text(2, 99)[:399]
    split_text = random_text(3, 99)[:500]
    duplicate_text = random_text(4, 99)
    texts = [
        *(
            f"{delimiter}{passage.upper()}{delimiter}"
            for passage in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        split_text.upper(),
        split_text[:250].upper(),
        split_text[250:].upper(),
        "y" * 400,
        "x" * 401,
        "abc" * 134,
        "def" * 135,
        random_text(5, 30).title() * 4,
        LONG_TEXT[-450:],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 10),
        (30, duplicate_text.title()),
        (30, duplicate_text.title()),
        (None, f"{at_threshold.upper()}é"),
    ]
    assert_same_rows(
        collect_rows(remove_repeats(documents(spark, rows))), brute_force(rows, 400)
    )


def test_passage_shared_by_all_documents_is_split_to_avoid_shard_skew(spark):
    passage = random_text("shared", 80)
    rows = [
        (doc_id, f"{random_text(doc_id, 50)} {passage} {random_text(-doc_id, 50)}")
        for doc_id in range(1, 60)
    ]
    assert_same_rows(
        collect_rows(remove_repeats(documents(spark, rows), shard_bytes=9000)),
        brute_force(rows, 400),
    )


def test_flags_shared_passages_over_fifty_words_even_below_min_bytes(spark, tmp_path):
    over_limit = random_text(1, 51, 4096)
    at_limit = random_text(2, 50, 4096)
    self_repeated = random_text(3, 51, 4096)
    flagged_texts = [
        f"{random_text(4, 90)} {over_limit} {random_text(5, 90)}",
        f"{over_limit} {random_text(6, 90)}",
        over_limit.replace(" ", "\r\n"),
    ]
    unflagged_texts = [
        f"a {at_limit} b",
        f"c {at_limit} d",
        f"{self_repeated} and {self_repeated}",
        over_limit.upper(),
        over_limit[:100],
        over_limit[100:],
        "",
        None,
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        "doc_id long, text string",
        list(enumerate(flagged_texts + unflagged_texts)),
    )
    actual = [
        (row.n_removed, row.shares_passage)
        for row in collect_sorted_by_id(repeated_byte_spans(spark, str(tmp_path)))
    ]
    assert actual == [(0, True)] * len(flagged_texts) + [(0, False)] * len(
        unflagged_texts
    )


@pytest.mark.parametrize("window", [1, 13])
def test_shared_passage_flags_match_brute_force_without_affecting_dedup(spark, window):
    rng = random.Random(window)
    texts = [
        *(random_text(seed, rng.randint(0, 90), 3) for seed in range(120)),
        "ab cd " * 40,
        "cd ab " * 7,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 10),
        (None, random_text("x", 14)),
        (None, random_text("x", 13)),
    ]
    expected = [
        (*row, has_overlap)
        for row, has_overlap in zip(
            brute_force(rows, 400), brute_force_overlap_flags(rows, window)
        )
    ]
    assert_same_rows(
        collect_rows(remove_repeats(documents(spark, rows), passage_words=window)),
        expected,
    )


def test_texts_without_words_share_no_passage(spark):
    result = remove_repeats(documents(spark, [None, "", " \n", " \n"]), passage_words=2)
    assert [row.shares_passage for row in result.collect()] == [False] * 4


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_shard_layout_bounds_shard_size_and_task_count_at_terabyte_scale():
    assert plan_shard_layout(0, 4 << 20, cores=8) == (8, 1)
    assert plan_shard_layout(200 << 20, 4 << 20, cores=8) == (8, 7)
    assert plan_shard_layout(16 << 40, 4 << 20, cores=4000) == (131_072, 32)
