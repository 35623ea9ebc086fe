import re
from collections import Counter

from quayside.llm.quality_rules import QualityThresholds, judge_quality
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    get_executed_plan,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "doc_id long, text string, source string"


def expected_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def test_metrics_match_reference_implementation(spark):
    phrase = random_text("phrase", 15)
    texts = [
        *(random_text(seed, 10 + 5 * seed, vocabulary=2) for seed in range(20)),
        f"{phrase} {random_text(1, 70)} {phrase}",
        f"{phrase} {random_text(2, 69)} {phrase}",
        random_text(3, 19),
        random_text(4, 20),
        "a\n\na\n \n \na \n<b> | 5% & $#*",
        f"{LONG_TEXT}\n{LONG_TEXT[:5000]}",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10)]
    quality_df = judge_quality(
        documents(spark, [(*row, f"host {row[0]}") for row in rows], PAGES_SCHEMA)
    )
    assert_same_rows(
        collect_rows(quality_df, *quality_df.columns[:8]),
        [expected_metrics(*row) for row in rows],
    )
    assert "Python" not in get_executed_plan(quality_df)


def test_removes_boilerplate_per_host_and_rejects_depleted_pages(spark):
    footer = " ".join(["Visitor", "{}", *"abcdefghijklmnopqr"])
    bodies = [
        random_text(0, 20),
        random_text(1, 19),
        random_text(2, 50),
        random_text(3, 50),
        random_text(4, 50),
    ]
    rows = [
        (0, f"{bodies[0]}\n{footer.format(1)}", None),
        (1, f"{footer.format(22).upper()}\n{bodies[1]}", None),
        (2, f"{bodies[2]}\n  {footer.format(333)}\r", None),
        (3, f"{bodies[3]}\n{footer.format(4)}", "other"),
        *(
            (doc_id, f"{bodies[4]}\n{footer.format(5)}", "other")
            for doc_id in (4, 5, 5)
        ),
    ]
    result = collect_sorted_by_id(
        judge_quality(
            documents(spark, rows, PAGES_SCHEMA),
            limits=QualityThresholds(max_line_documents=2),
        )
    )
    assert [row.clean_text for row in result] == bodies[:3] + [
        text for _, text, _ in rows[3:]
    ]
    assert [(row.n_removed_lines, row.n_removed_words) for row in result] == [
        (1, 20)
    ] * 3 + [(0, 0)] * 4
    assert (
        [row.doc_id for row in result if not row.kept]
        == [row.doc_id for row in result if row.depleted]
        == [1]
    )


def test_keeps_line_within_host_percentage_threshold(spark):
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 30)}\n{'rare' if doc_id < 4 else 'common'}",
            "host",
        )
        for doc_id in range(10)
    ]
    thresholds = QualityThresholds(max_line_documents=2, max_line_percent=40)
    result = collect_sorted_by_id(
        judge_quality(documents(spark, rows, PAGES_SCHEMA), limits=thresholds)
    )
    assert [row.n_removed_lines for row in result] == [0] * 4 + [1] * 6


def test_removes_high_frequency_line_regardless_of_host_size(spark):
    footers = ["frequent"] * 51 + ["on the limit"] * 50 + [""] * 11_000
    rows = [
        (doc_id, f"{doc_id}\n{footer}", "host") for doc_id, footer in enumerate(footers)
    ]
    result = (
        judge_quality(documents(spark, rows, PAGES_SCHEMA))
        .select("clean_text")
        .collect()
    )
    assert Counter(row.clean_text for row in result if row.clean_text) == {
        "on the limit": 50
    }


def test_empty_table(spark):
    assert judge_quality(documents(spark, [], PAGES_SCHEMA)).collect() == []
