"""Tests for DataFrame operators against hand-computed results and brute-force implementations."""

import hashlib
import json
import random
import statistics
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quayside.functions.dates import OPEN_END
from quayside.operators import (
    attempts,
    dedup,
    digests,
    history,
    integrity,
    merge,
    reshape,
)
from quayside.operators.hierarchy import build_ancestor_closure
from quayside.operators.json_documents import with_parsed_json
from quayside.operators.medians import exact_medians
from quayside.operators.ranking import with_position
from tests.support import assert_same_rows, make_df, sort_rows, collect_rows


def test_dedup_keeps_whole_rows_and_non_null_aggregates_skip_nulls(spark):
    df = make_df(
        spark, "id int, v string, k int", [(2, "b", 1), (3, None, 1), (1, None, 1)]
    )
    assert collect_rows(dedup.first_per_key(df, ["k"], ["id"])) == [(1, None, 1)]
    assert collect_rows(dedup.last_per_key(df, ["k"], ["id"])) == [(3, None, 1)]
    non_null_df = df.agg(
        dedup.first_non_null("v", ["id"]), dedup.last_non_null("v", ["k", "id"])
    )
    assert collect_rows(non_null_df) == [("b", "b")]


def test_pivots(spark):
    long_df = make_df(
        spark,
        "k int, measure string, value int, id int",
        [(1, "a", None, 1), (1, "a", 5, 2), (1, "a", 7, 3), (2, "b", None, 4)],
    )
    assert collect_rows(reshape.pivot_first(long_df, ["k"], ["a", "b"], ["id"])) == [
        (1, 5, None)
    ]
    assert collect_rows(reshape.pivot_sum(long_df, ["k"], ["a", "b"], "int")) == [
        (1, 12, 0, 0, 3),
        (2, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("options", "matched", "inserted"),
    [
        ({}, (1, None, 4, 9), (3, None, 1, None)),
        (
            {"keep_known": True, "defaults": {"a": "d", "b": 0}},
            (1, "old", 4, 9),
            (3, "d", 1, 0),
        ),
        ({"insert_only": ["v"]}, (1, None, 5, 9), (3, None, 1, None)),
        ({"version": ["v"]}, (1, "old", 5, 9), (3, None, 1, None)),
    ],
)
def test_upsert_options(spark, options, matched, inserted):
    target_df = make_df(
        spark, "k int, a string, v int, b int", [(1, "old", 5, 9), (2, "same", 1, 1)]
    )
    source_df = make_df(spark, "v int, k int, a string", [(4, 1, None), (1, 3, None)])
    merged_df = merge.upsert(target_df, source_df, ["k"], **options)
    assert collect_rows(merged_df) == [matched, (2, "same", 1, 1), inserted]


def test_upsert_updates_only_applicable_audit_timestamps(spark):
    schema = "k int, v int, created_at int, updated_at int, loaded_at int"
    target_df = make_df(spark, schema, [(k, 0, 1, 1, 1) for k in (1, 2, 3)])
    source_df = make_df(spark, "k int, v int", [(2, 0), (3, 8), (4, 8)])
    merged_df = merge.upsert(target_df, source_df, ["k"], now=F.lit(5))
    assert collect_rows(
        merged_df, "k", *merge.AUDIT_COLUMNS, merge.row_action(F.lit(5))
    ) == [
        (1, 1, 1, 1, "kept"),
        (2, 1, 1, 5, "updated"),
        (3, 1, 5, 5, "updated"),
        (4, 5, 5, 5, "inserted"),
    ]


def test_find_new_rows_uses_null_safe_key_comparison(spark):
    df = make_df(spark, "a int, b int", [(1, None), (1, 2)])
    assert collect_rows(
        merge.find_new_rows(df, df.filter("b IS NULL"), ["a", "b"])
    ) == [(1, 2)]


@pytest.mark.parametrize("group", [[], ["k"]])
def test_positions_are_consecutive_across_blocks_and_spans(spark, group):
    rng = random.Random(1)
    ids = {
        *range(-40, 40),
        -(2**63),
        2**63 - 1,
        *(rng.randrange(2**40) for _ in range(60)),
    }
    rows = [(rng.choice("aab"), row_id) for row_id in ids]
    expected = [
        (
            k,
            row_id,
            sum(
                other_id <= row_id and (not group or other_key == k)
                for other_key, other_id in rows
            ),
        )
        for k, row_id in rows
    ]
    numbered_df = with_position(
        make_df(spark, "k string, id long", rows), group, "id", block_bits=3
    )
    assert collect_rows(numbered_df) == sort_rows(expected)


def test_content_digests_depend_on_text_and_order_but_not_ids(spark):
    files = {1: "ABBA", 2: "ABBA", 3: "BAAB", 4: "ABB", 5: "ABBAA"}
    lines = [
        (file_id, index * 70_000 ** (file_id - 1) // 100 + index, line)
        for file_id, content in files.items()
        for index, line in enumerate(content)
    ]
    df = make_df(spark, "file_id long, line_id long, line_text string", lines)
    hashes = dict(collect_rows(digests.compute_content_digests(df, ["file_id"], F.md5)))
    assert hashes[1] == hashes[2]
    assert len(set(hashes.values())) == 4


def test_file_checksums_match_hashes_of_raw_bytes(spark):
    texts = [f"บรรทัด {i}" * (i % 3) for i in range(10_000)]
    lines = [(1, 3 * index - 5000, text) for index, text in enumerate(texts)][::-1]
    checksums_df = digests.compute_file_checksums(
        make_df(
            spark, "file_id long, header_line string", [(1, "\ufeffhead"), (2, None)]
        ),
        make_df(spark, "file_id long, line_id long, line_text string", lines),
    )
    contents = {1: "\n".join(["\ufeffhead", *texts, ""]).encode(), 2: b"\n"}
    assert collect_rows(checksums_df) == [
        (file_id, data.count(b"\n") - 1, len(data))
        + (hashlib.md5(data).hexdigest(), hashlib.sha256(data).hexdigest())
        for file_id, data in contents.items()
    ]


def test_is_json_requires_single_complete_standard_json_value(spark):
    # Synthetic documents, most of them intentionally malformed.
    valid = ["[]", " null\n", '"a"', "-1.5e3", '{"a":1,"a":2}', '[{"a":"\\u0e01"}]']
    malformed = [
        "",
        "[1] x",
        "[1]]",
        "1,2",
        '1,"x":2',
        "[1,]",
        "[01]",
        "[NaN]",
        "{'a':1}",
        '["a\tb"]',
    ]
    malformed += [
        '{"a":1,"a":2}}',
        '[{"a":1,"a":2},NaN]',
        '["\\x"]',
        '{"a":',
        "1],[2",
        "[1]//",
    ]
    df = make_df(spark, "body string", [(body,) for body in [*valid, *malformed, None]])
    parsed_df = with_parsed_json(df, F.col("body"), "array<struct<a: string>>")
    assert collect_rows(parsed_df.filter("is_json"), "body") == sort_rows(
        (body,) for body in valid
    )


def test_json_parsing_preserves_precision_array_positions_and_valid_siblings(spark):
    expected = {
        '[{"a":12345678901234.56785},7,{"A":1},{"a":"x"}]': [
            "12345678901234.56785",
            None,
            None,
            "x",
        ],
        ' {"data":[{"a":1}]}': ["1"],
        '{"data":[{"a":1,"b":1,"b":2}]}': ["1"],
        '{"data":{"a":1}}': None,
        json.dumps('[{"a":1}]'): None,
    }
    df = make_df(spark, "body string", [(body,) for body in expected])
    parsed_df = with_parsed_json(
        df, F.col("body"), "array<struct<a: string>>", envelope="data"
    )
    assert dict(collect_rows(parsed_df, "body", "document.a")) == expected


def test_request_status_follows_fetch_time_not_ingestion_order(spark):
    outcomes = {
        "ok": [True, False],
        "recovered": [False, True, True],
        "failed": [False, False],
    }
    attempt_rows = [
        (
            request,
            datetime(2026, 1, 1, attempt),
            10 - attempt,
            succeeded,
            f"error {attempt}",
        )
        for request, results in outcomes.items()
        for attempt, succeeded in enumerate(results)
    ]
    schema = "k string, fetched_at timestamp_ntz, response_id long, is_good boolean, error_msg string"
    summary_df = attempts.summarize_attempts(
        make_df(spark, schema, attempt_rows), ["k"], attempts.last_good("response_id")
    )
    assert collect_rows(
        summary_df, "k", "failed_attempts", "status", "response_id", "error_msg"
    ) == [
        ("failed", 2, "FAILED", None, "error 1"),
        ("ok", 1, "OK", 10, None),
        ("recovered", 1, "RECOVERED", 8, None),
    ]
    requests_df = make_df(
        spark, "k string", [(request,) for request in [*outcomes, "new"]]
    )
    assert collect_rows(
        attempts.find_pending_requests(requests_df, summary_df, ["k"])
    ) == [
        ("failed", 2, "error 1"),
        ("new", 0, None),
    ]


def test_collapse_runs_ignores_gaps_and_treats_nulls_as_equal(spark):
    days = [date(2026, 1, day) for day in (1, 5, 6, 9)]
    df = make_df(
        spark, "k int, day date, v int", zip([1] * 4, days, [None, None, 2, None])
    )
    assert collect_rows(history.collapse_runs(df, ["k"], "day", ["v"])) == [
        (1, days[0], days[2], days[1], 2, None),
        (1, days[2], days[3], days[2], 1, 2),
        (1, days[3], OPEN_END, days[3], 1, None),
    ]


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(2)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)] for size in range(1, 12)
    }
    groups |= {-1: [1.0] * 50 + [9.0] * 50, -2: [rng.random() for _ in range(60_000)]}
    rows = [(k, value) for k, values in groups.items() for value in [*values, None]]
    df = make_df(spark, "k int, v double", rows).repartition(7)
    assert_same_rows(
        collect_rows(exact_medians(df, ["k"], "v", accuracy=accuracy)),
        [(k, len(values), statistics.median(values)) for k, values in groups.items()],
    )


def test_closure_follows_long_chains_and_stops_at_cycles(spark):
    parents = {node: node + 1 for node in range(20)} | {
        20: 14,
        30: 30,
        40: None,
        41: 99,
    }
    expected = []
    for node in parents:
        chain = [node]
        while (parent := parents.get(chain[-1])) is not None and parent not in chain:
            chain.append(parent)
        expected += [(node, ancestor, hops) for hops, ancestor in enumerate(chain)]
    edges_df = make_df(spark, "node int, parent int", parents.items())
    assert collect_rows(build_ancestor_closure(edges_df, [])) == sort_rows(expected)


def test_checks_pass_on_empty_input_and_line_counts_reconcile(spark):
    lines_df = make_df(spark, "k int", [(1,), (1,), (2,), (-1,), (None,)])
    failure_conditions = {"missing": F.isnull("k"), "negative": F.col("k") < 0}
    assert collect_rows(
        integrity.run_checks(lines_df.limit(0), failure_conditions), "passed"
    ) == [(True,), (True,)]
    assert dict(
        collect_rows(integrity.count_line_outcomes(lines_df, failure_conditions, ["k"]))
    ) == {
        "loaded": 2,
        "superseded": 1,
        "missing": 1,
        "negative": 1,
    }
