"""Test reports against hand-calculated results: ties, nulls, gaps and limits. All figures are synthetic."""

from datetime import date
from decimal import Decimal

from quayside.operators.merge import upsert
from quayside.plans import (
    customs_loads,
    customs_reports,
    export_reports,
    exports,
    price_reports,
)
from tests.answers import make_port_dfs, make_port_line, make_trade_response
from tests.support import assert_same_rows, make_df, collect_rows


def month(month_number, year=2025):
    return date(year, month_number, 1)


def test_top_exports_break_ties_by_code_and_use_first_non_null_description(spark):
    export_values = [
        ("a", 5),
        ("a", 5),
        ("b", 10),
        ("c", 30),
        ("c", -1),
        ("f", 2),
        ("e", 2),
        ("d", 3),
    ]
    facts = [(code, "EXPORT", value) for code, value in export_values] + [
        ("f", "IMPORT", 99)
    ]
    codes = [
        ("a0", "a", None),
        ("a1", "a", "first"),
        ("a2", "a", "second"),
        ("c0", "c", None),
    ]
    report = customs_reports.rank_top_exports(
        make_df(
            spark, "hs_code string, trade_type string, value_thb decimal(18,2)", facts
        ),
        make_df(spark, "hs_11_code string, hs_8_code string, desc_8_th string", codes),
    )
    assert collect_rows(report) == [
        (1, "c", None, 29),
        (2, "a", "first", 10),
        (3, "b", None, 10),
        (4, "d", None, 3),
        (5, "e", None, 2),
    ]


def test_restatement_diff_reports_added_cancelled_and_revised_rows(spark):
    other_code_line = make_port_line(1, 4).replace("7011000", "8045000")
    deliveries = {
        1: (
            "2568",
            [make_port_line(1, 10), make_port_line(2, 20), make_port_line(3, 30)],
        ),
        2: (
            "2568",
            [
                make_port_line(1, 5),
                make_port_line(1, 5),
                other_code_line,
                make_port_line(2, 20),
                make_port_line(4, 40),
            ],
        ),
    }
    assert collect_rows(
        customs_reports.diff_restatements(
            *customs_loads.replay_deliveries(*make_port_dfs(spark, deliveries))
        )
    ) == [
        (2, month(1), "07011000000", 1, 1, 2, 10, 10, "revised"),
        (2, month(1), "08045000000", 1, 0, 1, 0, 4, "added"),
        (2, month(3), "07011000000", 1, 1, 0, 30, 0, "cancelled"),
    ]


def test_scorecard_assigns_one_outcome_per_target_code(spark):
    attempts = [
        (month(1), "first", {"US": 1_000_000_000, "JP": 5_000_000}),
        (month(1), "first", {}, 500),
        (month(1), "recovered", {}, 429),
        (month(1), "recovered", {"US": 0}),
        (month(1), "failed", {}, 503),
        (month(2), "no target", {"US": 9}),
    ]
    responses = make_df(
        spark,
        "trade_responses",
        [
            make_trade_response(response_id, "monthly", *row)
            for response_id, row in enumerate(attempts)
        ],
    )
    targets = make_df(
        spark,
        "hs_11_code string",
        [("first",), ("recovered",), ("failed",), ("unasked",)],
    )
    request_outcomes, loaded_facts = exports.monthly_load(responses, targets)
    stored_facts = upsert(make_df(spark, "export_facts", []), loaded_facts, exports.KEY)
    assert collect_rows(
        exports.build_scorecard(
            exports.summarize_monthly_outcomes(
                responses, request_outcomes, loaded_facts
            ),
            targets,
            stored_facts,
        )
    ) == [
        (month(1), 4, 1, 1, 1, 1, 1, 1, 25.0, 2, 1, 2, Decimal("1.01"), "PARTIAL"),
        (month(2), 4, 0, 0, 0, 4, 0, 0, 0.0, 0, 0, 0, 0, "NOT_PUBLISHED"),
    ]


def test_monthly_outcomes_cover_requested_months_and_exclude_null_dates_from_counts(
    spark,
):
    months = make_df(
        spark, "period_date date", [(month(1),), (month(1),), (month(2),), (None,)]
    )
    requests = [(month(1), "OK"), (month(1), None), (month(3), "OK"), (None, "FAILED")]
    facts = [
        (month(1), "a", 1),
        (month(1), "a", 1),
        (month(1), None, None),
        (month(3), "a", 5),
        (None, "a", 7),
    ]
    request_outcomes = make_df(spark, "period_date date, status string", requests)
    loaded_facts = make_df(
        spark, "export_date date, hs_11_code string, value_thb decimal(18,4)", facts
    )
    assert set(
        collect_rows(
            exports.summarize_monthly_outcomes(months, request_outcomes, loaded_facts)
        )
    ) == {
        (month(1), 1, 0, 0, 1, 3, 2, "SUCCESS"),
        (month(2), 0, 0, 0, 0, 0, 0, "NOT_PUBLISHED"),
        (None, 0, 0, 0, 0, 0, 0, "NOT_PUBLISHED"),
    }


def test_group_growth_fills_gaps_and_divides_only_by_positive_prior_year(spark):
    values = [
        (month(11, 2024), 10),
        (month(12, 2024), -4),
        (month(11), 5),
        (month(11), 20),
        (month(1, 2026), 1),
    ]
    group_facts = make_df(
        spark, "export_date date, value_usd decimal(18,4)", values
    ).selectExpr("*", "'g' AS group_key")
    report = sorted(
        row[1:]
        for row in collect_rows(export_reports.compute_group_growth(group_facts))
    )
    assert len(report) == 15 and report[:3] + report[-3:] == [
        (month(11, 2024), 10, 10, 10, None, None),
        (month(12, 2024), -4, 6, 6, None, None),
        (month(1), 0, 0, 6, None, None),
        (month(11), 25, 25, 21, 10, 2.5),
        (month(12), 0, 25, 25, -4, None),
        (month(1, 2026), 1, 1, 26, 0, None),
    ]


def test_price_index_chains_matched_products_and_carries_forward_over_gaps(spark):
    prices = [
        ("cheap", month(1), 1),
        ("cheap", date(2025, 1, 20), 3),
        ("cheap", month(2), 16),
        ("dear", month(1), 1000),
        ("dear", month(2), 500),
        ("dear", date(2025, 2, 2), 0),
        ("new", month(2), 7),
        ("new", month(3), None),
        ("new", month(4), 70),
        ("unlisted", month(1), 1),
    ]
    products = [(product, None, "g") for product in ("cheap", "dear", "new")]
    report = price_reports.group_index(
        make_df(
            spark, "product_id string, price_date date, price_avg decimal(10,2)", prices
        ),
        make_df(
            spark,
            "product_id string, category_name string, group_name string",
            products,
        ),
    )
    expected = [
        (month(1), 2, 0, 1.0, 100.0),
        (month(2), 3, 2, 2.0, 200.0),
        (month(4), 1, 0, 1.0, 200.0),
    ]
    assert_same_rows(collect_rows(report), [("Other", "g", *row) for row in expected])
