"""Tests for models and sketches: holdout accuracy, error bounds, determinism and sparse input."""

import bisect
import math
from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest

from quayside.models.chapter_suggestion import suggest_chapters
from quayside.models.export_forecast import forecast
from quayside.models.season_segments import season_segments
from quayside.plans.exports import profile_history
from quayside.queries import prices_sql, tariff_sql
from quayside.queries.export_reports import (
    export_profile_approx,
    export_season_segments,
    export_value_forecast,
)
from quayside.queries.prices import price_quantiles_approx
from quayside.queries.tariff import hs_chapter_suggest
from quayside.sources.landing import Landing
from tests import awkward_tables
from tests.support import make_df, collect_rows, run_sql

FACTS_SCHEMA = "hs_11_code string, export_date date, value_usd decimal(18,4)"
CODES_SCHEMA = "hs_11_code string, hs_2_code string, hs_11_description_en string, hs_11_description_th string"
NEW_YEAR = date(2026, 1, 1)


@pytest.fixture(params=["supplied", "awkward"])
def folder(spark, request, data_root, tmp_path):
    if request.param == "supplied":
        return f"{data_root}/sf0.1"
    awkward_tables.write_tables(tmp_path, seed=2)
    return str(tmp_path)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    _, exact_rows = run_sql(
        folder,
        f"""SELECT year(export_date), count(*), min(export_date), max(export_date),
                   count(DISTINCT hs_11_code), count(DISTINCT country_code),
                   count(DISTINCT (export_date, country_code, hs_11_code))
            FROM ({tariff_sql.HISTORY_ROWS}) WHERE outcome = 'loaded' GROUP BY 1 ORDER BY 1""",
    )
    for estimated, exact in zip(
        collect_rows(export_profile_approx(spark, folder)), exact_rows, strict=True
    ):
        assert estimated[:4] == exact[:4]
        assert estimated[4:] == pytest.approx(exact[4:], rel=0.05, abs=2)


def test_approx_counts_are_invariant_to_duplicates_order_and_partitioning(spark):
    rows = [("US", str(code), "quantity", "1", "2020-01-01") for code in range(30_000)]
    unique_df, duplicated_df = (
        make_df(spark, "export_history", history) for history in (rows, 2 * rows[::-1])
    )
    input_dfs = [
        unique_df.coalesce(1),
        duplicated_df.coalesce(1),
        duplicated_df.repartition(40),
    ]
    assert len({profile_history(df).first().approx_facts for df in input_dfs}) == 1


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, folder
):
    _, groups = run_sql(
        folder,
        f"""SELECT category_name, group_name, year(price_date), list(price_avg ORDER BY price_avg)
            FROM ({prices_sql.GROUPED_PRICES}) GROUP BY ALL""",
    )
    estimates = {
        row[:3]: row[3:] for row in collect_rows(price_quantiles_approx(spark, folder))
    }
    assert len(estimates) == len(groups)
    for *group_key, values in groups:
        count, *quantiles = estimates[tuple(group_key)]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = values.index(value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert (
                min_rank - 0.01 * count - 1
                <= probability * count
                <= max_rank + 0.01 * count + 1
            )


def test_forecast_includes_actual_and_prior_year_values(spark, folder):
    _, monthly_totals = run_sql(
        folder,
        """SELECT hs_11_code, year(export_date), month(export_date), sum(value_usd)
           FROM export_facts WHERE value_usd > 0 GROUP BY ALL""",
    )
    totals_by_key = defaultdict(int, {row[:3]: row[3] for row in monthly_totals})
    result = collect_rows(export_value_forecast(spark, folder))
    assert {row[:4] for row in result} == {
        (
            code,
            date(2026, month, 1),
            totals_by_key[code, 2026, month],
            totals_by_key[code, 2025, month],
        )
        for code in {code for code, year, *_ in monthly_totals if year == 2025}
        for month in range(1, 8)
    }
    assert all(0 <= row[4] < math.inf for row in result)


def test_forecast_beats_prior_year_baseline_without_data_leakage(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    forecast_df = export_value_forecast(spark, data_dir)
    actual, baseline, predicted = np.log1p(
        np.array([row[2:] for row in collect_rows(forecast_df)], float).T
    )
    assert math.dist(predicted, actual) <= 0.95 * math.dist(baseline, actual)

    train_df = (
        Landing(spark, data_dir)
        .read("export_facts")
        .filter("export_date < '2026-01-01'")
    )
    columns = ("hs_11_code", "month_date", "forecast_usd")
    assert collect_rows(
        forecast(train_df.repartition(5), NEW_YEAR, 7), *columns
    ) == collect_rows(forecast_df, *columns)


@pytest.mark.parametrize(
    "years", [[2025], range(2016, 2026)], ids=["one year", "constant"]
)
def test_forecast_handles_short_or_constant_history(spark, years):
    constant_rows = [
        (str(code), date(year, month, 1), Decimal(100))
        for code in range(30)
        for year in years
        for month in range(1, 13)
    ]
    ineligible_rows = [
        ("gone", date(2024, 5, 1), Decimal(9)),
        ("negative", date(2025, 5, 1), Decimal(-9)),
    ]
    result = collect_rows(
        forecast(
            make_df(spark, FACTS_SCHEMA, constant_rows + ineligible_rows), NEW_YEAR, 2
        )
    )
    assert len(result) == 60
    assert all(row[2:] == (0, 100, pytest.approx(100, rel=0.01)) for row in result)


def test_chapter_suggestions_for_new_codes_meet_accuracy_threshold(spark, data_root):
    suggestions = hs_chapter_suggest(spark, f"{data_root}/sf0.1").collect()
    assert (
        np.mean([row.listed_chapter == row.suggested_chapter for row in suggestions])
        >= 0.45
    )
    assert all(0 < row.confidence <= 1 for row in suggestions)


def test_chapter_suggestions_depend_only_on_descriptions(spark):
    known_codes = [("1", "07", "fresh onion", None), ("2", "07", "fresh leek", None)]
    known_codes = make_df(
        spark, CODES_SCHEMA, [*known_codes, ("3", "08", "fresh mango", "มะม่วงสุก")]
    )
    new_codes = [("a", "07", "MANGO, dried", None), ("b", "99", "Mango, Dried", None)]
    new_codes = make_df(
        spark,
        CODES_SCHEMA,
        [*new_codes, ("c", "07", None, "มะม่วงอบ"), ("d", "08", None, None)],
    )
    a, b, c, d = collect_rows(suggest_chapters(known_codes, new_codes))
    assert a[2:] == b[2:]
    assert [row[2] for row in (a, c, d)] == ["08", "08", "07"]
    assert {
        row[2:]
        for row in collect_rows(suggest_chapters(known_codes.limit(0), new_codes))
    } == {(None, None)}


def test_segments_have_low_inertia_and_are_invariant_to_partitioning(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    facts_df = Landing(spark, data_dir).read("export_facts")
    monthly_totals = defaultdict(lambda: np.zeros(12))
    months_by_code = defaultdict(set)
    for code, day, value in collect_rows(
        facts_df.filter("value_usd > 0"), "hs_11_code", "export_date", "value_usd"
    ):
        monthly_totals[code][day.month - 1] += float(value)
        months_by_code[code].add((day.year, day.month))

    result = collect_rows(export_season_segments(spark, data_dir))
    segments = defaultdict(list)
    assert {row[0] for row in result} == {
        code for code in months_by_code if len(months_by_code[code]) >= 24
    }
    for code, active_months, peak_month, peak_share, segment in result:
        profile = monthly_totals[code] / monthly_totals[code].sum()
        assert (active_months, peak_month) == (
            len(months_by_code[code]),
            profile.argmax() + 1,
        )
        assert peak_share == pytest.approx(profile.max())
        segments[segment].append(profile)

    def compute_inertia(profiles):
        return np.var(profiles, axis=0).sum() * len(profiles)

    assert sorted(segments) == [0, 1, 2, 3]
    assert sum(map(compute_inertia, segments.values())) <= 0.7 * compute_inertia(
        sum(segments.values(), [])
    )
    assert collect_rows(season_segments(facts_df.repartition(5))) == result


def test_segments_handle_identical_profiles_and_no_eligible_codes(spark):
    rows = [
        (code, date(2025, month, 1), Decimal(len(code)))
        for code in ("a", "bb")
        for month in (3, 4)
    ]
    facts_df = make_df(spark, FACTS_SCHEMA, rows)
    assert collect_rows(season_segments(facts_df, min_months=2)) == [
        ("a", 2, 3, 0.5, 0),
        ("bb", 2, 3, 0.5, 0),
    ]
    assert collect_rows(season_segments(facts_df)) == []
