"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from quayside.operators.integrity import with_membership_flag
from quayside.plans import (
    customs_catalog,
    customs_lines,
    export_reports,
    exports,
    price_answers,
    prices,
    trade_answers,
)
from quayside.plans.price_reports import group_index
from quayside.plans.tariff import build_code_levels
from quayside.queries.tariff import build_master_codes
from quayside.queries.trade_answers import build_country_and_produce_dims
from quayside.scratch import materialize
from quayside.sources.landing import Landing, read_landed

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def table(session, data_root):
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: read_landed(
        session, f"{data_root}/sf0.001/{name}.parquet", name
    )


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_price_history_is_pruned_and_partially_aggregated_before_single_shuffle(
    table, explain
):
    plan = explain(prices.build_history_prices(table("price_lines")))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max_by" in before_shuffle
    assert "EqualTo(file_kind,history)" in plan and "product_name" not in plan


def test_price_index_does_not_shuffle_wide_decimal_sums(table, explain):
    lines_df = table("price_lines")
    plan = explain(
        group_index(
            prices.build_history_prices(lines_df), prices.build_product_dim(lines_df)
        ),
        "formatted",
    )
    # Only decimal partial sums have an isEmpty flag in their aggregation buffer.
    assert "partial_sum" in plan and "isEmpty#" not in plan


def test_export_history_is_parsed_once_and_shuffled_once(table, explain):
    plan = explain(exports.build_history_facts(table("export_history")))
    assert plan.count("Exchange") == plan.count("regexp_extract(value_text") == 1


def test_response_parsing_pushes_down_filters_and_avoids_shuffle(table, explain):
    df = trade_answers.extract_response_rows(
        trade_answers.judge(table("trade_responses"))
    )
    plan = explain(df.filter(F.col("period_date") == date(2026, 8, 1)))
    assert "EqualTo(period_date,2026-08-01)" in plan
    assert "Exchange" not in plan and plan.count("parseJson") == 1


def test_chapter_dataset_does_not_shuffle_broadcastable_descriptions(
    session, table, explain, data_root
):
    dimensions = build_country_and_produce_dims(
        Landing(session, f"{data_root}/sf0.001")
    )
    broadcast_df, shuffle_df = (
        export_reports.build_chapter_dataset(
            table("export_facts"), *dimensions, threshold
        )
        for threshold in (1 << 30, 0)
    )
    shuffle_input = (
        explain(broadcast_df, "formatted").split(") Exchange\n")[1].splitlines()[0]
    )
    assert (
        shuffle_input.startswith("Input [6]")
        and broadcast_df.collect() == shuffle_df.collect() != []
    )


def test_tariff_dimension_scans_revisions_once(session, table, explain, data_root):
    assert explain(build_code_levels(table("tariff_revisions"))).count("FileScan") == 1
    assert "tariff_revisions" not in explain(
        build_master_codes(Landing(session, f"{data_root}/sf0.001"))
    )


def test_parser_codegen_stays_within_jit_method_size_limit(table, explain):
    deliveries_df = materialize(
        customs_catalog.build_csv_deliveries(table("customs_files"))
    )
    for df in (
        customs_lines.parse_lines(deliveries_df, table("customs_lines")),
        trade_answers.extract_response_rows(
            trade_answers.judge(table("trade_responses"))
        ),
        price_answers.extract_fetched_rows(
            price_answers.validate_responses(table("price_responses"))
        ),
        prices.build_history_prices(table("price_lines")),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_lookup_too_large_to_broadcast_uses_skew_join(session, explain):
    for name, value in {
        "spark.sql.autoBroadcastJoinThreshold": "1k",
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }.items():
        session.conf.set(name, value)
    facts_df = session.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "id"
    )
    flagged_df = with_membership_flag(
        facts_df, materialize(facts_df.select("k").distinct()), ["k"], "is_known"
    )
    assert flagged_df.toArrow().num_rows == 300_000
    assert "skew=true" in explain(flagged_df)
