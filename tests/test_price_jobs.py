"""Tests for the price mart, from source files and responses to stored tables. All prices are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from quayside.jobs import prices
from quayside.warehouse import schemas
from tests.answers import AUGUST, price_page
from tests.support import make_df, collect_rows, stopped_before_commit_of, write_csv

PRICE_COLUMNS = ("product_id", "price_min", "price_max", "price_avg")


def test_history_load_enriches_product_master_without_erasing_values(
    warehouse, tmp_path
):
    master = [
        ["product_id", "product_name", "unit"],
        ["P1", "N/A", "ตัน"],
        ["P1", "ข้าว", "กก."],
    ]
    history = [
        ["date", "product_id", "product_name", "price_min", "price_max"],
        ["2026-01-05T00:00:00", " p1 ", "ข้าวหอม", "120", "100"],
        ["05/01/2026", "P2", "ไข่", "1,234", "5"],
        ["2026-02-31", "P2", "", "1", "1"],
    ]
    history_path = write_csv(tmp_path / "history.csv", history)
    prices.load_history_files(
        warehouse, history_path, write_csv(tmp_path / "master.csv", master)
    )
    prices.load_history_files(warehouse, history_path)

    products = collect_rows(
        warehouse[schemas.PRODUCTS], "product_id", "product_name", "unit_name"
    )
    assert products == [("P1", "ข้าวหอม", "กก."), ("P2", "ไข่", None)]
    facts = collect_rows(warehouse[schemas.DAILY_PRICES], *PRICE_COLUMNS)
    assert facts == [("P1", 100, 120, 110), ("P2", None, 5, 5)]
    status = prices.status(warehouse)
    assert collect_rows(status["totals"]) == [
        (2, 2, date(2026, 1, 5), date(2026, 1, 5))
    ]
    assert collect_rows(status["latest loads"], "rank_no", "total_rows") == [
        (1, 2),
        (2, 2),
    ]


def test_only_line_with_unclosed_quote_is_rejected(warehouse, tmp_path):
    lines = [f"P{number},name,2026-01-01,1,2" for number in range(1000)]
    # The closing quote is intentionally missing.
    lines[10] = 'P10,"cut off name,2026-01-01,1,2'
    path = tmp_path / "history.csv"
    path.write_text(
        "\n".join(["product_id,product_name,date,price_min,price_max", *lines])
    )
    prices.load_history_files(warehouse, str(path))
    assert collect_rows(
        warehouse[schemas.PRICE_LOG],
        "total_rows",
        "rejected_lines",
        "status",
        "file_hash",
    ) == [(999, 1, "PARTIAL", hashlib.sha256(path.read_bytes()).hexdigest())]
    assert collect_rows(warehouse[schemas.MALFORMED_LINES]) == [
        (str(path), 12, lines[10])
    ]


def test_sync_resumes_and_retry_clears_failed_requests(spark, warehouse):
    response_rows = [
        price_page(1, "P1", [(3, 10, 20), (3, 10, 20)]),
        price_page(2, "P2", [], status=503),
    ]
    responses = make_df(spark, "price_responses", response_rows)
    facts = warehouse[schemas.DAILY_PRICES]
    failures = warehouse[schemas.FAILED_PRICE_REQUESTS]
    with stopped_before_commit_of(facts):
        prices.sync_answers(warehouse, responses, AUGUST)
    prices.sync_answers(warehouse, responses, AUGUST)
    assert collect_rows(facts, *PRICE_COLUMNS) == [("P1", 10, 20, 15)]
    assert collect_rows(warehouse[schemas.PRICE_SNAPSHOTS], *PRICE_COLUMNS) == [
        ("P1", 10, 20, 999)
    ]
    assert collect_rows(failures, "product_id", "error_detail") == [("P2", "HTTP 503")]

    version = facts.version()
    prices.sync_answers(warehouse, responses, AUGUST)
    assert facts.version() == version

    response_rows += [
        price_page(3, "P2", [(4, 2, "-")]),
        price_page(4, "P1", [(3, 1, 1)]),
    ]
    prices.sync_answers(
        warehouse,
        make_df(spark, "price_responses", response_rows),
        AUGUST,
        failures.read(),
    )
    assert collect_rows(facts, *PRICE_COLUMNS) == [
        ("P1", 10, 20, 15),
        ("P2", 2, None, 2),
    ]
    assert collect_rows(failures) == []
    log = sorted(collect_rows(warehouse[schemas.PRICE_LOG], "ingested_at", "status"))
    assert [status for _, status in log] == ["PARTIAL", "PARTIAL", "SUCCESS"]

    prices.sync_answers(
        warehouse, make_df(spark, "price_responses", response_rows), AUGUST
    )
    snapshots = warehouse[schemas.PRICE_SNAPSHOTS]
    assert collect_rows(snapshots, *PRICE_COLUMNS) == [
        ("P1", 1, 1, 999),
        ("P2", 2, None, 999),
    ]
    (part_file,) = Path(*snapshots.folders()).glob("*.csv")
    assert "2026-08" in part_file.parent.name and part_file.read_text().startswith(
        "date,product_id,"
    )


def test_sync_reads_each_response_body_once(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    response_rows = [
        price_page(1, "P1", [(3, 10, 20)]),
        price_page(2, "P2", [], status=503),
    ]
    prices.sync_answers(
        warehouse,
        make_df(spark, "price_responses", response_rows).withColumn(
            "body", count_reads("body")
        ),
        AUGUST,
    )
    assert collect_rows(warehouse[schemas.DAILY_PRICES], *PRICE_COLUMNS) == [
        ("P1", 10, 20, 15)
    ]
    assert read_count.value == len(response_rows)


def test_plan_includes_explicitly_requested_products_even_if_already_fetched(
    spark, warehouse
):
    responses = make_df(spark, "price_responses", [price_page(1, "P11001", [])])
    requested_products = make_df(spark, "product_id string", [("P11001",), ("W12001",)])
    plan = prices.plan_requests(warehouse, responses, AUGUST, requested_products)
    assert collect_rows(plan, "type_id", "group_id", "is_mapped", "to_text") == [
        (1, "P11000", False, "31/08/2569"),
        (2, "W12000", False, "31/08/2569"),
    ]
