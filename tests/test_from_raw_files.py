"""End-to-end tests: write landing tables as raw source files, load them via the CLI and verify the marts."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayside.queries import (
    customs_sql,
    fx_sql,
    prices_sql,
    tariff_sql,
    trade_answers_sql,
    upkeep_sql,
)
from quayside.sources import raw_files
from quayside.warehouse import Warehouse, schemas
from tests.support import assert_same_rows, collect_rows, run_sql, write_csv


@pytest.fixture
def landed(data_root):
    return Path(data_root, "sf0.001")


@pytest.fixture
def publish(landed, tmp_path):
    """Return a function that writes a landing table as CSV in a source layout, or as JSON Lines if none is given."""

    def write_raw_file(table_name, layout=None, file_kind=None):
        rows = [
            row
            for row in read_sorted_rows(landed, table_name)
            if row.get("file_kind") == file_kind
        ]
        if layout:
            csv_rows = ([row[column] for column in layout.headers] for row in rows)
            return write_csv(
                tmp_path / f"{table_name}-{file_kind}.csv",
                [layout.headers.values(), *csv_rows],
            )
        (tmp_path / table_name).mkdir()
        (tmp_path / table_name / "all.json").write_text(
            "\n".join(json.dumps(row, default=str) for row in rows)
        )
        return tmp_path / table_name

    return write_raw_file


@pytest.fixture
def check(landed):
    def assert_matches_sql(table, query, *ignored_columns):
        exclude_clause = (
            f"EXCLUDE ({', '.join(ignored_columns)})" if ignored_columns else ""
        )
        columns, expected = run_sql(landed, f"SELECT * {exclude_clause} FROM ({query})")
        assert expected
        assert_same_rows(collect_rows(table, *columns), expected)

    return assert_matches_sql


def read_sorted_rows(landed, table_name):
    arrow_table = pq.read_table(landed / f"{table_name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def test_exchange_rates(run, publish, check, warehouse):
    history_path = publish("fx_lines", raw_files.FX_LONG, "history")
    run(
        f"fx history --history {history_path} --recent {publish('fx_lines', raw_files.FX_WIDE, 'recent')}"
    )
    check(warehouse[schemas.CURRENCIES], fx_sql.CURRENCIES)
    check(warehouse[schemas.RATES], fx_sql.HISTORY_RATES)
    assert "USD" in run("--show 1000 warehouse analyse --name mid-rates")


def test_prices(run, publish, check, warehouse):
    history_path = publish("price_lines", raw_files.PRICE_HISTORY, "history")
    master_path = publish("price_lines", raw_files.PRODUCT_MASTER, "master")
    responses_path = publish("price_responses")
    run(f"prices history --history {history_path} --master {master_path}")
    run(f"prices map --answers {responses_path}")
    run(
        f"prices sync --answers {responses_path} --from-date 2026-01-01 --to-date 2026-12-31"
    )
    check(warehouse[schemas.PRODUCTS], prices_sql.PRODUCTS)
    check(warehouse[schemas.DAILY_PRICES], prices_sql.SYNCED_PRICES, "row_action")
    assert "30/09/2569" in run(
        f"prices plan --answers {responses_path} --month 2026-09"
    )


def test_customs(run, publish, check, warehouse, landed, tmp_path):
    lines = read_sorted_rows(landed, "customs_lines")
    file_metadata_sql = f"SELECT file_id, dataset_id, file_name, header_line FROM ({customs_sql.DATA_FILES})"
    for file_id, dataset_id, name, header in run_sql(landed, file_metadata_sql)[1]:
        path = tmp_path / f"raw/download-{file_id}/{dataset_id}/csv/{name}"
        path.parent.mkdir(parents=True)
        file_lines = [line["line_text"] for line in lines if line["file_id"] == file_id]
        path.write_text("\n".join([header or "", *file_lines, ""]))
        os.utime(path, (file_id, file_id))
    run(
        f"customs countries --sheet {publish('country_sheet', raw_files.COUNTRY_SHEET)}"
    )
    run(f"customs ingest --raw {tmp_path / 'raw'}")
    check_results = {
        name: passed
        for name, *_, passed in run_sql(landed, upkeep_sql.QUALITY_CHECKS)[1]
    }
    master_path = publish("tariff_master", raw_files.TARIFF_MASTER)
    run(
        f"customs tariff --master {master_path}",
        status=0 if check_results["customs_unmatched_codes"] else 1,
    )
    check(warehouse[schemas.CUSTOMS_COUNTRIES], customs_sql.COUNTRIES)
    check(
        warehouse[schemas.TRADE_FACTS_BY_BREAKDOWN["country"]],
        customs_sql.TRADE_BY_COUNTRY,
        "line_id",
        "file_id",
    )
    check(warehouse[schemas.CUSTOMS_CODES], customs_sql.REBUILT_CODES)
    assert "dim_customs_port" in run("customs verify")


def test_food_trade(spark, run, publish, check, warehouse, tmp_path):
    responses_option = f"--answers {publish('trade_responses')}"
    run(f"exports tariff --answers {publish('tariff_revisions')}")
    check(warehouse[schemas.TARIFF_CODES], tariff_sql.MASTER)
    run(f"exports backfill {responses_option} --years 2016 --months 1 2 3")
    run("exports countries")
    assert "backfill" in run("exports verify")

    (country_path,), (tariff_path,) = (
        warehouse[spec].folders()
        for spec in (schemas.COUNTRY_MASTER_CSV, schemas.TARIFF_MASTER_CSV)
    )
    run(
        f"imports extract {responses_option} --country-master {country_path} --tariff-master {tariff_path} --output {tmp_path}"
    )
    extract_table = Warehouse(spark, str(tmp_path))[schemas.IMPORT_ROWS]
    check(
        extract_table,
        trade_answers_sql.IMPORT_EXTRACT,
        trade_answers_sql.COUNTRY_ATTRIBUTES,
    )
