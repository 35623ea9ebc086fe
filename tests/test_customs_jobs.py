"""Tests for the customs ingestion and restatement jobs. All trade data is synthetic."""

import os

import pytest

from quayside.jobs import customs
from quayside.sources.customs_folder import CustomsDownloads
from quayside.warehouse import schemas
from tests.answers import PORT_HEADER, make_port_dfs, make_port_line
from tests.support import make_df, collect_rows, stopped_before_commit_of, write_csv

PORT_FACTS = schemas.TRADE_FACTS_BY_BREAKDOWN["port"]
FIRST_LOAD = {
    1: (
        "2568",
        [
            make_port_line(1, 10),
            make_port_line(1, 10),
            make_port_line(2, 20),
            make_port_line(3, 30),
            "total,,",
        ],
    ),
    2: ("2560", [make_port_line(1, 5, year=2560)]),
}


def collect_facts(warehouse):
    return collect_rows(
        warehouse[PORT_FACTS], "period_year", "period_month", "value_thb"
    )


def get_table_versions(warehouse):
    return [warehouse[spec].version() for spec in schemas.CUSTOMS]


@pytest.mark.parametrize(
    "stop_at", [PORT_FACTS, schemas.CUSTOMS_LOG], ids=lambda spec: spec.name
)
def test_ingest_recovers_from_interruption_and_is_idempotent(spark, warehouse, stop_at):
    input_dfs = make_port_dfs(spark, FIRST_LOAD)
    with stopped_before_commit_of(warehouse[stop_at]):
        customs.ingest(warehouse, *input_dfs)
    log_df = customs.ingest(warehouse, *input_dfs)
    assert collect_rows(log_df, "file_id", "rows_current", "total_value_thb") == [
        (1, 4, 70),
        (2, 1, 5),
    ]
    assert len(collect_facts(warehouse)) == 5
    assert collect_rows(warehouse[schemas.PORTS], *schemas.PORTS.key) == [
        ("ท่าเรือ", None)
    ]
    assert collect_rows(warehouse[schemas.REJECTED_LINES]) == [
        (1, 104, "shape", "total,,")
    ]

    versions_before = get_table_versions(warehouse)
    customs.ingest(warehouse, *input_dfs)
    assert get_table_versions(warehouse) == versions_before


def test_later_loads_overwrite_single_month_or_full_year(spark, warehouse):
    customs.ingest(warehouse, *make_port_dfs(spark, FIRST_LOAD))
    second_load = {3: ("January", [make_port_line(1, 11)]), 4: FIRST_LOAD[1]}
    log_df = customs.ingest(warehouse, *make_port_dfs(spark, second_load))
    assert collect_rows(log_df, "file_id", "status")[2:] == [
        (3, "SUCCESS"),
        (4, "SKIPPED"),
    ]
    assert collect_facts(warehouse) == [
        (2017, 1, 5),
        (2025, 1, 11),
        (2025, 2, 20),
        (2025, 3, 30),
    ]

    customs.ingest(
        warehouse,
        *make_port_dfs(
            spark, {5: ("2568", [make_port_line(2, 1), make_port_line(4, 1)])}
        ),
    )
    assert collect_facts(warehouse) == [(2017, 1, 5), (2025, 2, 1), (2025, 4, 1)]
    assert collect_rows(customs.status(warehouse)["totals"]) == [(4, 8, 88)]


def test_reverted_content_is_reloaded_exactly_once(spark, warehouse):
    file_values = enumerate([1, 2, 2, 1], start=1)
    input_dfs = make_port_dfs(
        spark,
        {
            file_id: ("2568", [make_port_line(1, value)])
            for file_id, value in file_values
        },
    )

    def sync():
        outcomes_df = customs.sync_restatements(
            warehouse, *input_dfs, current_year=2026
        )
        return [
            outcome for _, outcome in collect_rows(outcomes_df, "file_id", "outcome")
        ]

    assert sync() == ["NEW", "RESTATED", "UP_TO_DATE", "RESTATED"]
    assert collect_facts(warehouse) == [(2025, 1, 1)]
    versions_before = get_table_versions(warehouse)
    assert sync() == ["UP_TO_DATE"] * 4
    assert get_table_versions(warehouse) == versions_before


def test_sync_folder_reloads_only_changed_files_within_window(warehouse, tmp_path):
    def write_raw_file(name, lines, mtime, header=PORT_HEADER):
        rows = [line.split(",") for line in [header, *lines]]
        os.utime(
            write_csv(tmp_path / f"raw/ctm_06_15_port/csv/{name}.csv", rows),
            (mtime, mtime),
        )

    def sync():
        outcomes_df = customs.sync_folder(
            warehouse, str(tmp_path / "raw"), current_year=2026
        )
        return collect_rows(
            outcomes_df, "file_name", "outcome", "rows_loaded", "rows_replaced"
        )

    for name, lines in FIRST_LOAD.values():
        write_raw_file(name, lines, mtime=1)
    customs.ingest_folder(warehouse, str(tmp_path / "raw"))
    write_raw_file("2568", [make_port_line(1, 12), make_port_line(2, 20)], mtime=2)
    write_raw_file("2560", [make_port_line(1, 6, year=2560)], mtime=2)
    write_raw_file("2569", [], mtime=2, header=PORT_HEADER.replace("มูลค่า", "x"))
    assert sync() == [
        ("2560.csv", "OUT_OF_WINDOW", 0, 0),
        ("2568.csv", "RESTATED", 2, 4),
        ("2569.csv", "FAILED", 0, 0),
    ]
    assert collect_facts(warehouse) == [(2017, 1, 5), (2025, 1, 12), (2025, 2, 20)]
    (failure,) = (
        warehouse[schemas.CUSTOMS_LOG].read().filter("status = 'FAILED'").collect()
    )
    assert "value" in failure.message and "มูลค่านำเข้าเงินบาท" in failure.message

    versions_before = get_table_versions(warehouse)
    assert sync()[1] == ("2568.csv", "UP_TO_DATE", 0, 0)
    assert get_table_versions(warehouse) == versions_before


def test_rereads_only_changed_files_and_rewrites_only_affected_trade_type(
    warehouse, tmp_path, monkeypatch
):
    def write_raw_file(name, lines, mtime):
        os.utime(
            write_csv(
                tmp_path / f"raw/{name}.csv", [line.split(",") for line in lines]
            ),
            (mtime, mtime),
        )

    def ingest():
        reread_datasets.clear()
        return collect_rows(
            customs.ingest_folder(warehouse, str(tmp_path / "raw")),
            "file_id",
            "trade_type",
            "status",
        )

    def spy(downloads, files, wanted, original_landed=CustomsDownloads.landed):
        reread_datasets.extend(collect_rows(wanted, "dataset_id"))
        return original_landed(downloads, files, wanted)

    reread_datasets = []
    monkeypatch.setattr(CustomsDownloads, "landed", spy)
    write_raw_file("ctm_06_15/2568", [PORT_HEADER, make_port_line(1, 10)], mtime=1)
    write_raw_file("ctm_06_16/2568", [PORT_HEADER, make_port_line(1, 20)], mtime=2)
    write_raw_file("ctm_06_16/empty", [], mtime=3)
    assert ingest() == [
        (1, "IMPORT", "SUCCESS"),
        (2, "EXPORT", "SUCCESS"),
        (3, "EXPORT", "FAILED"),
    ]
    export_dir, import_dir = warehouse[PORT_FACTS].folders()
    assert len(ingest()) == 3 and reread_datasets == []

    write_raw_file("ctm_06_15/2568", [PORT_HEADER, make_port_line(1, 11)], mtime=4)
    write_raw_file("ctm_06_16/2568", [PORT_HEADER, make_port_line(1, 20)], mtime=5)
    assert ingest()[3:] == [
        (5, "IMPORT", "SUCCESS"),
        (6, "EXPORT", "SKIPPED"),
    ] and reread_datasets == [("ctm_06_15",)]
    assert warehouse[PORT_FACTS].folders()[0] == export_dir and warehouse[
        PORT_FACTS
    ].superseded_folders() == [import_dir]

    outcomes_df = customs.sync_folder(
        warehouse, str(tmp_path / "raw"), current_year=2026
    )
    assert collect_rows(outcomes_df, "outcome") == [
        ("OUT_OF_WINDOW",),
        ("UP_TO_DATE",),
        ("UP_TO_DATE",),
    ]
    assert len(reread_datasets) == 1


def test_rebuild_codes_reports_facts_orphaned_by_inconsistent_tariff_master(
    spark, warehouse
):
    traded_codes = [("01061900", "091"), ("02010000", "000")]
    warehouse[schemas.TRADE_FACTS_BY_BREAKDOWN["country"]].replace(
        make_df(spark, "hs_code string, stat_code string", traded_codes).selectExpr(
            "*", "DATE '2025-01-01' AS period_date", "'EXPORT' AS trade_type"
        )
    )
    master_rows = [
        {
            "line_id": 1,
            "hs_11": "1061900090",
            "hs_8": "1061900.0",
            "desc_8_en": "Other animals",
        },
        {"line_id": 2, "hs_11": "02010000000", "hs_8": None},
    ]
    check_df = customs.rebuild_codes(
        warehouse, make_df(spark, "tariff_master", master_rows)
    )
    backfilled_df = warehouse[schemas.CUSTOMS_CODES].read().filter("backfilled")
    assert collect_rows(backfilled_df, "hs_11_code", "desc_11_en") == [
        ("01061900091", "Other animals")
    ]
    assert collect_rows(check_df, "checked_rows", "bad_rows", "passed") == [
        (2, 1, False)
    ]
