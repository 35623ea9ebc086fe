"""Tests for loading the exchange-rate mart from CSV files. All rates are synthetic."""

import hashlib
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from quayside.jobs import fx
from quayside.queries import fx_sql
from quayside.queries.fx import fx_monthly_audit
from quayside.warehouse.schemas import CURRENCIES, FX_LOG, RATES
from tests.support import assert_same_rows, collect_rows, run_sql, write_csv

WIDE_HEADER = ["Date", "สกุลเงิน", "ซื้อเงินโอน", "ขาย"]
YEN = "ญี่ปุ่น : เยน (100 เยน) (JPY)"
DOLLAR = "ดอลลาร์ (USD)"


@pytest.fixture
def files(tmp_path):
    history_rows = [
        ["Currency_id", "Currency", "Type_id", "Value", "Date"],
        ["USD", DOLLAR, "ซื้อ", "x", "01/02/2002"],
        ["USD", DOLLAR, "ซื้อเงินโอน", "43.1", "01/02/2002"],
        ["USD", DOLLAR, "ซื้อเงินโอน", "99", "01/02/2002"],
        ["USD", DOLLAR, "ขาย", "99", "13/01/2002"],
        ["JPY", YEN, "ขาย", "n/a", "01/02/2002"],
    ]
    recent_rows = [
        WIDE_HEADER,
        ["1/7/2026", "USD", "30", "31"],
        ["2/7/2026", "USD", "30", "31"],
    ]
    return write_csv(tmp_path / "history.csv", history_rows), write_csv(
        tmp_path / "recent.csv", recent_rows
    )


def test_history_load_is_idempotent(warehouse, files):
    fx.load_history_files(warehouse, *files)
    assert collect_rows(
        warehouse[CURRENCIES], "country_name", "currency_name", "unit_multiplier"
    ) == [
        ("ญี่ปุ่น", "เยน", 100),
        (DOLLAR, "ดอลลาร์", 1),
    ]
    first_run_rows = collect_rows(warehouse[RATES])
    assert first_run_rows[0][:5] == (
        date(2002, 1, 2),
        "USD",
        None,
        Decimal("43.1"),
        None,
    )
    assert len(first_run_rows) == 3
    fx.load_history_files(warehouse, *files)
    assert collect_rows(warehouse[RATES]) == first_run_rows


def test_missing_file_fails_load_before_any_write(warehouse, files):
    with pytest.raises(FileNotFoundError):
        fx.load_history_files(warehouse, files[0], files[1] + ".absent")
    assert not warehouse.root.exists()


def test_monthly_load_updates_rates_and_reports_unknown_currencies(
    warehouse, files, tmp_path
):
    fx.load_history_files(warehouse, *files)
    rows = [
        ["1/7/2026", "USD", "1", "1"],
        ["01/07/2026", " USD", "", "32"],
        ["1/8/2026", "XXX", 1, 1],
    ]
    path = write_csv(
        tmp_path / "august.csv", [WIDE_HEADER, *rows, ["31/2/2026", "USD", 1, 1]]
    )
    report = fx.load_monthly_file(warehouse, path)

    assert collect_rows(report["unknown currencies"], "currency_code") == [("XXX",)]
    updated_df = warehouse[RATES].read().filter("updated_at > created_at")
    assert collect_rows(updated_df, "rate_date", "buying_transfer", "selling") == [
        (date(2026, 7, 1), None, 32)
    ]
    log_df = warehouse[FX_LOG].read().filter("file_or_source = 'august.csv'")
    assert collect_rows(
        log_df, "lines_read", "dropped_rows", "total_rows", "file_hash"
    ) == [(4, 1, 2, hashlib.sha256(Path(path).read_bytes()).hexdigest())]


def test_monthly_audit_matches_reference_sql_and_hashes_are_deterministic(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    audit_df = fx_monthly_audit(spark, data_dir)
    assert_same_rows(
        collect_rows(audit_df.drop("file_hash")),
        run_sql(data_dir, fx_sql.MONTHLY_FILE_COUNTS)[1],
    )
    assert (
        audit_df.filter("file_hash RLIKE '^[0-9a-f]{64}$'").count() == audit_df.count()
    )
    assert collect_rows(fx_monthly_audit(spark, data_dir)) == collect_rows(audit_df)
