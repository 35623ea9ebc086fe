"""End-to-end CLI tests, from input files to printed reports. All inputs are synthetic."""

import hashlib
import json
from datetime import date

import pytest

from quayside.cli import build_parser
from quayside.cli.commands import COMMAND_REGISTRY
from quayside.jobs import analyses
from quayside.warehouse import schemas
from tests.answers import AUGUST, price_page, make_trade_response
from tests.support import make_arrow_table, collect_rows, write_csv


def write_json_lines(path, schema, rows):
    lines = (
        json.dumps(row, default=str)
        for row in make_arrow_table(schema, rows).to_pylist()
    )
    path.write_text("\n".join(lines))
    return path


def test_every_command_prints_help(capsys):
    for group, commands in COMMAND_REGISTRY.items():
        for name, (handler, _) in commands.items():
            with pytest.raises(SystemExit, match="0"):
                build_parser().parse_args(["--warehouse", "w", group, name, "--help"])
            assert handler.__doc__.split()[0] in capsys.readouterr().out


def test_scheduled_load_populates_standard_group_views(run, tmp_path):
    response = make_trade_response(1, "monthly", AUGUST[0], "35051010000", {"US": 1234})
    responses_path = write_json_lines(
        tmp_path / "answers.json", "trade_responses", [response]
    )
    run("exports groups")
    assert "NOT_PUBLISHED" in run(f"exports catch-up --answers {responses_path}")
    output = run(
        "warehouse sql --query 'SELECT group_name, value_baht FROM tapioca_group'"
    )
    assert "|Tapioca products|1234.0000" in output


def test_lists_pending_requests_from_warehouse_state(run, spark, tmp_path):
    master_rows = [
        ["hs_11_code", "hs_2_code", "is_active_2022"],
        ["07031000000", "07", 1],
    ]
    run(
        f"exports tariff-csv --master {write_csv(tmp_path / 'master.csv', master_rows)}"
    )
    responses = [
        make_trade_response(1, "monthly", date(2026, 7, 1), "07031000000", {}, 503),
        make_trade_response(2, "import", date(2016, 1, 1), "07031000000", {}),
    ]
    for count in (1, 2, 2):
        responses_path = write_json_lines(
            tmp_path / "answers.json", "trade_responses", responses[:count]
        )
        run(f"requests record --answers {responses_path}")
    run(f"exports monthly --answers {responses_path} --month 2026-07")
    assert "|reason    |HTTP 503 |1 " in run("exports verify")

    def list_requests(options=""):
        return spark.read.csv(
            run(f"requests list --output {tmp_path / 'work'} {options}").strip(),
            header=True,
        )

    assert collect_rows(list_requests().groupBy("work_kind").count()) == [
        ("import", 126),
        ("monthly", 1),
        ("retry", 1),
    ]
    assert collect_rows(
        list_requests("--kind retry"), "query_key", "failed_attempts"
    ) == [("2026-07_07031000000", "1")]
    assert "|fact_food_export        |2026-07-01|0 " in run(
        "warehouse months --month 2026-07"
    )


def test_failed_quality_check_exits_nonzero(run, warehouse, tmp_path):
    pages = [price_page(1, "P1", [(3, 10, 20)]), price_page(2, "P2", [(3, 10, 20)])]
    responses_path = write_json_lines(
        tmp_path / "answers.json", "price_responses", pages
    )
    run("warehouse quality")
    run(f"prices sync --answers {responses_path} --month 2026-08 --products P2,P3")
    assert collect_rows(warehouse[schemas.DAILY_PRICES], "product_id") == [("P2",)]
    assert "|price_orphans|false" in run("warehouse quality", status=1)


def test_compaction_preserves_log_rows_and_old_files(run, warehouse, tmp_path):
    master_path = write_csv(tmp_path / "master.csv", [["hs_11_code"], ["7031000000"]])
    for _ in range(2):
        run(f"exports tariff-csv --master {master_path}")
    log_table = warehouse[schemas.EXPORT_LOG]
    before_df = log_table.read()
    batch_dirs = log_table.folders()
    assert set(batch_dirs) <= set(run("warehouse compact").split())
    assert len(log_table.folders()) == 1 and collect_rows(log_table) == collect_rows(
        before_df
    )
    assert collect_rows(warehouse[schemas.TARIFF_CODES], "hs_11_code") == [
        ("07031000000",)
    ]


def test_inventory_reports_md5_checksums_and_accepted_headers(run, tmp_path):
    write_csv(tmp_path / "raw/ctm_06_13/2568.csv", [["ปีแม่แบบ"], [2568]])
    output = run(f"customs inventory --raw {tmp_path / 'raw'}")
    assert hashlib.md5("ปีแม่แบบ\n2568\n".encode()).hexdigest() in output
    assert "no header for month (accepted: เดือนแม่แบบ)" in output


def test_staff_hire_then_salary_raise(run, tmp_path):
    hires_path = write_csv(
        tmp_path / "hires.csv", [["emp_name", "source_key"], ["Ann", 7]]
    )
    run(f"staff hire --file {hires_path} --start 2000-05-01 --salary 1000")
    assert "|1100 " in run(
        "staff raise --hired 2000-01-01 2000-12-31 --effective 2002-01-01 --factor 1.1"
    )


@pytest.mark.parametrize("name", analyses.ANALYSES_BY_NAME)
def test_analysis_of_empty_warehouse_returns_no_rows(warehouse, name):
    assert collect_rows(analyses.run(warehouse, name)) == []
