"""Tests for the hiring and salary raise jobs. All employees are fictional."""

from datetime import date

from quayside.functions.dates import OPEN_END
from quayside.jobs import staff
from quayside.warehouse.schemas import SALARIES
from tests.support import make_df, collect_rows, stopped_before_commit_of

HIRES_SCHEMA = "source_key long, emp_name string"
START = date(2000, 12, 31)
LATER = date(2001, 1, 1)
EFFECTIVE = date(2002, 1, 1)


def test_employee_numbers_stay_sequential_and_restart_inserts_missing_salaries(
    spark, warehouse
):
    staff.hire(warehouse, make_df(spark, HIRES_SCHEMA, [(50, "Ann")]), START)
    hires = make_df(spark, HIRES_SCHEMA, [(2**40, None), (-3, "Bo")])
    with stopped_before_commit_of(warehouse[SALARIES]):
        staff.hire(warehouse, hires, LATER)
    assert collect_rows(
        staff.hire(warehouse, hires, LATER), "emp_no", "source_key"
    ) == [(2, -3), (3, 2**40)]
    assert collect_rows(warehouse[SALARIES], "emp_no") == [(1,), (2,), (3,)]


def test_salary_raise_applies_scd2_update_idempotently(spark, warehouse):
    staff.hire(warehouse, make_df(spark, HIRES_SCHEMA, [(1, "Ann")]), START, salary=30)
    staff.hire(warehouse, make_df(spark, HIRES_SCHEMA, [(2, "Bo")]), LATER, salary=30)
    for _ in range(2):
        eligible_employees = staff.get_employees_hired_between(
            warehouse, date(2000, 1, 1), START
        )
        staff.raise_salaries(warehouse, eligible_employees, EFFECTIVE)
    assert collect_rows(warehouse[SALARIES]) == [
        (1, START, EFFECTIVE, 30),
        (1, EFFECTIVE, OPEN_END, 34),
        (2, LATER, OPEN_END, 30),
    ]
