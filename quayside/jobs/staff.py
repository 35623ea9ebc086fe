"""Jobs for the staff mart: bulk hiring and effective-dated salary changes."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import OPEN_END
from quayside.operators.history import apply_scd2_changes
from quayside.operators.ranking import with_position
from quayside.scratch import frees_scratch, materialize
from quayside.warehouse import Warehouse
from quayside.warehouse.schemas import EMPLOYEES, SALARIES

STARTING_SALARY = 50_000
RAISE_MULTIPLIER = Decimal("1.15")


@frees_scratch
def hire(
    warehouse: Warehouse, hires: DataFrame, start: date, salary: int = STARTING_SALARY
) -> DataFrame:
    """Insert employee and starting salary rows for `hires` (`source_key`, `emp_name`) and return them joined.

    Employee numbers continue from the current maximum, ordered by `source_key`. Employees are written
    before salaries, and a rerun inserts only the rows missing from either table.
    """
    employees = warehouse[EMPLOYEES]
    salaries = warehouse[SALARIES]
    (max_emp_no,) = employees.read().agg(F.max("emp_no")).first()
    new_hires = hires.join(employees.read(), "source_key", "left_anti")
    employees.append(
        with_position(new_hires, [], "source_key").withColumns(
            {"emp_no": F.col("position") + (max_emp_no or 0), "hire_date": F.lit(start)}
        )
    )
    hired = employees.read().join(hires, "source_key", "left_semi")
    salaries.insert_absent(
        hired.select(
            "emp_no",
            F.col("hire_date").alias("from_date"),
            F.lit(OPEN_END).alias("to_date"),
            F.lit(salary).alias("salary"),
        )
    )
    hired_with_from_date = hired.withColumnRenamed("hire_date", "from_date")
    return hired_with_from_date.join(salaries.read(), ["emp_no", "from_date"]).select(
        "emp_no", "source_key", "emp_name", "salary", "from_date", "to_date"
    )


def get_employees_hired_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Return employees hired between `start_date` and `end_date`, inclusive."""
    return (
        warehouse[EMPLOYEES]
        .read()
        .filter(F.col("hire_date").between(start_date, end_date))
    )


@frees_scratch
def raise_salaries(
    warehouse: Warehouse,
    employees: DataFrame,
    effective: date,
    factor: Decimal = RAISE_MULTIPLIER,
) -> DataFrame:
    """Apply a raise for `employees` as of `effective` and return the SCD2 history with `row_action`.

    Closed and new versions are saved in a single write. Reapplying the same raise is a no-op.
    """
    new_salary = F.bround(F.col("salary") * F.lit(factor)).cast("bigint")
    salaries = warehouse[SALARIES]
    history = materialize(
        apply_scd2_changes(
            salaries.read(),
            employees.select("emp_no"),
            effective,
            {"salary": new_salary},
        )
    )
    if not history.filter(F.col("row_action") != "kept").isEmpty():
        salaries.replace(history)
    return history
