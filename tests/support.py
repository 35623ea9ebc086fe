"""Helpers for building small test inputs and comparing results."""

import csv
import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.landing import SCHEMAS
from quayside.warehouse import Table


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from `rows`. `schema` is a DDL string or the name of a landing table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def write_csv(path, rows, encoding="utf-8"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator="\n").writerows(rows)
    return str(path)


def parse_csv_sequentially(lines, num_columns):
    """Parse CSV using the fewest lines per record. Return records and rejected lines, numbered from line 2."""
    field_pattern = '(?:"(?:[^"]|"")*+"|[^",\\n]*+)'
    record_pattern = re.compile(",".join([field_pattern] * num_columns))
    records = []
    rejected = []
    start = 0
    while start < len(lines):
        end = start + 1
        while end < len(lines) and "".join(lines[start:end]).count('"') % 2:
            end += 1
        if record_pattern.fullmatch(text := "\n".join(lines[start:end])):
            records.append(
                (
                    start + 2,
                    end - start,
                    *(value or None for value in next(csv.reader([text]))),
                )
            )
            start = end
        else:
            rejected.append((start + 2, lines[start]))
            start += 1
    return records, rejected


def count_scanned_files(df):
    """Execute `df` and return the number of files read. It must be a plain scan that has not run yet."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    return plan.collectLeaves().apply(0).metrics().apply("numFiles").value()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    jvm_sc, stages = spark.sparkContext._jsc.sc(), []
    first_job = jvm_sc.dagScheduler().numTotalJobs()
    yield stages
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job, jvm_sc.dagScheduler().numTotalJobs()),
    )
    stages += map(
        jvm_sc.statusStore().lastStageAttempt,
        sorted({stage for job in jobs for stage in job.stageIds}),
    )


def sort_rows(rows):
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def collect_rows(source, *columns):
    """Collect a DataFrame or warehouse table as tuples, sorted for comparison."""
    df = source.read() if isinstance(source, Table) else source
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def evaluate(spark, column_fn, texts):
    """Apply a column function to `texts` and return a dict mapping each input to its result."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def assert_same_rows(actual, expected):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_same_value, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def _same_value(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit_of(table):
    """Abort the enclosed job after it writes data files for `table` but before it commits them."""

    def fail_commit(*_):
        raise Stopped("Stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(table, "_commit", fail_commit)
        yield
