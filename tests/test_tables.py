"""Tests for warehouse tables and the scratch folder."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quayside import scratch
from quayside.concurrency import run_concurrently
from quayside.filesystem import Location
from quayside.warehouse import TableSpec
from tests.support import (
    Stopped,
    count_scanned_files,
    make_df,
    sort_rows,
    collect_rows,
    stopped_before_commit_of,
)

DAILY_FACTS = TableSpec(
    "test",
    "facts",
    "day date, k int, v int",
    key=("day", "k"),
    period="day",
    daily=True,
)
MONTHLY_FACTS = replace(DAILY_FACTS, name="monthly", daily=False)
NOTES = TableSpec("test", "notes", "k int, note string", key=("k",))
JANUARY = date(2026, 1, 9)
FEBRUARY = date(2026, 2, 9)


@pytest.fixture
def facts(spark, warehouse):
    warehouse[DAILY_FACTS].replace(
        make_df(spark, DAILY_FACTS.columns, [(JANUARY, 1, None), (FEBRUARY, 1, 0)])
    )
    return warehouse[DAILY_FACTS]


def test_upsert_rewrites_only_affected_partitions_and_preserves_reader_snapshots(
    spark, facts
):
    snapshot, (january_folder, february_folder) = facts.read(), facts.folders()
    facts.upsert(make_df(spark, DAILY_FACTS.columns, [(FEBRUARY, 1, 5)]))
    assert collect_rows(facts) == [(JANUARY, 1, None), (FEBRUARY, 1, 5)]
    assert collect_rows(snapshot, "v") == [(0,), (None,)]
    assert facts.folders()[0] == january_folder
    assert facts.superseded_folders() == [february_folder]


def test_delete_drops_empty_partition_and_keeps_rows_where_predicate_is_null(facts):
    facts.delete(F.col("v") == 0)
    assert (
        collect_rows(facts)
        == collect_rows(facts.read_last_period())
        == [(JANUARY, 1, None)]
    )
    version = facts.version()
    facts.delete(F.col("v") == 0)
    assert facts.version() == version


def test_interrupted_write_leaves_table_unchanged(spark, facts):
    rows_before = collect_rows(facts)
    with stopped_before_commit_of(facts):
        facts.upsert(
            make_df(spark, DAILY_FACTS.columns, [(JANUARY, 1, 7), (FEBRUARY, 2, 7)])
        )
    assert collect_rows(facts) == rows_before


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, facts):
    def commit_conflicting_write(existing_df):
        facts.upsert(make_df(spark, DAILY_FACTS.columns, [(JANUARY, 2, 2)]))
        return existing_df

    with pytest.raises(FileExistsError):
        facts.rewrite(facts.read(), commit_conflicting_write)
    assert facts.read().count() == 3


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    target = Location(spark, str(tmp_path / "version.json"))
    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(target.create, b"%d" % writer) for writer in range(8)]
    successful_writers = [
        str(writer) for writer, future in enumerate(futures) if not future.exception()
    ]
    assert (
        successful_writers == [target.read_text()]
        and len(list(tmp_path.iterdir())) == 1
    )


def test_single_month_read_prunes_other_partitions(spark, warehouse, facts):
    warehouse[MONTHLY_FACTS].replace(facts.read())
    february_df = (
        warehouse[MONTHLY_FACTS].read().filter(F.col("day") >= date(2026, 2, 1))
    )
    assert (
        count_scanned_files(february_df)
        == count_scanned_files(facts.read_months(FEBRUARY, FEBRUARY))
        == 1
    )
    assert (
        collect_rows(february_df)
        == collect_rows(facts.read_months(FEBRUARY, FEBRUARY))
        == [(FEBRUARY, 1, 0)]
    )


def test_live_query_reads_latest_commit_and_ignores_uncommitted_writes(
    spark, warehouse
):
    table = warehouse[DAILY_FACTS]
    reader_session = spark.newSession()
    query = table.live_query()
    assert (
        reader_session.sql(query).drop("month").dtypes == table.read().dtypes
        and collect_rows(reader_session.sql(query)) == []
    )
    for value in (1, 2):
        table.upsert(make_df(spark, DAILY_FACTS.columns, [(JANUARY, 1, value)]))
    with stopped_before_commit_of(table):
        table.upsert(make_df(spark, DAILY_FACTS.columns, [(JANUARY, 1, 3)]))
    assert collect_rows(reader_session.sql(query)) == [(JANUARY, 1, 2, "2026-01")]


def test_append_with_batch_id_is_idempotent(spark, warehouse):
    for batch_id in ("a", "a", "b", None, None):
        warehouse[NOTES].append(
            make_df(spark, NOTES.columns, [(1, batch_id)]), batch_id
        )
    assert collect_rows(warehouse[NOTES], "note") == [("a",), ("b",), (None,), (None,)]
    assert warehouse[NOTES].version() == 5


def test_schema_evolution_adds_columns_and_preserves_existing_rows(spark, warehouse):
    warehouse[NOTES].replace(make_df(spark, NOTES.columns, [(1, "old")]))
    evolved_table = warehouse[
        replace(NOTES, columns="k int, region string, note string")
    ]
    assert not evolved_table.create()
    evolved_table.upsert(make_df(spark, "k int, region string", [(2, "Asia")]))
    assert collect_rows(evolved_table) == [(1, None, "old"), (2, "Asia", None)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip(spark, warehouse, file_format):
    notes = [
        "007",
        "",
        None,
        " a, b ",
        'say "hi"',
        '""',
        "one\ntwo",
        "back\\",
        '\\"',
        "#ก😀",
        "NA",
    ]
    notes += ["one\r\ntwo", "one\rtwo", "x" * 100_000]
    table = warehouse[replace(NOTES, file_format=file_format)]
    table.replace(make_df(spark, NOTES.columns, enumerate(notes)))
    assert collect_rows(table) == sort_rows(enumerate(notes))


def test_staged_files_are_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch.staged(spark, spark.range(3)) as staged_df:
        files = [Path(urlparse(uri).path) for uri in staged_df.inputFiles()]
        assert staged_df.count() == 3
    shared_folder = Path(urlparse(scratch.get_shared_folder(spark)).path)
    assert shared_folder.exists()
    assert all(
        file.is_relative_to(shared_folder) and not file.exists() for file in files
    )


def test_job_cleans_up_intermediate_tables_not_referenced_by_result(spark):
    shared_folder = Path(urlparse(scratch.get_shared_folder(spark)).path)

    @scratch.frees_scratch
    def run_job(fail):
        _, materialized_df = run_concurrently(
            spark, *(lambda: scratch.materialize(spark.range(3)),) * 2
        )
        if fail:
            raise Stopped
        return {
            "report": spark.range(1).select(materialized_df.agg(F.count("*")).scalar())
        }

    paths_before = set(shared_folder.iterdir())
    with pytest.raises(Stopped):
        run_job(fail=True)
    assert collect_rows(run_job(fail=False)["report"]) == [(3,)]
    assert len(set(shared_folder.iterdir()) - paths_before) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_commit_in_order_and_abort_after_failure(
    spark, warehouse, facts
):
    notes = warehouse[NOTES]

    def fail_after_next_step_writes():
        while not notes.superseded_folders():
            time.sleep(0.05)
        raise Stopped

    with pytest.raises(Stopped):
        run_concurrently(
            spark,
            lambda: facts.delete(F.col("v") == 0),
            fail_after_next_step_writes,
            lambda: notes.append(make_df(spark, NOTES.columns, [(1, "done")])),
        )
    assert facts.read().count() == 1
    assert collect_rows(notes) == []
