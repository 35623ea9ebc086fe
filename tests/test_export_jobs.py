"""Tests for export fact loading, cleanup and serving, and the import extract. All trade data is synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quayside.jobs import catalog, customs, export_dimensions, exports, imports, upkeep
from quayside.scratch import materialize
from quayside.warehouse import Warehouse, schemas
from quayside.warehouse.audit import record_failures
from tests.answers import make_trade_response
from tests.support import (
    make_df,
    collect_rows,
    stages_run,
    stopped_before_commit_of,
    write_csv,
)

ONION, MANGO = "07031000000", "08045000000"
PAST = date(2016, 1, 1)
AUGUST = date(2026, 8, 1)
SEPTEMBER = date(2026, 9, 1)
TEXT_NEEDING_QUOTES = 'Onions, "red"\nor white'
FACT_COLUMNS = ("hs_11_code", "country_code", "quantity", "acc_quantity")


@pytest.fixture
def mart(spark, warehouse):
    entries = [
        (
            2 * index + offset,
            revision,
            11,
            code.lstrip("0"),
            None,
            "หอม",
            TEXT_NEEDING_QUOTES,
            "KGM",
            None,
        )
        for index, code in enumerate((ONION, MANGO))
        for offset, revision in enumerate((2012, 2022))
    ]
    export_dimensions.build_tariff(
        warehouse, make_df(spark, "tariff_revisions", entries)
    )
    return warehouse


def answers(spark, *rows):
    return make_df(
        spark, "trade_responses", [make_trade_response(*row) for row in rows]
    )


def collect_log_entries(mart, dataset):
    log_df = mart[schemas.EXPORT_LOG].read().filter(f"dataset_name = '{dataset}'")
    return collect_rows(log_df, "period_start", "total_rows", "status")


def test_tariff_loaded_from_master_csv_matches_tariff_built_from_revisions(
    spark, mart, tmp_path
):
    csv_mart = Warehouse(spark, str(tmp_path / "other"))
    export_dimensions.load_tariff_csv(
        csv_mart, *mart[schemas.TARIFF_MASTER_CSV].folders()
    )
    columns = mart[schemas.TARIFF_MASTER_CSV].schema.names
    original, reloaded = (
        collect_rows(source[schemas.TARIFF_CODES], *columns)
        for source in (mart, csv_mart)
    )
    assert reloaded == original and reloaded[0][:3] == (
        ONION,
        "หอม",
        TEXT_NEEDING_QUOTES,
    )


def test_late_arriving_codes_inherit_descriptions_from_master_csv(
    spark, warehouse, tmp_path
):
    master_rows = [
        ["hs_11_code", "hs_4_code", "hs_4_description_en"],
        [ONION, "703", "Onions and leeks"],
    ]
    export_dimensions.load_tariff_csv(
        warehouse, write_csv(tmp_path / "master.csv", master_rows)
    )
    traded_codes_df = make_df(
        spark, "hs_11_code string, source_rows int", [("07039000000", 1)]
    )
    added_codes_df = export_dimensions.add_late_arriving_codes(
        warehouse, traded_codes_df
    )
    assert collect_rows(added_codes_df, "hs_11_description_en") == [
        ("Onions and leeks",)
    ]


def test_backfill_resumes_after_interruption_and_retry_clears_failure(spark, mart):
    responses = [
        (1, "backfill", PAST, ONION, {"US": 5}),
        (2, "backfill", PAST, MANGO, {}, 503),
    ]
    facts = mart[schemas.FOOD_EXPORTS]
    failures = mart[schemas.FAILED_EXPORT_REQUESTS]
    completed = mart[schemas.COMPLETED_EXPORT_REQUESTS]
    with stopped_before_commit_of(facts):
        exports.backfill(mart, answers(spark, *responses))
    assert collect_rows(completed) == []

    exports.backfill(
        mart, answers(spark, *responses), years=[2016], months=[1], chapters=[7, 8]
    )
    assert collect_rows(facts, *FACT_COLUMNS) == [(ONION, "US", 5, 10)]
    assert collect_rows(mart[schemas.EXPORT_COUNTRIES], "country_name") == [("US",)]
    assert collect_rows(failures, "hs_11_code", "error_msg") == [(MANGO, "HTTP 503")]
    assert collect_log_entries(mart, "backfill") == [(PAST, 1, "PARTIAL")]

    version = facts.version()
    responses.append((3, "backfill", PAST, ONION, {}, 500))
    exports.backfill(mart, answers(spark, *responses))
    assert facts.version() == version
    assert collect_rows(failures, "hs_11_code") == [(MANGO,)]

    exports.retry_failed(
        mart, answers(spark, *responses, (4, "retry", PAST, MANGO, {"JP": 0}))
    )
    assert collect_rows(facts, *FACT_COLUMNS) == [
        (ONION, "US", 5, 10),
        (MANGO, "JP", 0, 0),
    ]
    assert collect_rows(completed, "hs_11_code") == [(ONION,), (MANGO,)]
    assert collect_rows(failures) == []


def test_catch_up_resumes_from_stored_facts_and_stops_at_unpublished_month(spark, mart):
    responses_df = answers(
        spark,
        (1, "monthly", AUGUST, ONION, {"US": 5, "JP": 0}),
        (2, "monthly", SEPTEMBER, ONION, {"US": 6}),
        (3, "monthly", SEPTEMBER, MANGO, {}, 429),
        (4, "monthly", date(2026, 11, 1), ONION, {"US": 7}),
    )
    exports.load_monthly(mart, responses_df, AUGUST)
    (august_folder,) = mart[schemas.FOOD_EXPORTS].folders()
    runs_df = exports.catch_up(mart, responses_df)["runs"]
    assert collect_rows(
        runs_df, "run_no", "period_date", "status", "fact_rows_after"
    ) == [
        (1, SEPTEMBER, "PARTIAL", 2),
        (2, date(2026, 10, 1), "NOT_PUBLISHED", 2),
    ]
    assert collect_rows(mart[schemas.FOOD_EXPORTS], *FACT_COLUMNS) == [
        (ONION, "US", 5, 0),
        (ONION, "US", 6, 0),
    ]
    assert august_folder in mart[schemas.FOOD_EXPORTS].folders()
    assert collect_log_entries(mart, "monthly_load") == [
        (AUGUST, 1, "SUCCESS"),
        (SEPTEMBER, 1, "PARTIAL"),
    ]


def test_backfill_overwrites_fact_from_newer_monthly_response(spark, mart):
    responses_df = answers(
        spark,
        (1, "backfill", AUGUST, ONION, {"US": 5}),
        (2, "monthly", AUGUST, ONION, {"US": 6}),
    )
    exports.load_monthly(mart, responses_df)
    exports.backfill(mart, responses_df)
    assert collect_rows(mart[schemas.FOOD_EXPORTS], *FACT_COLUMNS, "last_load") == [
        (ONION, "US", 5, 10, "backfill")
    ]


def test_monthly_rerun_does_not_reopen_failures_and_empty_month_writes_nothing(
    spark, mart
):
    failed_responses = [
        (1, "monthly", AUGUST, ONION, {}, 503),
        (2, "monthly", AUGUST, MANGO, {}, 503),
    ]
    responses_df = answers(
        spark, *failed_responses, (3, "retry", AUGUST, ONION, {"US": 5})
    )
    failures = mart[schemas.FAILED_EXPORT_REQUESTS]
    exports.retry_failed(mart, responses_df)
    exports.load_monthly(mart, responses_df, AUGUST)
    assert collect_rows(failures, "hs_11_code") == [(MANGO,)]

    versions_before = [mart[spec].version() for spec in schemas.EXPORTS]
    exports.load_monthly(mart, responses_df, SEPTEMBER)
    assert [mart[spec].version() for spec in schemas.EXPORTS] == versions_before


def test_catch_up_writes_missing_log_entry_after_interruption(spark, mart):
    responses_df = answers(spark, (1, "monthly", AUGUST, ONION, {"US": 5}))
    with stopped_before_commit_of(mart[schemas.EXPORT_LOG]):
        exports.catch_up(mart, responses_df)
    exports.catch_up(mart, responses_df)
    assert collect_log_entries(mart, "monthly_load") == [(AUGUST, 1, "SUCCESS")]


def test_interrupted_refresh_resumes_and_reports_only_unresolved_failures(spark, mart):
    responses_df = answers(
        spark,
        (1, "backfill", AUGUST, ONION, {"US": 5, "JP": 0}),
        (2, "monthly", AUGUST, ONION, {"US": 6, "JP": 1}),
        (3, "monthly", AUGUST, MANGO, {"US": 7}),
        (4, "backfill", AUGUST, MANGO, {}, 500),
        (5, "backfill", PAST, MANGO, {}, 503),
    )
    history_df = make_df(
        spark, "export_history", [("FR", ONION, "quantity", "2", "2026-08-01")]
    )
    with stopped_before_commit_of(mart[schemas.COMPLETED_EXPORT_REQUESTS]):
        exports.refresh(mart, responses_df, history_df)
    report = exports.refresh(mart, responses_df, history_df)
    assert collect_rows(mart[schemas.FOOD_EXPORTS], *FACT_COLUMNS, "last_load") == [
        (ONION, "FR", 2, 0, "history"),
        (ONION, "US", 5, 10, "backfill"),
        (MANGO, "US", 7, 0, "monthly"),
    ]
    assert collect_log_entries(mart, "monthly_load") == [(AUGUST, 3, "SUCCESS")]
    assert set(collect_log_entries(mart, "backfill")) == {
        (PAST, 0, "PARTIAL"),
        (AUGUST, 2, "PARTIAL"),
    }
    assert collect_rows(report["open failures"]) == [(PAST, MANGO, "HTTP 503")]
    assert collect_rows(report["failure tally"]) == [
        ("month", "2016-01", 1, 1),
        ("reason", "HTTP 503", 1, 1),
    ]


def test_history_load_keeps_tiny_values_and_reports_sum_overflow(spark, mart):
    values = [
        ("US", "1e-30"),
        ("JP", "9e13"),
        ("JP", "9e13"),
        ("FR", "-1e-30"),
        ("DE", "0e39"),
    ]
    history_rows = [
        (country, ONION, "quantity", value, "2026-08-01") for country, value in values
    ]
    exports.load_history(mart, make_df(spark, "export_history", history_rows))
    assert collect_rows(mart[schemas.FOOD_EXPORTS], "country_code") == [
        ("JP",),
        ("US",),
    ]
    assert (1, "PARTIAL") in collect_rows(
        mart[schemas.EXPORT_LOG], "overflowed_sums", "status"
    )


def test_history_load_adds_missing_codes_and_cleanup_counts_deleted_rows(spark, mart):
    exports.backfill(
        mart, answers(spark, (1, "backfill", AUGUST, ONION, {"US": 5, "JP": 0}))
    )
    history_rows = [
        (" us", code, "Quantity", "2", "2026-08-01")
        for code in (ONION, ONION, "7039000000")
    ]
    report = exports.load_history(mart, make_df(spark, "export_history", history_rows))
    assert collect_rows(report["added codes"], "hs_11_code") == [("07039000000",)]
    assert mart[schemas.TARIFF_CODES].read().count() == 3

    cleanup_summary_df = exports.delete_zero_facts(mart)["deleted"]
    assert collect_rows(cleanup_summary_df, "rows_before", "rows_deleted") == [(3, 1)]
    assert collect_log_entries(mart, "zero_cleanup") == [(AUGUST, 1, "SUCCESS")]
    remaining = collect_rows(mart[schemas.FOOD_EXPORTS], *FACT_COLUMNS)
    assert remaining == [(ONION, "US", 4, 10), ("07039000000", "US", 2, 0)]


def count_input_scans(row_count, stages):
    return sum(stage.inputRecords() for stage in stages) // row_count


def test_history_load_scans_facts_twice_and_cleanup_scans_table_once(spark, mart):
    history_rows = [
        (f"C{i}", ONION, "quantity", "2", "2026-08-01") for i in range(1000)
    ]
    with stages_run(spark) as load_stages:
        exports.load_history(mart, make_df(spark, "export_history", history_rows))
    with stages_run(spark) as cleanup_stages:
        exports.delete_zero_facts(mart)
    assert (
        count_input_scans(1000, load_stages),
        count_input_scans(1000, cleanup_stages),
    ) == (2, 1)


def test_backfill_finds_months_without_extra_scan_and_skips_partitions_without_new_facts(
    spark, mart
):
    exports.load_history(
        mart,
        make_df(
            spark, "export_history", [("US", ONION, "quantity", "2", "2026-08-01")]
        ),
    )
    (august_folder,) = mart[schemas.FOOD_EXPORTS].folders()
    countries = {f"C{i}": 1 for i in range(1000)}
    responses_df = answers(
        spark,
        (1, "backfill", PAST, ONION, countries),
        (2, "backfill", AUGUST, ONION, {}),
    )
    with stages_run(spark) as stages:
        exports.backfill(mart, responses_df)
    assert count_input_scans(1000, stages) == 2
    assert august_folder in mart[schemas.FOOD_EXPORTS].folders()


def test_refresh_scans_responses_once_and_handles_duplicates_and_null_keys(spark, mart):
    duplicates = 2 * [
        (1, "monthly", AUGUST, ONION, {"US": 6}),
        (2, "backfill", PAST, ONION, {"FR": 5, "": 1}),
    ]
    retried = [
        (3, "backfill", PAST, MANGO, {}, 503),
        (4, "retry", PAST, MANGO, {"JP": 7}),
    ]
    null_key_rows = [
        (5, None, PAST, ONION, {"DE": 1}),
        (6, "backfill", PAST, None, {"DE": 1}),
    ]
    import_rows = [
        (response_id, "import", PAST, ONION, {"DE": 1})
        for response_id in range(10, 2010)
    ]
    responses_df = materialize(
        answers(spark, *duplicates, *retried, *null_key_rows, *import_rows).coalesce(1)
    )
    with stages_run(spark) as stages:
        report = exports.refresh(
            mart, responses_df, make_df(spark, "export_history", [])
        )
    assert set(
        collect_rows(mart[schemas.FOOD_EXPORTS], *FACT_COLUMNS, "last_load")
    ) == {
        (ONION, "US", 6, 0, "monthly"),
        (ONION, "FR", 5, 10, "backfill"),
        (MANGO, "JP", 7, 14, "retry"),
    }
    assert collect_rows(mart[schemas.EXPORT_COUNTRIES], "country_code") == [
        ("FR",),
        ("JP",),
    ]
    assert collect_rows(report["open failures"]) == []
    assert count_input_scans(2000, stages) == 1


def test_record_failures_computes_result_once_and_matches_null_keys(spark, warehouse):
    failures = warehouse[schemas.FAILED_EXPORT_REQUESTS]
    failures.append(
        make_df(
            spark,
            failures.spec.columns,
            [(None, "1", "HTTP 500"), (PAST, None, "HTTP 429")],
        )
    )
    outcomes_df = spark.range(1000).select(
        F.lit(None).cast("date").alias("period_date"),
        F.col("id").cast("string").alias("hs_11_code"),
        F.when(F.col("id") == 0, "FAILED").otherwise("OK").alias("status"),
        F.lit("HTTP 503").alias("error_msg"),
    )
    with stages_run(spark) as stages:
        record_failures(failures, outcomes_df)
    assert set(collect_rows(failures)) == {
        (None, "0", "HTTP 503"),
        (PAST, None, "HTTP 429"),
    }
    assert count_input_scans(1000, stages) == 2


def test_history_load_and_cleanup_handle_empty_null_key_and_duplicate_rows(spark, mart):
    null_key_rows = [
        (None, ONION, "quantity", "2", "2026-08-01"),
        ("US", None, "quantity", "2", "2026-08-01"),
        (None,) * 5,
    ]
    exports.load_history(mart, make_df(spark, "export_history", null_key_rows))
    assert collect_rows(exports.delete_zero_facts(mart)["deleted"]) == [
        (0, None, None, 0)
    ]
    assert (
        collect_log_entries(mart, "history_load")
        == collect_log_entries(mart, "zero_cleanup")
        == [(None, 0, "SUCCESS")]
    )

    values = [("1e-30", "2026-07-01"), ("2", "2026-08-01"), ("1e-30", "2026-09-01")]
    duplicates = 2 * [("US", "07039000000", "quantity", *value) for value in values]
    report = exports.load_history(
        mart, make_df(spark, "export_history", null_key_rows + duplicates)
    )
    assert collect_rows(report["added codes"], "history_rows") == [(6,)]
    assert (date(2026, 7, 1), 3, "SUCCESS") in collect_log_entries(mart, "history_load")
    _, august_folder, _ = mart[schemas.FOOD_EXPORTS].folders()
    assert collect_rows(exports.delete_zero_facts(mart)["deleted"]) == [
        (3, date(2026, 7, 1), SEPTEMBER, 2)
    ]
    assert mart[schemas.FOOD_EXPORTS].folders() == [august_folder]


def test_export_chapters_writes_sorted_plain_csv(spark, mart, tmp_path):
    countries = dict.fromkeys(["US", "NA", "JP"], 1)
    responses = [
        (1, "backfill", AUGUST, ONION, countries),
        (2, "backfill", PAST, ONION, {"US": 1}),
    ]
    exports.backfill(
        mart, answers(spark, *responses, (3, "backfill", PAST, MANGO, countries))
    )
    exports.export_chapters(mart, str(tmp_path / "dataset"), chapters=[7])
    rows = []
    for part_file in sorted((tmp_path / "dataset").glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    assert [(row["Date"], row["country_code"]) for row in rows] == [
        ("2016-01-01", "US"),
        *(("2026-08-01", country) for country in ("JP", "NA", "US")),
    ]
    assert {(row["hs_11_code"], row["hs_11_description_en"]) for row in rows} == {
        (ONION, TEXT_NEEDING_QUOTES)
    }


def test_published_views_reflect_external_writes_in_new_session_and_initialise_preserves_rows(
    spark, mart
):
    def upsert_target_groups(is_active):
        groups = [
            (ONION, "tapioca", "Tapioca", is_active),
            (ONION, "other", "Other", 1),
        ]
        export_dimensions.upsert_groups(
            Warehouse(spark, mart.root.path), make_df(spark, "target_groups", groups)
        )

    exports.load_monthly(mart, answers(spark, (1, "monthly", AUGUST, ONION, {"US": 5})))
    tables_df = upkeep.initialise(mart)
    assert tables_df.count() == len(schemas.ALL_MARTS)
    assert collect_rows(
        tables_df.filter("table_name = 'fact_food_export'"), "was_created", "row_count"
    ) == [(False, 1)]
    reader_session = spark.newSession()
    script_paths = catalog.publish_views(mart)
    catalog.attach_views(reader_session, mart.root.path, [catalog.REPORTING])
    upsert_target_groups(is_active=1)
    assert [
        reader_session.table(view).count()
        for view in ("all_target_groups", "_tapioca_group")
    ] == [2, 1]
    upsert_target_groups(is_active=0)
    assert [
        reader_session.table(view).count()
        for view in ("all_target_groups", "_tapioca_group")
    ] == [1, 0]
    assert reader_session.table("_all_target_groups").columns[:3] == [
        "Date",
        "year",
        "month",
    ]
    assert catalog.publish_views(mart) == script_paths and all(
        path.endswith("/0001.sql") for path in script_paths
    )


def test_restarted_import_extract_does_not_lose_or_duplicate_rows(
    spark, mart, tmp_path
):
    country_rows = [{"line_id": 1, "alpha_2": "NA", "iso_name": "Namibia"}]
    customs.load_countries(mart, make_df(spark, "country_sheet", country_rows))
    export_dimensions.sync_countries(mart)
    masters = imports.read_masters(
        spark,
        *mart[schemas.COUNTRY_MASTER_CSV].folders(),
        *mart[schemas.TARIFF_MASTER_CSV].folders(),
    )
    output = Warehouse(spark, str(tmp_path / "extract"))
    responses = [
        (1, "import", PAST, ONION, {"NA": 1, "ZZ": 2}),
        (2, "import", PAST, MANGO, {}, 503),
    ]
    with stopped_before_commit_of(output[schemas.COMPLETED_IMPORT_REQUESTS]):
        imports.extract(output, answers(spark, *responses), *masters)
    imports.extract(output, answers(spark, *responses), *masters)
    imports.extract(output, answers(spark, *responses), *masters, chapters=[7])
    (folder,) = output[schemas.FAILED_IMPORT_REQUESTS].folders()
    assert MANGO in "".join(
        part_file.read_text() for part_file in Path(folder).glob("*.json")
    )

    responses += [
        (3, "import", PAST, MANGO, {"NA": 3}),
        (4, "import", PAST, ONION, {"NA": 9}),
    ]
    imports.extract(output, answers(spark, *responses), *masters)
    assert collect_rows(
        output[schemas.IMPORT_ROWS], "quantity", "hs_2_code", "country_name"
    ) == [
        (1, "07", "Namibia"),
        (2, "07", ""),
        (3, "08", "Namibia"),
    ]
    assert collect_rows(output[schemas.FAILED_IMPORT_REQUESTS]) == []
