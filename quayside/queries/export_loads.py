"""Queries that run load jobs against a copy of the landed export facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.jobs import catalog, export_dimensions
from quayside.jobs import exports as jobs
from quayside.operators.columns import union_all
from quayside.operators.merge import row_action, upsert
from quayside.plans import exports
from quayside.plans.trade_answers import MEASURES, filter_by_run_kind
from quayside.queries.tariff import export_target_codes, build_master_codes
from quayside.queries.trial import open_sandbox
from quayside.scratch import materialize
from quayside.sources.landing import Landing
from quayside.streaming.trade import upsert_exports
from quayside.warehouse import TableSpec, Warehouse
from quayside.warehouse.schemas import FOOD_EXPORTS, TARGET_GROUPS, TARIFF_CODES
from quayside.warehouse.tables import utc_now

_FACT_COLUMNS = [*exports.KEY, *MEASURES, "unit_code"]


def export_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the long-format history file and return the facts with each row's merge action."""
    landing, warehouse = open_export_mart(spark, data_dir)
    return _read_facts_after_job(
        jobs.load_history, warehouse, landing.read("export_history")
    )


def export_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly responses and return the facts with each row's merge action."""
    landing, warehouse = open_export_mart(spark, data_dir, TARIFF_CODES, TARGET_GROUPS)
    return _read_facts_after_job(
        jobs.load_monthly, warehouse, landing.read("trade_responses")
    )


def export_backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backfill responses and return the facts with each row's merge action."""
    landing, warehouse = open_export_mart(spark, data_dir, TARIFF_CODES)
    return _read_facts_after_job(
        jobs.backfill, warehouse, landing.read("trade_responses")
    )


def export_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize target code outcomes and stored facts for each monthly load."""
    landing = Landing(spark, data_dir)
    responses = filter_by_run_kind(landing.read("trade_responses"), "monthly")
    targets = materialize(export_target_codes(spark, data_dir))
    request_results, loaded = exports.monthly_load(responses, targets)
    outcomes = materialize(
        exports.summarize_monthly_outcomes(responses, request_results, loaded)
    )
    months = outcomes.withColumnRenamed("period_date", "export_date")
    existing_facts = landing.read("export_facts").join(
        months, "export_date", "left_semi"
    )
    return exports.build_scorecard(
        outcomes, targets, upsert(existing_facts, loaded, exports.KEY)
    )


def export_auto_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the scheduled monthly load until no published data remains and return the runs."""
    landing, warehouse = open_export_mart(spark, data_dir, TARIFF_CODES, TARGET_GROUPS)
    return jobs.catch_up(warehouse, landing.read("trade_responses"))["runs"]


def export_retry_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retry outcome and recovered row counts for each failed export request."""
    landing, warehouse = open_export_mart(spark, data_dir)
    return jobs.retry_failed(warehouse, landing.read("trade_responses"))


def export_zero_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete facts with zero quantity and value and return the remaining rows."""
    _, warehouse = open_export_mart(spark, data_dir)
    jobs.delete_zero_facts(warehouse)
    return (
        warehouse[FOOD_EXPORTS]
        .read()
        .select(*_FACT_COLUMNS, "created_at", "updated_at")
    )


def export_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every refresh step and return the facts with the last load that supplied each row."""
    landing, warehouse = open_export_mart(spark, data_dir, TARGET_GROUPS)
    export_dimensions.build_tariff(warehouse, landing.read("tariff_revisions"))
    jobs.refresh(
        warehouse, landing.read("trade_responses"), landing.read("export_history")
    )
    return (
        warehouse[FOOD_EXPORTS]
        .read()
        .select(*_FACT_COLUMNS, "last_load")
        .fillna({"last_load": "stored"})
    )


def export_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read view totals from a new session after each stage: publishing, a monthly load and deactivating tapioca."""
    landing, warehouse = open_export_mart(spark, data_dir, TARIFF_CODES, TARGET_GROUPS)
    other_writer = Warehouse(spark, warehouse.root.path)
    new_groups = landing.read("target_groups").withColumn(
        "is_active", (F.col("group_key") != "tapioca").cast("int")
    )
    stages = (
        lambda: catalog.publish_views(warehouse),
        lambda: jobs.load_monthly(other_writer, landing.read("trade_responses")),
        lambda: export_dimensions.upsert_groups(other_writer, new_groups),
    )
    stage_totals = []
    for stage_no, stage in enumerate(stages, 1):
        stage()
        reader_session = spark.newSession()
        catalog.attach_views(reader_session, warehouse.root.path, [catalog.REPORTING])
        totals = catalog.get_reporting_totals(reader_session).select(
            F.lit(stage_no).alias("stage_no"), "*"
        )
        stage_totals.append(materialize(totals, spark))
    return union_all(stage_totals)


def export_stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all export responses into an empty table and return the resulting facts."""
    landing, warehouse = open_sandbox(spark, data_dir)
    upsert_exports(warehouse, landing.stream("trade_responses")).awaitTermination()
    return warehouse[FOOD_EXPORTS].read().select(*_FACT_COLUMNS, "response_id")


def open_export_mart(
    spark: SparkSession, data_dir: str, *dimensions: TableSpec
) -> tuple[Landing, Warehouse]:
    """Open a sandbox warehouse seeded with the landed facts and the requested `dimensions`."""
    landing, warehouse = open_sandbox(spark, data_dir)
    loaders = {
        FOOD_EXPORTS: lambda: warehouse[FOOD_EXPORTS].replace(
            landing.read("export_facts")
        ),
        TARIFF_CODES: lambda: warehouse[TARIFF_CODES].replace(
            build_master_codes(landing)
        ),
        TARGET_GROUPS: lambda: export_dimensions.upsert_groups(
            warehouse, landing.read("target_groups")
        ),
    }
    run_concurrently(spark, *(loaders[spec] for spec in (FOOD_EXPORTS, *dimensions)))
    return landing, warehouse


def _read_facts_after_job(
    job: Callable[[Warehouse, DataFrame], object],
    warehouse: Warehouse,
    source: DataFrame,
) -> DataFrame:
    action = row_action(utc_now())
    job(warehouse, source)
    return warehouse[FOOD_EXPORTS].read().select(*_FACT_COLUMNS, action)
