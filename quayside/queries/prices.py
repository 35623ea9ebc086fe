"""Consumer-price queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import run_concurrently
from quayside.functions.dates import month_bounds
from quayside.jobs import prices as jobs
from quayside.operators.merge import row_action
from quayside.plans import price_answers, price_reports, prices
from quayside.queries.trial import open_sandbox, drop_audit_timestamps
from quayside.scratch import materialize
from quayside.sources.landing import Landing
from quayside.streaming.prices import upsert_prices
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import record_failures
from quayside.warehouse.schemas import (
    DAILY_PRICES,
    FAILED_PRICE_REQUESTS,
    PORTAL_MAP,
    PRICE_SNAPSHOTS,
    PRODUCTS,
)
from quayside.warehouse.tables import utc_now

_RESPONSE_ROW_COLUMNS = ["response_id", "row_no", "product_id"]


def price_product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the product master, supplemented by the price history."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_products(warehouse, landing.read("price_lines"))
    return drop_audit_timestamps(warehouse[PRODUCTS])


def price_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the price history and return the daily prices."""
    _, warehouse = _load_mart_with_history(spark, data_dir)
    return warehouse[DAILY_PRICES].read().select(*prices.KEY, *prices.PRICE_COLUMNS)


def price_monthly_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, sync the landed responses and return the daily prices with each row's merge action."""
    landing, warehouse = _load_mart_with_history(spark, data_dir)
    action = row_action(utc_now())
    jobs.sync_answers(warehouse, landing.read("price_responses"))
    return (
        warehouse[DAILY_PRICES]
        .read()
        .select(*prices.KEY, *prices.PRICE_COLUMNS, action)
    )


def price_fetched_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and read back its monthly CSV snapshots of fetched rows."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.build_portal_map(warehouse, landing.read("price_responses"))
    jobs.sync_answers(warehouse, landing.read("price_responses"))
    header_to_column = {
        header: name for name, header in price_answers.SNAPSHOT_HEADERS.items()
    }
    return warehouse[PRICE_SNAPSHOTS].read().withColumnsRenamed(header_to_column)


def price_stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into an empty table and return the resulting daily prices."""
    landing, warehouse = open_sandbox(spark, data_dir)
    upsert_prices(warehouse, landing.stream("price_responses")).awaitTermination()
    return (
        warehouse[DAILY_PRICES]
        .read()
        .select(*prices.KEY, *prices.PRICE_COLUMNS, "response_id")
    )


def price_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price request's final status after retries and fallback, and record the failures."""
    landing, warehouse = open_sandbox(spark, data_dir)
    status = materialize(
        price_answers.summarize_fetch_status(_read_classified_responses(landing))
    )
    record_failures(warehouse[FAILED_PRICE_REQUESTS], status)
    return status


def price_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price observations from the landed HTML pages."""
    rows = price_answers.extract_page_rows(
        _read_classified_responses(Landing(spark, data_dir))
    )
    text_columns = ["category_name", "product_name", "unit_name"]
    return rows.select(
        *_RESPONSE_ROW_COLUMNS, "price_date", *text_columns, *prices.PRICE_COLUMNS
    )


def price_api_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price observations and their product attributes from the landed JSON documents."""
    rows = price_answers.extract_api_rows(
        _read_classified_responses(Landing(spark, data_dir))
    )
    return rows.select(
        *_RESPONSE_ROW_COLUMNS,
        *prices.ATTRIBUTE_WIDTHS,
        "price_date",
        "price_min",
        "price_max"
    )


def price_portal_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the portal catalog's types, groups and products into one mapping table."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.build_portal_map(warehouse, landing.read("price_responses"))
    return warehouse[PORTAL_MAP].read()


def price_request_plan(
    spark: SparkSession, data_dir: str, month: date = date(2026, 8, 1)
) -> DataFrame:
    """Return the products still to fetch for `month`, with their portal request parameters."""
    landing, warehouse = open_sandbox(spark, data_dir)
    responses = landing.read("price_responses")
    run_concurrently(
        spark,
        lambda: jobs.load_products(warehouse, landing.read("price_lines")),
        lambda: jobs.build_portal_map(warehouse, responses),
    )
    return jobs.plan_requests(warehouse, responses, month_bounds(month))


def price_verify_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize row counts, coverage, orphan rows and inverted price ranges in the loaded mart."""
    _, warehouse = _load_mart_with_history(spark, data_dir)
    return jobs.verify(warehouse)["summary"]


def price_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest product groups from the mart's status report."""
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_products(warehouse, landing.read("price_lines"))
    return jobs.status(warehouse)["largest groups"]


def price_latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest observations for each product."""
    return price_reports.get_latest_observations(
        *build_prices_and_products(Landing(spark, data_dir))
    )


def price_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly price index per category and group."""
    return price_reports.group_index(
        *build_prices_and_products(Landing(spark, data_dir))
    )


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per group and year."""
    return price_reports.yearly_quantiles(
        *build_prices_and_products(Landing(spark, data_dir))
    )


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily prices into validity periods with an unchanged price range."""
    lines = Landing(spark, data_dir).read("price_lines")
    return price_reports.validity_periods(prices.build_history_prices(lines))


def build_prices_and_products(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Build the daily prices and product dimension that the history load produces, without writing to the mart."""
    lines = landing.read("price_lines")
    return prices.build_history_prices(lines), materialize(
        prices.build_product_dim(lines)
    )


def _load_mart_with_history(
    spark: SparkSession, data_dir: str
) -> tuple[Landing, Warehouse]:
    landing, warehouse = open_sandbox(spark, data_dir)
    jobs.load_history(warehouse, landing.read("price_lines"))
    return landing, warehouse


def _read_classified_responses(landing: Landing) -> DataFrame:
    return price_answers.validate_responses(landing.read("price_responses"))
