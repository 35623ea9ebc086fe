"""Jobs for the consumer price mart."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.concurrency import run_concurrently
from quayside.filesystem import Location
from quayside.functions.dates import truncate_to_month
from quayside.jobs import Report
from quayside.jobs.raw_csv import set_aside
from quayside.operators.attempts import (
    RESPONSE_ROW_ORDER,
    has_failed,
    select_responses_to_process,
    with_default_response_metadata,
)
from quayside.operators.columns import conform_to_schema, union_all
from quayside.operators.digests import compute_landed_digests
from quayside.plans import price_answers, price_reports, prices
from quayside.plans.price_answers import REQUEST_KEY
from quayside.scratch import frees_scratch, materialize
from quayside.sources.raw_files import land_csv
from quayside.warehouse import Warehouse
from quayside.warehouse.audit import (
    AuditLogger,
    get_latest_entries,
    load_status,
    record_failures,
)
from quayside.warehouse.loading import load_facts
from quayside.warehouse.schemas import (
    DAILY_PRICES,
    FAILED_PRICE_REQUESTS,
    FETCHED_PRICES,
    FINISHED_PRICE_REQUESTS,
    PORTAL_MAP,
    PRICE_LOG,
    PRICE_SNAPSHOTS,
    PRICES,
    PRODUCTS,
)


def load_products(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the product dimension from master and history rows. Nulls never overwrite existing values."""
    warehouse[PRODUCTS].upsert(prices.build_product_dim(lines), keep_known=True)


@frees_scratch
def load_history(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load the landed product master and daily price history, and log a digest of the history lines."""
    digest = compute_landed_digests(lines.filter(F.col("file_kind") == "history"), [])
    _load_history(
        warehouse, lines, lambda: digest.first().file_hash, file_or_source="price_lines"
    )


@frees_scratch
def load_history_files(
    warehouse: Warehouse, history: str, master: str | None = None
) -> None:
    """Load the history CSV file and optional master file, and log the history file's SHA-256."""
    paths = {"history": history, "master": master}
    files = [
        land_csv(warehouse.spark, path, "price_lines", kind)
        for kind, path in paths.items()
        if path
    ]
    _load_history(
        warehouse,
        union_all(file.rows for file in files),
        Location(warehouse.spark, history).sha256,
        file_or_source=history,
        rejected_lines=set_aside(warehouse, *files),
    )


@frees_scratch
def build_portal_map(warehouse: Warehouse, responses: DataFrame) -> None:
    """Write the catalogue's product map as JSON."""
    warehouse[PORTAL_MAP].replace(price_answers.portal_map(responses))


def plan_requests(
    warehouse: Warehouse,
    responses: DataFrame,
    period: tuple[date, date],
    products: DataFrame | None = None,
) -> DataFrame:
    """Plan requests for stored products not yet fetched for `period`, or for all `products` if given."""
    return price_answers.request_plan(
        (
            warehouse[PRODUCTS].read()
            if products is None
            else products.select("product_id").distinct()
        ),
        warehouse[PORTAL_MAP].read(),
        price_answers.summarize_fetch_status(
            price_answers.validate_responses(_filter_to_period(responses, period))
        ),
        *period,
        resume=products is None,
    )


@frees_scratch
def sync_answers(
    warehouse: Warehouse,
    responses: DataFrame,
    period: tuple[date, date] | None = None,
    products: DataFrame | None = None,
) -> None:
    """Load the latest successful response to each request within `period`. Each body is read once.

    Requests completed by an earlier run are skipped unless they have a new response or their product
    is in `products`. If given, `products` (a product list or the failure file) limits the run to those products.
    """
    audit = AuditLogger(warehouse[PRICE_LOG], "monthly_sync")
    finished_table = warehouse[FINISHED_PRICE_REQUESTS]
    selected_responses = _filter_to_period(responses, period).withColumn(
        "product_id", F.col("subject_id")
    )
    if products is None:
        selected_responses = select_responses_to_process(
            selected_responses, finished_table.read(), REQUEST_KEY
        )
    else:
        selected_responses = selected_responses.join(
            products, "product_id", "left_semi"
        )
    validated = materialize(price_answers.validate_responses(selected_responses))
    fetch_status = materialize(
        price_answers.summarize_fetch_status(
            validated, F.max("response_id").alias("last_response_id")
        )
    )
    succeeded = fetch_status.filter(~has_failed())
    fetched = materialize(
        price_answers.extract_fetched_rows(
            validated.join(succeeded, "response_id", "left_semi")
        )
    )

    def merge_fetched_rows(existing: DataFrame) -> DataFrame:
        requests = succeeded.withColumnRenamed("product_id", "requested_id")
        unchanged = existing.join(
            requests, ["requested_id", "from_date", "to_date"], "left_anti"
        )
        return unchanged.union(conform_to_schema(fetched, existing.schema))

    affected_month_rows = merge_fetched_rows(
        warehouse[FETCHED_PRICES].read_periods(succeeded)
    )
    load_stats, failure_count, *_ = run_concurrently(
        warehouse.spark,
        lambda: load_facts(
            warehouse[DAILY_PRICES],
            price_answers.build_daily_prices(fetched),
            version=RESPONSE_ROW_ORDER,
        ),
        lambda: fetch_status.filter(has_failed()).count(),
        lambda: warehouse[FETCHED_PRICES].rewrite(succeeded, merge_fetched_rows),
        lambda: _overwrite_snapshots(warehouse, succeeded, affected_month_rows),
        lambda: record_failures(warehouse[FAILED_PRICE_REQUESTS], fetch_status),
        lambda: finished_table.upsert(succeeded),
    )
    audit.record(
        file_or_source="price_responses",
        status=load_status(failure_count),
        **load_stats,
    )


def verify(warehouse: Warehouse) -> Report:
    """Report the mart's row counts, integrity checks and latest observations."""
    facts = warehouse[DAILY_PRICES].read()
    products = warehouse[PRODUCTS].read()
    return {
        "summary": price_reports.build_verification_summary(facts, products),
        "latest observations": price_reports.get_latest_observations(facts, products),
    }


def status(warehouse: Warehouse) -> Report:
    """Report the mart's totals, largest product groups and latest loads."""
    products = warehouse[PRODUCTS].read()
    return {
        "totals": price_reports.compute_totals(
            warehouse[DAILY_PRICES].read(), products
        ),
        "largest groups": price_reports.rank_largest_groups(products),
        "latest loads": get_latest_entries(warehouse[PRICE_LOG]),
    }


def _load_history(
    warehouse: Warehouse,
    lines: DataFrame,
    compute_checksum: Callable[[], str],
    **audit_fields: str | int
) -> None:
    audit = AuditLogger(warehouse[PRICE_LOG], "history_load")
    warehouse.create(PRICES)
    _, load_stats, file_hash = run_concurrently(
        warehouse.spark,
        lambda: load_products(warehouse, lines),
        lambda: load_facts(
            warehouse[DAILY_PRICES],
            with_default_response_metadata(prices.build_history_prices(lines)),
        ),
        compute_checksum,
    )
    audit.record(file_hash=file_hash, **load_stats, **audit_fields)


def _overwrite_snapshots(
    warehouse: Warehouse, requests: DataFrame, fetched: DataFrame
) -> None:
    """Overwrite the CSV snapshots for the months in `requests` with the `fetched` rows."""
    snapshot_rows = price_answers.build_snapshot_rows(
        fetched, warehouse[PORTAL_MAP].read()
    )
    csv_rows = snapshot_rows.withColumnsRenamed(price_answers.SNAPSHOT_HEADERS)
    warehouse[PRICE_SNAPSHOTS].rewrite(
        requests.select(truncate_to_month("from_date").alias("snapshot_month")),
        lambda _: csv_rows,
    )


def _filter_to_period(
    responses: DataFrame, period: tuple[date, date] | None
) -> DataFrame:
    if period is None:
        return responses
    return responses.filter(
        (F.col("from_date") >= period[0]) & (F.col("to_date") <= period[1])
    )
