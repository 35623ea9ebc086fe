"""CLI command handlers. Each reads its inputs, calls one job and returns that job's report, if any."""

from argparse import Namespace
from collections import defaultdict
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import month_bounds
from quayside.jobs import (
    Report,
    analyses,
    catalog,
    customs,
    export_dimensions,
    exports,
    fx,
    imports,
    prices,
    raw_csv,
    staff,
    upkeep,
    work_list,
)
from quayside.plans.customs_catalog import build_file_inventory, find_header_errors
from quayside.plans.exports import BACKFILL_YEARS, backfill_plan
from quayside.plans.imports import PERIOD as IMPORT_PERIOD
from quayside.plans.product_groups import build_standard_groups
from quayside.plans.tariff import FOOD_CHAPTERS, PRODUCE_CHAPTERS
from quayside.sources.csv_files import write_csv
from quayside.sources.customs_folder import CustomsDownloads
from quayside.sources.landing import read_landed, stream_landed
from quayside.sources.raw_files import land_csv, read_typed_csv
from quayside.streaming.customs import restate_facts
from quayside.streaming.fx import upsert_rate_files
from quayside.streaming.prices import upsert_prices
from quayside.streaming.trade import upsert_exports, watch_health
from quayside.warehouse import Warehouse, schemas

Command = Callable[[Warehouse, Namespace], Report | DataFrame | None]
COMMAND_REGISTRY: dict[str, dict[str, tuple[Command, dict[str, Any]]]] = defaultdict(
    dict
)


def register_command(
    group: str, name: str, /, **options: dict[str, Any]
) -> Callable[[Command], Command]:
    """Register a command handler along with the `add_argument` settings for each of its options."""

    def decorator(handler: Command) -> Command:
        COMMAND_REGISTRY[group][name] = (handler, options)
        return handler

    return decorator


def month(text: str) -> date:
    """Parse a YYYY-MM string into the first day of that month."""
    return datetime.strptime(text, "%Y-%m").date()


PATH_OPTION = {"required": True, "metavar": "PATH"}
OPTIONAL_PATH_OPTION = {"metavar": "PATH"}
DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
MONTH_OPTION = {"type": month, "metavar": "YYYY-MM"}
FORMAT_OPTION = {
    "choices": ("json", "parquet"),
    "default": "json",
    "help": "of the landed files",
}
INTERVAL_OPTION = {
    "help": "keep polling, such as '5 minutes'; by default stop once caught up"
}
RESPONSE_OPTIONS = {"answers": PATH_OPTION, "format": FORMAT_OPTION}
PRICE_REQUEST_OPTIONS = {
    "month": MONTH_OPTION,
    "from_date": DATE_OPTION,
    "to_date": DATE_OPTION,
    "products": {"help": "only these ids, separated by commas"},
    "retry_failed": {
        "nargs": "?",
        "const": "",
        "metavar": "CSV",
        "help": "only failed products",
    },
}


@register_command("warehouse", "init")
def initialise(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Create any missing tables and views."""
    return upkeep.initialise(warehouse)


@register_command("warehouse", "publish")
def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the SQL views and print the scripts that register them in any Spark SQL session."""
    print(*catalog.publish_views(warehouse), sep="\n")


@register_command(
    "warehouse",
    "months",
    month={**MONTH_OPTION, "required": True},
    to_month=MONTH_OPTION,
)
def report_months(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Summarise each fact table for a month or a range of months."""
    return upkeep.build_period_report(warehouse, args.month, args.to_month).orderBy(
        "month_date", "fact_table"
    )


@register_command("warehouse", "land", file=PATH_OPTION, output=PATH_OPTION)
def land_raw_file(warehouse: Warehouse, args: Namespace) -> Report:
    """Land any CSV file as numbered text records and quarantine malformed lines."""
    return raw_csv.land_file(Warehouse(warehouse.spark, args.output), args.file)


@register_command("warehouse", "quality")
def check_quality(warehouse: Warehouse, args: Namespace) -> Report:
    """Run integrity checks on all marts."""
    return upkeep.check_quality(warehouse)


@register_command(
    "warehouse", "sql", query={"required": True}, output=OPTIONAL_PATH_OPTION
)
def run_sql(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run a Spark SQL query against the tables (named <mart>_<table>) and the group views."""
    catalog.publish_views(warehouse)
    catalog.attach_views(warehouse.spark, warehouse.root.path)
    catalog.register_text_tables(warehouse)
    return _return_or_write(warehouse.spark.sql(args.query), args)


@register_command(
    "warehouse",
    "analyse",
    name={"required": True, "choices": analyses.ANALYSES_BY_NAME},
    output=OPTIONAL_PATH_OPTION,
)
def analyse(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Run an analysis, check or model over the stored tables."""
    return _return_or_write(analyses.run(warehouse, args.name), args)


@register_command("warehouse", "compact")
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact small files in the log and list tables, and print the directories that can now be expired."""
    print(*upkeep.compact(warehouse), sep="\n")


@register_command("fx", "history", history=PATH_OPTION, recent=PATH_OPTION)
def load_rate_history(warehouse: Warehouse, args: Namespace) -> None:
    """Load the historical (long-format) and recent (wide-format) exchange-rate files."""
    fx.load_history_files(warehouse, args.history, args.recent)


@register_command("fx", "monthly", file=PATH_OPTION)
def load_monthly_rates(warehouse: Warehouse, args: Namespace) -> Report:
    """Load a monthly exchange-rate file."""
    return fx.load_monthly_file(warehouse, args.file)


@register_command("fx", "stream", folder=PATH_OPTION, interval=INTERVAL_OPTION)
def stream_rates(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert rates from monthly files as they arrive in a directory."""
    upsert_rate_files(warehouse, args.folder, args.interval).awaitTermination()


@register_command("fx", "verify")
def verify_rates(warehouse: Warehouse, args: Namespace) -> Report:
    """Report table sizes, coverage and the latest rates."""
    return fx.verify(warehouse)


@register_command("prices", "history", history=PATH_OPTION, master=OPTIONAL_PATH_OPTION)
def load_price_history(warehouse: Warehouse, args: Namespace) -> None:
    """Load the price history and the product master."""
    prices.load_history_files(warehouse, args.history, args.master)


@register_command("prices", "map", **RESPONSE_OPTIONS)
def build_portal_map(warehouse: Warehouse, args: Namespace) -> None:
    """Build the product mapping from landed catalogue listings."""
    prices.build_portal_map(
        warehouse, _read_responses(warehouse, args, "price_responses")
    )


@register_command(
    "prices",
    "plan",
    **RESPONSE_OPTIONS,
    **PRICE_REQUEST_OPTIONS,
    output=OPTIONAL_PATH_OPTION,
)
def plan_price_requests(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """List the products not yet fetched, defaulting to the current month."""
    responses = _read_responses(warehouse, args, "price_responses")
    plan = prices.plan_requests(
        warehouse, responses, *_parse_price_request_args(warehouse, args)
    )
    return _return_or_write(plan, args)


@register_command("prices", "sync", **RESPONSE_OPTIONS, **PRICE_REQUEST_OPTIONS)
def sync_prices(warehouse: Warehouse, args: Namespace) -> None:
    """Load landed pages and fallback responses, defaulting to the current month."""
    responses = _read_responses(warehouse, args, "price_responses")
    prices.sync_answers(
        warehouse, responses, *_parse_price_request_args(warehouse, args)
    )


@register_command("prices", "stream", **RESPONSE_OPTIONS, interval=INTERVAL_OPTION)
def stream_prices(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert prices from responses as they land."""
    responses = _stream_responses(warehouse, args, "price_responses")
    upsert_prices(warehouse, responses, args.interval).awaitTermination()


@register_command("prices", "verify")
def verify_prices(warehouse: Warehouse, args: Namespace) -> Report:
    """Report table sizes, integrity checks and the latest prices."""
    return prices.verify(warehouse)


@register_command("prices", "status")
def price_status(warehouse: Warehouse, args: Namespace) -> Report:
    """Report totals, the largest groups and the latest loads."""
    return prices.status(warehouse)


@register_command("customs", "inventory", raw=PATH_OPTION)
def list_customs_files(warehouse: Warehouse, args: Namespace) -> Report:
    """List the downloaded files with their checksums, and report invalid headers."""
    downloads = CustomsDownloads(warehouse.spark, args.raw)
    files, lines = downloads.landed(downloads.files, downloads.files)
    return {
        "files": build_file_inventory(files, lines),
        "header problems": find_header_errors(files),
    }


@register_command("customs", "ingest", raw=PATH_OPTION)
def ingest_customs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load all downloaded files not yet recorded in the ingestion log."""
    return customs.ingest_folder(warehouse, args.raw).orderBy(F.desc("file_id"))


@register_command(
    "customs",
    "sync",
    raw=PATH_OPTION,
    years={"type": int, "default": customs.ROLLING_YEARS},
)
def sync_customs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load new and restated files within a rolling window of recent years."""
    return customs.sync_folder(warehouse, args.raw, date.today().year, args.years)


@register_command(
    "customs",
    "stream",
    files=PATH_OPTION,
    lines=PATH_OPTION,
    format=FORMAT_OPTION,
    interval=INTERVAL_OPTION,
)
def stream_customs(warehouse: Warehouse, args: Namespace) -> None:
    """Load the lines of catalogued files as they land."""
    files = read_landed(warehouse.spark, args.files, "customs_files", args.format)
    lines = stream_landed(warehouse.spark, args.lines, "customs_lines", args.format)
    restate_facts(warehouse, files, lines, args.interval).awaitTermination()


@register_command("customs", "countries", sheet=PATH_OPTION)
def load_countries(warehouse: Warehouse, args: Namespace) -> None:
    """Load the country master from a CSV file."""
    customs.load_countries(
        warehouse, raw_csv.ingest_master_file(warehouse, args.sheet, "country_sheet")
    )


@register_command("customs", "tariff", master=PATH_OPTION)
def rebuild_customs_tariff(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Rebuild the tariff dimension from the master file and the traded codes."""
    return customs.rebuild_codes(
        warehouse, raw_csv.ingest_master_file(warehouse, args.master, "tariff_master")
    )


@register_command("customs", "verify")
def verify_customs(warehouse: Warehouse, args: Namespace) -> Report:
    """Report dimension sizes, fact totals and the top exports."""
    return customs.verify(warehouse)


@register_command("customs", "status")
def customs_status(warehouse: Warehouse, args: Namespace) -> Report:
    """Summarise the ingestion log."""
    return customs.status(warehouse)


@register_command("exports", "tariff", **RESPONSE_OPTIONS)
def build_export_tariff(warehouse: Warehouse, args: Namespace) -> None:
    """Build the tariff dimension from the landed entries of all revisions."""
    export_dimensions.build_tariff(
        warehouse, _read_responses(warehouse, args, "tariff_revisions")
    )


@register_command("exports", "tariff-csv", master=PATH_OPTION)
def load_export_tariff(warehouse: Warehouse, args: Namespace) -> None:
    """Load the tariff dimension from an existing master CSV."""
    export_dimensions.load_tariff_csv(warehouse, args.master)


@register_command("exports", "countries")
def sync_countries(warehouse: Warehouse, args: Namespace) -> None:
    """Sync the country dimension from the customs mart."""
    export_dimensions.sync_countries(warehouse)


@register_command("exports", "groups", file=OPTIONAL_PATH_OPTION)
def configure_groups(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert product groups from a CSV file, defaulting to the standard groups."""
    spark = warehouse.spark
    groups = (
        land_csv(spark, args.file, "target_groups").whole()
        if args.file
        else build_standard_groups(spark)
    )
    export_dimensions.upsert_groups(warehouse, groups)


@register_command("exports", "history", file=PATH_OPTION)
def load_export_history(warehouse: Warehouse, args: Namespace) -> Report:
    """Load the long-format export history file."""
    return exports.load_history_file(warehouse, args.file)


@register_command(
    "exports", "monthly", **RESPONSE_OPTIONS, month={**MONTH_OPTION, "required": True}
)
def load_export_month(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load one month of responses and score the load."""
    return exports.load_monthly(
        warehouse, _read_responses(warehouse, args, "trade_responses"), args.month
    )


@register_command("exports", "catch-up", **RESPONSE_OPTIONS)
def catch_up(warehouse: Warehouse, args: Namespace) -> Report:
    """Incrementally load the months after the latest stored month; intended for scheduled runs."""
    return exports.catch_up(
        warehouse, _read_responses(warehouse, args, "trade_responses")
    )


BACKFILL_OPTIONS = {
    "years": {"nargs": "+", "type": int, "default": BACKFILL_YEARS},
    "months": {"nargs": "+", "type": int, "default": range(1, 13)},
    "chapters": {"nargs": "+", "default": FOOD_CHAPTERS},
}


@register_command(
    "exports",
    "plan",
    **RESPONSE_OPTIONS,
    **BACKFILL_OPTIONS,
    output=OPTIONAL_PATH_OPTION,
)
def plan_backfill(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """List the pending requests for a backfill."""
    tariff_codes = warehouse[schemas.TARIFF_CODES].read()
    responses = _read_responses(warehouse, args, "trade_responses")
    plan = backfill_plan(
        tariff_codes, responses, args.years, args.months, args.chapters
    )
    return _return_or_write(plan, args)


@register_command("exports", "backfill", **RESPONSE_OPTIONS, **BACKFILL_OPTIONS)
def backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill past months, including their year-to-date figures."""
    responses = _read_responses(warehouse, args, "trade_responses")
    exports.backfill(warehouse, responses, args.years, args.months, args.chapters)


@register_command("exports", "retry", **RESPONSE_OPTIONS)
def retry_failed(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Load the data recovered by retries of failed requests."""
    return exports.retry_failed(
        warehouse, _read_responses(warehouse, args, "trade_responses")
    )


@register_command("exports", "refresh", **RESPONSE_OPTIONS, history=PATH_OPTION)
def refresh_exports(warehouse: Warehouse, args: Namespace) -> Report:
    """Run the monthly load, backfill, retry, history and cleanup steps in order, or resume an interrupted run."""
    return exports.refresh(
        warehouse, _read_responses(warehouse, args, "trade_responses"), args.history
    )


@register_command("exports", "stream", **RESPONSE_OPTIONS, interval=INTERVAL_OPTION)
def stream_exports(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert exports from responses as they land."""
    responses = _stream_responses(warehouse, args, "trade_responses")
    upsert_exports(warehouse, responses, args.interval).awaitTermination()


@register_command("exports", "health", **RESPONSE_OPTIONS, interval=INTERVAL_OPTION)
def watch_service(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Track hourly failure metrics for the trade service and list the alerts."""
    responses = _stream_responses(warehouse, args, "trade_responses")
    watch_health(warehouse, responses, args.interval).awaitTermination()
    return warehouse[schemas.FETCH_HEALTH].read().filter("is_alert")


@register_command("exports", "clean")
def delete_zero_facts(warehouse: Warehouse, args: Namespace) -> Report:
    """Delete fact rows with zero trade."""
    return exports.delete_zero_facts(warehouse)


@register_command(
    "exports",
    "dataset",
    output=PATH_OPTION,
    chapters={"nargs": "+", "default": PRODUCE_CHAPTERS},
)
def export_chapters(warehouse: Warehouse, args: Namespace) -> None:
    """Export the selected chapters to a new directory as one sorted CSV dataset with descriptions."""
    exports.export_chapters(warehouse, args.output, args.chapters)


@register_command("exports", "verify")
def verify_exports(warehouse: Warehouse, args: Namespace) -> Report:
    """Report the tariff's shape, the stored months, open failures with their tally, and the latest loads."""
    return exports.verify(warehouse)


@register_command(
    "imports",
    "extract",
    **RESPONSE_OPTIONS,
    country_master=PATH_OPTION,
    tariff_master=PATH_OPTION,
    output=PATH_OPTION,
    chapters={"nargs": "+", "default": PRODUCE_CHAPTERS},
    period={**MONTH_OPTION, "nargs": 2, "default": IMPORT_PERIOD},
)
def extract_imports(warehouse: Warehouse, args: Namespace) -> None:
    """Append newly landed import responses to the flat CSV dataset and print its directories."""
    output_warehouse = Warehouse(warehouse.spark, args.output)
    master_tables = imports.read_masters(
        warehouse.spark, args.country_master, args.tariff_master
    )
    responses = _read_responses(warehouse, args, "trade_responses")
    imports.extract(
        output_warehouse, responses, *master_tables, args.chapters, tuple(args.period)
    )
    print(*output_warehouse[schemas.IMPORT_ROWS].folders(), sep="\n")


@register_command("requests", "record", **RESPONSE_OPTIONS)
def record_attempts(warehouse: Warehouse, args: Namespace) -> None:
    """Record which newly landed export and import responses were successful."""
    exports.record_attempts(
        warehouse, _read_responses(warehouse, args, "trade_responses")
    )


@register_command(
    "requests", "list", output=PATH_OPTION, kind={"choices": work_list.WORK_KINDS}
)
def list_requests(warehouse: Warehouse, args: Namespace) -> None:
    """Write the fetcher's pending requests as CSV and print the output directory."""
    output_warehouse = Warehouse(warehouse.spark, args.output)
    work_list.write(warehouse, output_warehouse, args.kind)
    print(*output_warehouse[schemas.WORK_LIST].folders(), sep="\n")


@register_command(
    "staff",
    "hire",
    file=PATH_OPTION,
    start={**DATE_OPTION, "required": True},
    salary={"type": int},
)
def hire(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Add new hires from a CSV file with source_key and emp_name columns."""
    hires = read_typed_csv(
        warehouse.spark, args.file, "source_key bigint, emp_name string"
    )
    return staff.hire(
        warehouse, hires, args.start, args.salary or staff.STARTING_SALARY
    )


@register_command(
    "staff",
    "raise",
    hired={**DATE_OPTION, "nargs": 2, "required": True},
    effective={**DATE_OPTION, "required": True},
    factor={"type": Decimal, "default": staff.RAISE_MULTIPLIER},
)
def raise_salaries(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Raise the salaries of employees hired between two dates."""
    employees = staff.get_employees_hired_between(warehouse, *args.hired)
    salary_history = staff.raise_salaries(
        warehouse, employees, args.effective, args.factor
    )
    return salary_history.filter(F.col("row_action") == "opened")


def _read_responses(
    warehouse: Warehouse, args: Namespace, table_name: str
) -> DataFrame:
    return read_landed(warehouse.spark, args.answers, table_name, args.format)


def _stream_responses(
    warehouse: Warehouse, args: Namespace, table_name: str
) -> DataFrame:
    return stream_landed(warehouse.spark, args.answers, table_name, args.format)


def _return_or_write(df: DataFrame, args: Namespace) -> DataFrame | None:
    if not args.output:
        return df
    write_csv(df, args.output)
    return None


def _parse_price_request_args(
    warehouse: Warehouse, args: Namespace
) -> tuple[tuple[date, date], DataFrame | None]:
    month_start, month_end = month_bounds(args.month or args.from_date or date.today())
    products = None
    if args.products:
        product_ids = [(product_id.strip(),) for product_id in args.products.split(",")]
        products = warehouse.spark.createDataFrame(product_ids, "product_id string")
    elif args.retry_failed:
        products = read_typed_csv(
            warehouse.spark, args.retry_failed, "product_id string"
        )
    elif args.retry_failed is not None:
        products = warehouse[schemas.FAILED_PRICE_REQUESTS].read()
    return (args.from_date or month_start, args.to_date or month_end), products
