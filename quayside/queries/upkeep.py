"""Queries that span all marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.concurrency import run_concurrently
from quayside.jobs import customs, exports, fx, prices, upkeep, work_list
from quayside.plans import countries, quality
from quayside.queries.customs import build_country_facts_and_codes, read_files_and_lines
from quayside.queries.export_loads import open_export_mart
from quayside.queries.fx import build_rates_and_currencies
from quayside.queries.prices import build_prices_and_products
from quayside.queries.tariff import build_master_codes
from quayside.queries.trial import open_sandbox
from quayside.scratch import materialize, create_scratch_folder
from quayside.sources.landing import Landing
from quayside.warehouse import Warehouse, schemas


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a warehouse that contains only the export facts and list all its tables."""
    _, warehouse = open_export_mart(spark, data_dir)
    return upkeep.initialise(warehouse)


def warehouse_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history of the seven fact tables and report coverage for June to August 2026."""
    landing, warehouse = open_sandbox(spark, data_dir)
    run_concurrently(
        spark,
        lambda: warehouse[schemas.FOOD_EXPORTS].replace(landing.read("export_facts")),
        lambda: fx.load_history(warehouse, landing.read("fx_lines")),
        lambda: prices.load_history(warehouse, landing.read("price_lines")),
        lambda: customs.ingest(warehouse, *read_files_and_lines(landing)),
    )
    fx.load_monthly(warehouse, landing.read("fx_lines"))
    return upkeep.build_period_report(warehouse, date(2026, 6, 1), date(2026, 8, 1))


def trade_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly responses and record all attempts, then write and read back the fetcher's work list."""
    landing, warehouse = open_export_mart(
        spark, data_dir, schemas.TARIFF_CODES, schemas.TARGET_GROUPS
    )
    responses = landing.read("trade_responses")
    output = Warehouse(spark, create_scratch_folder(spark).path)
    run_concurrently(
        spark,
        lambda: exports.record_attempts(warehouse, responses),
        lambda: exports.load_monthly(warehouse, responses),
    )
    work_list.write(warehouse, output)
    return output[schemas.WORK_LIST].read()


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for all four marts on the rows their loads would write."""
    landing = Landing(spark, data_dir)
    (
        (rates, currencies),
        (prices, products),
        (trade_facts, customs_codes),
        export_codes,
    ) = run_concurrently(
        spark,
        lambda: build_rates_and_currencies(landing),
        lambda: build_prices_and_products(landing),
        lambda: build_country_facts_and_codes(landing),
        lambda: materialize(build_master_codes(landing).select("hs_11_code")),
    )
    tables = {
        schemas.RATES: rates,
        schemas.CURRENCIES: currencies,
        schemas.DAILY_PRICES: prices,
        schemas.PRODUCTS: products,
        schemas.TRADE_FACTS_BY_BREAKDOWN["country"]: trade_facts,
        schemas.CUSTOMS_CODES: customs_codes,
        schemas.CUSTOMS_COUNTRIES: countries.build_master_countries(
            landing.read("country_sheet")
        ),
        schemas.FOOD_EXPORTS: landing.read("export_facts"),
        schemas.TARIFF_CODES: export_codes,
    }
    return quality.run_all_checks(tables.__getitem__)


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input lines of the three history loads by outcome (loaded or rejection reason)."""
    landing = Landing(spark, data_dir)
    return quality.summarize_line_outcomes(
        *map(landing.read, ("fx_lines", "price_lines", "export_history"))
    )
