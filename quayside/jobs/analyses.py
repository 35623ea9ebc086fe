"""Registry of analyses, checks and models, with the input tables of each."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.chapter_suggestion import check_new_codes
from quayside.models.export_forecast import forecast_latest_year
from quayside.models.season_segments import season_segments
from quayside.operators.columns import union_all
from quayside.plans import (
    customs_reports,
    export_checks,
    export_reports,
    fx_reports,
    price_reports,
)
from quayside.scratch import frees_scratch
from quayside.warehouse import TableSpec, Warehouse
from quayside.warehouse.schemas import (
    CURRENCIES,
    CUSTOMS_COUNTRIES,
    DAILY_PRICES,
    FOOD_EXPORTS,
    PRODUCTS,
    RATES,
    TARGET_GROUPS,
    TARIFF_CODES,
    TARIFF_LEVELS,
    TRADE_FACTS_BY_BREAKDOWN,
)


def _reconcile_breakdowns(*facts: DataFrame) -> DataFrame:
    tagged_facts = (
        df.withColumn("breakdown", F.lit(name))
        for name, df in zip(TRADE_FACTS_BY_BREAKDOWN, facts)
    )
    return customs_reports.reconcile_breakdowns(union_all(tagged_facts))


def _compute_group_growth(facts: DataFrame, groups: DataFrame) -> DataFrame:
    return export_reports.compute_group_growth(
        export_reports.join_product_groups(facts, groups)
    )


def _find_implied_rate_mismatches(
    facts: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    mid_rates = fx_reports.monthly_mid_rates(rates, currencies)
    return export_checks.find_implied_rate_mismatches(facts, mid_rates)


ANALYSES_BY_NAME: dict[str, tuple[Callable[..., DataFrame], list[TableSpec]]] = {
    "mid-rates": (fx_reports.monthly_mid_rates, [RATES, CURRENCIES]),
    "calendar-rates": (fx_reports.calendar_rates, [RATES, CURRENCIES]),
    "price-index": (price_reports.group_index, [DAILY_PRICES, PRODUCTS]),
    "price-periods": (price_reports.validity_periods, [DAILY_PRICES]),
    "price-quantiles": (price_reports.yearly_quantiles, [DAILY_PRICES, PRODUCTS]),
    "trade-balance": (
        customs_reports.trade_balance,
        [TRADE_FACTS_BY_BREAKDOWN["country"], CUSTOMS_COUNTRIES],
    ),
    "breakdown-gaps": (_reconcile_breakdowns, [*TRADE_FACTS_BY_BREAKDOWN.values()]),
    "tariff-rollup": (export_reports.hierarchy_rollup, [FOOD_EXPORTS, TARIFF_LEVELS]),
    "group-growth": (_compute_group_growth, [FOOD_EXPORTS, TARGET_GROUPS]),
    "market-concentration": (export_reports.market_concentration, [FOOD_EXPORTS]),
    "year-to-date-gaps": (export_checks.year_to_date_mismatches, [FOOD_EXPORTS]),
    "implied-rates": (_find_implied_rate_mismatches, [FOOD_EXPORTS, RATES, CURRENCIES]),
    "unit-value-outliers": (export_checks.unit_value_outliers, [FOOD_EXPORTS]),
    "customs-gaps": (
        export_checks.customs_reconciliation,
        [FOOD_EXPORTS, TRADE_FACTS_BY_BREAKDOWN["country"]],
    ),
    "forecast": (forecast_latest_year, [FOOD_EXPORTS]),
    "season-segments": (season_segments, [FOOD_EXPORTS]),
    "chapter-suggestions": (check_new_codes, [TARIFF_CODES]),
}


@frees_scratch
def run(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named analysis on the warehouse tables."""
    analysis, input_specs = ANALYSES_BY_NAME[name]
    return analysis(*(warehouse[spec].read() for spec in input_specs))
