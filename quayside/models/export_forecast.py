"""Forecast the monthly export value of each commodity.

A single linear model is fitted on log values across all commodities. Its features are a commodity's
recent averages and its values for the same calendar month in previous years. Training examples use the
start of each earlier year as the forecast origin. Pooling lets thinly traded codes benefit from the
other codes' data and reduces fitting to a single aggregation.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import null_to_zero
from quayside.plans.exports import TOTAL_TYPE
from quayside.scratch import materialize

_LOOKBACK_YEARS = 5
_LEVEL_MONTHS = (3, 12, 24, 12 * _LOOKBACK_YEARS)
_SEASON_YEARS = (1, _LOOKBACK_YEARS)
# Regularization target: last year's level plus the long-run seasonal effect.
_PRIOR_WEIGHTS = [0.0, 1.0, 0.0, -1.0, 0.0, 1.0, 0.0]
# Log values are about 10, so the prior carries as much weight as one example from an actively traded code.
_RIDGE_PENALTY = 10.0**2
# Floating-point sums vary slightly with task order; rounding the weights keeps runs reproducible.
_WEIGHT_DECIMALS = 6


def forecast(facts: DataFrame, first_month: date, horizon_months: int) -> DataFrame:
    """Return forecast, actual and prior-year values for `horizon_months` (1-12) starting at `first_month`.

    Covers codes traded in the preceding twelve months and trains only on data before `first_month`.
    """
    if not 1 <= horizon_months <= 12:
        raise ValueError("A forecast covers one to twelve months.")
    series = materialize(_build_monthly_series(facts, first_month, horizon_months))
    weights = _fit_ridge(_build_examples(series, horizon_months, _training_origins()))
    log_forecast = sum(F.col("inputs")[i] * weight for i, weight in enumerate(weights))
    step = F.col("step")
    return _build_examples(series, horizon_months, F.lit([0])).select(
        "hs_11_code",
        F.add_months(F.lit(first_month), step).alias("month_date"),
        null_to_zero(F.try_element_at("values", step), TOTAL_TYPE).alias("actual_usd"),
        null_to_zero(F.try_element_at("values", step - 12), TOTAL_TYPE).alias(
            "baseline_usd"
        ),
        F.expm1(F.greatest(log_forecast, F.lit(0.0))).alias("forecast_usd"),
    )


def forecast_latest_year(facts: DataFrame) -> DataFrame:
    """Forecast the latest year up to its last available month, training on the preceding years."""
    (latest_date,) = facts.agg(
        F.coalesce(F.max("export_date"), F.current_date())
    ).first()
    return forecast(facts, date(latest_date.year, 1, 1), latest_date.month)


def _build_monthly_series(
    facts: DataFrame, first_month: date, horizon_months: int
) -> DataFrame:
    """Map each code's month offsets from `first_month` to export values. The date range bounds the map size."""
    offset = F.months_between(
        truncate_to_month("export_date"), F.lit(first_month)
    ).cast("int")
    before_horizon_end = F.col("export_date") < F.add_months(
        F.lit(first_month), horizon_months
    )
    return (
        facts.filter(before_horizon_end & (F.col("value_usd") > 0))
        .groupBy("hs_11_code", offset.alias("offset"))
        .agg(F.sum("value_usd").alias("value"))
        .groupBy("hs_11_code")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("offset", "value"))).alias(
                "values"
            )
        )
    )


def _training_origins() -> Column:
    """Return the starting month offset of each pre-forecast year that follows a year with exports."""
    next_year_starts = F.transform(
        F.map_keys("values"), lambda offset: offset - F.pmod(offset, 12) + 12
    )
    return F.filter(F.array_distinct(next_year_starts), lambda origin: origin < 0)


def _build_examples(
    series: DataFrame, horizon_months: int, origins: Column
) -> DataFrame:
    """Build one row of features (`inputs`) and `label` per code, forecast origin and horizon `step`."""
    origin, step = F.col("origin"), F.col("step")

    def log_value(offset: Column) -> Column:
        return F.log1p(null_to_zero(F.try_element_at("values", offset), "double"))

    def lag_mean(lags: Column) -> Column:
        total = F.aggregate(
            lags, F.lit(0.0), lambda acc, lag: acc + F.col("past")[lag - 1]
        )
        return total / F.size(lags)

    def seasonal_mean(shift: int, years: int) -> Column:
        first_lag = 12 - F.pmod(step + shift, 12)
        return lag_mean(F.sequence(first_lag, first_lag + 12 * (years - 1), F.lit(12)))

    lookback_offsets = F.sequence(origin - 1, origin - 12 * _LOOKBACK_YEARS)
    level_features = [
        lag_mean(F.sequence(F.lit(1), F.lit(n_months))) for n_months in _LEVEL_MONTHS
    ]
    seasonal_features = [seasonal_mean(0, years) for years in _SEASON_YEARS]
    adjacent_month_mean = (
        seasonal_mean(-1, _LOOKBACK_YEARS) + seasonal_mean(1, _LOOKBACK_YEARS)
    ) / 2
    has_recent_exports = F.exists(
        F.map_keys("values"), lambda offset: offset.between(origin - 12, origin - 1)
    )
    return (
        series.withColumn("origin", F.explode(origins))
        .filter(has_recent_exports)
        .withColumn("past", F.transform(lookback_offsets, log_value))
        .withColumn("levels", F.array(*level_features))
        .withColumn("step", F.explode(F.lit(list(range(horizon_months)))))
        .withColumn(
            "inputs",
            F.concat("levels", F.array(*seasonal_features, adjacent_month_mean)),
        )
        .withColumn("label", log_value(origin + step))
    )


def _fit_ridge(examples: DataFrame) -> list[float]:
    """Solve the ridge normal equations, regularizing toward the prior. Works with few or no examples."""
    augmented_row = F.array_append("inputs", F.col("label"))
    outer_product = F.flatten(
        F.transform("inputs", lambda x: F.transform(augmented_row, lambda y: x * y))
    )
    cell_sums = (
        examples.select(F.posexplode(outer_product).alias("cell", "product"))
        .groupBy("cell")
        .sum("product")
    )

    prior = np.array(_PRIOR_WEIGHTS)
    sums = np.zeros((len(prior), len(prior) + 1))
    for cell, total in cell_sums.collect():
        sums.flat[cell] = total
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(prior)),
        sums[:, -1] + _RIDGE_PENALTY * prior,
    )
    return weights.round(_WEIGHT_DECIMALS).tolist()
