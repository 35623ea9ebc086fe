"""Cluster commodities by export seasonality."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import truncate_to_month
from quayside.functions.numbers import null_to_zero, safe_divide
from quayside.scratch import materialize

_SEED = 7
_PROFILES_PER_TASK = 500_000
_CENTRE_DECIMALS = 9


def season_segments(
    facts: DataFrame, segments: int = 4, min_months: int = 24
) -> DataFrame:
    """Return the seasonal peak and k-means segment of each code traded in at least `min_months` months."""
    profiles = materialize(
        build_seasonal_profiles(facts).filter(F.col("active_months") >= min_months)
    )
    return profiles.select(
        "hs_11_code",
        "active_months",
        "peak_month",
        F.array_max("shares").alias("peak_share"),
        _nearest_centre_index(_fit_cluster_centres(profiles, segments)).alias(
            "segment_no"
        ),
    )


def build_seasonal_profiles(facts: DataFrame) -> DataFrame:
    """Compute each code's `shares` of total USD export value across the twelve calendar months."""
    value = F.col("value_usd")
    monthly_totals = [
        null_to_zero(F.sum(F.when(F.month("month") == month, value)), "decimal(38,4)")
        for month in range(1, 13)
    ]
    return (
        facts.filter(value > 0)
        .groupBy("hs_11_code", truncate_to_month("export_date").alias("month"))
        .agg(F.sum(value).alias("value_usd"))
        .groupBy("hs_11_code")
        .agg(
            F.count("*").alias("active_months"),
            F.sum(value).alias("total"),
            F.array(*monthly_totals).alias("sums"),
        )
        .select(
            "hs_11_code",
            "active_months",
            F.array_position("sums", F.array_max("sums"))
            .cast("int")
            .alias("peak_month"),
            F.transform(
                "sums", lambda month_total: safe_divide(month_total, F.col("total"))
            ).alias("shares"),
        )
    )


def _fit_cluster_centres(profiles: DataFrame, segments: int) -> list[list[float]]:
    """Fit k-means and return the cluster centres sorted by peak month."""
    n_profiles = profiles.count()
    if not n_profiles:
        return []
    # K-means initialization depends on partitioning and row order, so both must be deterministic.
    features = (
        profiles.repartition(math.ceil(n_profiles / _PROFILES_PER_TASK), "hs_11_code")
        .sortWithinPartitions("hs_11_code")
        .select(array_to_vector("shares").alias("features"))
    )
    # The block solver fails when there are fewer distinct profiles than segments.
    model = KMeans(k=segments, seed=_SEED, solver="row").fit(features)
    centres = [
        centre.round(_CENTRE_DECIMALS).tolist() for centre in model.clusterCenters()
    ]
    return sorted(centres, key=lambda centre: (centre.index(max(centre)), centre))


def _nearest_centre_index(centres: list[list[float]]) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        squared_diffs = F.zip_with(
            "shares", F.lit(centre), lambda share, mean: (share - mean) ** 2
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    distances = F.array(*map(squared_distance, centres)).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
