"""Climate zones: stations clustered by their monthly temperature profiles."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    size,
    struct,
    when,
)

from skyledger.functions.measures import is_kpi, is_plausible_temperature
from skyledger.storage.scratch import materialize

_MONTHS = range(12)
_SEED = 1763
_MAX_ITERATIONS = 100


class Zones(NamedTuple):
    """The zone assigned to each station, and the size and mean profile of each zone."""

    stations: DataFrame
    profiles: DataFrame


def build_temperature_profiles(facts: DataFrame) -> DataFrame:
    """Compute the mean daily maximum per calendar month for stations with data in all twelve months."""
    return (
        facts.filter(is_kpi("TMAX") & is_plausible_temperature())
        .groupBy("station_id", F.month("date_").alias("month"))
        .agg(expr("double(avg(data_value)) AS mean"))
        .groupBy("station_id")
        .agg(expr("sort_array(collect_list(struct(month, mean))).mean AS profile"))
        .filter(size("profile") == len(_MONTHS))
    )


def cluster_climate_zones(profiles: DataFrame, n_zones: int = 5) -> Zones:
    """Cluster stations into ``n_zones`` non-empty zones with k-means, or one per distinct profile if there are fewer."""
    profiles = materialize(profiles)
    distinct_profiles = [
        row.profile for row in profiles.select("profile").distinct().take(n_zones + 1)
    ]
    if len(distinct_profiles) > n_zones:
        assignments = _cluster(profiles, n_zones)
    else:
        zone_profiles = lit(sorted(distinct_profiles)).cast("array<array<double>>")
        assignments = profiles.withColumn(
            "zone", (array_position(zone_profiles, col("profile")) - 1).cast("int")
        )
    centroids = _compute_centroids(assignments)
    stations = _with_centroid_distance(assignments, centroids).selectExpr(
        "station_id",
        "zone",
        f"aggregate(profile, 0D, (total, mean) -> total + mean) / {len(_MONTHS)} AS annual_mean",
        "centre_distance",
    )
    return Zones(stations, centroids)


def fill_empty_zones(assignments: DataFrame, n_zones: int) -> DataFrame:
    """Fill each empty zone by reassigning the profile that is farthest from its current centroid."""
    for zone in set(range(n_zones)).difference(
        row.zone for row in assignments.select("zone").distinct().collect()
    ):
        distances = _with_centroid_distance(
            assignments, _compute_centroids(assignments)
        )
        farthest_profile = distances.agg(
            max_by("profile", struct("centre_distance", "station_id"))
        ).first()[0]
        assignments = assignments.withColumn(
            "zone",
            when(col("profile") == lit(farthest_profile), zone).otherwise(col("zone")),
        )
    return assignments


def _cluster(profiles: DataFrame, n_zones: int) -> DataFrame:
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    model = KMeans(
        k=n_zones, seed=_SEED, maxIter=_MAX_ITERATIONS, predictionCol="zone"
    ).fit(features_df)
    return fill_empty_zones(model.transform(features_df).drop("features"), n_zones)


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    monthly_means = ", ".join(f"avg(profile[{month}])" for month in _MONTHS)
    return assignments.groupBy("zone").agg(
        count("*").alias("n_stations"), expr(f"array({monthly_means}) AS mean_profile")
    )


def _with_centroid_distance(assignments: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the Euclidean distance to the zone centroid. Centroids are safe to broadcast at one row per zone."""
    squared_diffs = "zip_with(profile, mean_profile, (own, mean) -> pow(own - mean, 2))"
    distance = expr(
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square))"
    )
    return assignments.join(broadcast(centroids), "zone").withColumn(
        "centre_distance", distance
    )
