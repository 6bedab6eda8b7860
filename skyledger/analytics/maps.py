"""Spatial aggregations of facts, within a radius of a point or on a one-degree grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, struct

from skyledger.functions.dates import month_start
from skyledger.functions.geo import degree_cell, distance_km_to, is_located
from skyledger.functions.measures import (
    double_mean,
    has_value,
    is_kpi,
    is_plausible_temperature,
)
from skyledger.model import KPI, SERIES
from skyledger.operators.frames import broadcast_if_few_rows

_CELL_KEY = ("cell_lat", "cell_lon")
_NEIGHBOUR_OFFSETS = ((1, 0), (-1, 0), (0, 1), (0, -1))


def aggregate_nearby_stations(
    facts: DataFrame,
    stations: DataFrame,
    latitude: float,
    longitude: float,
    radius_km: float,
) -> DataFrame:
    """Compute daily KPI statistics over stations within ``radius_km`` of a point, plus the nearest station's value."""
    nearby_stations = (
        stations.filter(is_located())
        .select("station_id", distance_km_to(latitude, longitude).alias("distance_km"))
        .filter(col("distance_km") <= radius_km)
    )
    nearest_reading = F.min(struct("distance_km", "station_id", "data_value"))
    return (
        facts.filter(has_value())
        .join(broadcast_if_few_rows(nearby_stations), "station_id")
        .groupBy("date_", *KPI)
        .agg(
            count("*").alias("n_stations"),
            double_mean("data_value").alias("mean_value"),
            expr("min(double(data_value)) AS min_value"),
            expr("max(double(data_value)) AS max_value"),
            nearest_reading["station_id"].alias("nearest_station_id"),
            nearest_reading["data_value"].cast("double").alias("nearest_value"),
        )
    )


def compute_monthly_grid(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute monthly means per grid cell, weighting stations equally regardless of reporting frequency."""
    monthly_means = (
        facts.filter(has_value())
        .groupBy(*SERIES, month_start("date_").alias("month"))
        .agg(
            count("*").alias("n_values"),
            double_mean("data_value").alias("station_mean"),
        )
    )
    return (
        monthly_means.join(
            stations.filter(is_located()).select("station_id", *degree_cell()),
            "station_id",
        )
        .groupBy(*_CELL_KEY, "month", *KPI)
        .agg(
            count("*").alias("n_stations"),
            F.sum("n_values").alias("n_values"),
            avg("station_mean").alias("mean_value"),
        )
    )


def fill_temperature_grid(
    facts: DataFrame, stations: DataFrame, reach_cells: int = 5
) -> DataFrame:
    """Build monthly mean TMAX grids, iteratively filling empty cells up to ``reach_cells`` steps from a measured cell."""
    measured_cells = compute_monthly_grid(
        facts.filter(is_kpi("TMAX") & is_plausible_temperature()), stations
    )
    grid = measured_cells.selectExpr(
        "month", *_CELL_KEY, "mean_value AS tmax_c", "0 AS fill_round"
    )
    # A monthly grid has at most 64,800 cells, so all fill rounds can run in its partition without another shuffle.
    grid = grid.repartition("month")
    for fill_round in range(1, reach_cells + 1):
        grid = _fill_next_ring(grid, fill_round)
    return grid


def _fill_next_ring(grid: DataFrame, fill_round: int) -> DataFrame:
    """Fill empty cells with the mean of their populated neighbours.

    Only cells from the previous round can border an empty cell, so only they propagate to their four neighbours.
    """
    self_offset = "struct(0 AS north, 0 AS east)"
    offsets = ", ".join(
        f"struct({north} AS north, {east} AS east)"
        for north, east in _NEIGHBOUR_OFFSETS
    )
    exploded = grid.selectExpr(
        "*",
        f"inline(if(fill_round = {fill_round - 1}, array({self_offset}, {offsets}), array({self_offset})))",
    )
    candidates = exploded.selectExpr(
        "month",
        "cell_lat + north AS cell_lat",
        "pmod(cell_lon + east + 180, 360) - 180 AS cell_lon",
        "tmax_c",
        f"if(north = 0 AND east = 0, fill_round, {fill_round}) AS fill_round",
    )
    return (
        candidates.filter("cell_lat BETWEEN -90 AND 89")
        .groupBy("month", *_CELL_KEY)
        .agg(
            expr(
                f"coalesce(max(tmax_c) FILTER (WHERE fill_round < {fill_round}), avg(tmax_c)) AS tmax_c"
            ),
            F.min("fill_round").alias("fill_round"),
        )
    )
