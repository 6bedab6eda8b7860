"""Detect PM2.5 smog events by spatiotemporal clustering of high-pollution days.

Stations are bucketed into a 3D grid whose cells are small enough that all stations in a cell are within the search
radius of each other. The graph then needs only one node per cell and day, so dense areas add no extra edges.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, floor, struct

from skyledger.functions.geo import cartesian, chord_of_arc, is_located
from skyledger.functions.measures import is_kpi
from skyledger.operators.components import with_connected_component
from skyledger.operators.nearest import nearest
from skyledger.storage.scratch import materialize


def detect_smog_events(
    facts: DataFrame,
    stations: DataFrame,
    radius_km: float = 50.0,
    threshold: int = 25,
    max_value: int = 1000,
) -> DataFrame:
    """Summarise each connected component of PM2.5 exceedances, linked by nearby stations and adjacent dates."""
    cell_size = chord_of_arc(radius_km) / math.sqrt(3)
    cell_id = concat_ws(
        " ", *(floor(axis / cell_size) for axis in cartesian().values())
    )
    station_cells = stations.filter(is_located()).select(
        "station_id", "latitude", "longitude", cell_id.alias("cell")
    )
    exceedances = facts.filter(
        is_kpi("PM25")
        & (col("data_value") > threshold)
        & (col("data_value") <= max_value)
    )
    exceedances = exceedances.select("station_id", "date_", "data_value").join(
        station_cells, "station_id"
    )
    exceedances = materialize(
        exceedances.withColumn("node", concat_ws(" ", "cell", "date_"))
    )

    probes = exceedances.selectExpr(
        "latitude",
        "longitude",
        "node AS a",
        "explode(array(date_, date_add(date_, 1))) AS date_",
    )
    targets = exceedances.selectExpr(
        "latitude", "longitude", "date_", "cell", "node AS b"
    )
    edges = nearest(
        probes.distinct(), targets.distinct(), radius_km, on=["date_"], per=["cell"]
    )
    events = (
        with_connected_component(exceedances, "node", edges.select("a", "b"))
        .groupBy("component")
        .agg(
            F.min("date_").alias("first_date"),
            F.min(struct("date_", "station_id"))["station_id"].alias(
                "first_station_id"
            ),
            F.max("date_").alias("last_date"),
            count_distinct("station_id").alias("n_stations"),
            count("*").alias("n_high_days"),
            F.max("data_value").alias("peak_value"),
        )
    )
    return events.drop("component")
