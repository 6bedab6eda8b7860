"""Station entity resolution and change history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    floor,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from skyledger.feeds import air
from skyledger.feeds.weather_dimensions import (
    STATION_DETAIL_COLUMNS,
    parse_station_records,
)
from skyledger.functions.geo import cartesian, chord_of_arc, is_located
from skyledger.functions.text import number_or_null
from skyledger.operators.components import with_connected_component
from skyledger.operators.frames import broadcast_if_small
from skyledger.operators.groups import (
    group_distinct_count,
    group_min,
    group_count,
    with_group_aggregates,
)
from skyledger.operators.keys import first_per_key
from skyledger.operators.nearest import nearest
from skyledger.operators.runs import label_runs
from skyledger.storage.scratch import materialize

# Keep candidate lists short, since each position is compared against the lists of about 30 blocks.
_POSITIONS_PER_LIST = 32


def cluster_stations(stations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Group stations by single-linkage clustering with a maximum link distance of ``radius_km``.

    Stations are bucketed into spatial blocks whose diagonal is that distance, so those in the same
    block share a cluster without pairwise comparison. Two blocks are connected if any position in
    one has its nearest neighbour in the other within the radius.
    """
    geolocated = stations.filter(is_located()).withColumn(
        "block", _spatial_block_key(radius_km)
    )
    positions = geolocated.select("block", "latitude", "longitude").distinct()
    left, right = (positions.withColumnRenamed("block", alias) for alias in ("a", "b"))
    edges = nearest(left, right, radius_km, per=["b"], list_limit=_POSITIONS_PER_LIST)
    components = with_connected_component(
        geolocated.select("station_id", "source", "block"),
        "block",
        edges.filter("a < b"),
    )
    clustered = with_group_aggregates(
        components,
        ["component"],
        "station_id",
        site_id=group_min("station_id"),
        n_stations=group_count(),
        n_sources=group_distinct_count("source"),
    )
    unlocated = stations.filter(~coalesce(is_located(), lit(False))).selectExpr(
        "station_id", "station_id AS site_id", "1L AS n_stations", "1L AS n_sources"
    )
    return clustered.select(*unlocated.columns).unionByName(unlocated)


def resolve_air_station_ids(raw: DataFrame) -> DataFrame:
    """Assign one canonical id to hashed station ids that share a name or fixed position within a country.

    Name matching ignores spaces and case. Each id is linked to the minimum id with the same match
    key, so the edge count grows linearly rather than quadratically with the number of ids.
    """
    is_fixed = expr("NOT (mobile <=> 'true')")
    locations = (
        raw.filter(air.has_station())
        .select(
            *air.LOCATION_COLUMNS,
            *(
                when(is_fixed, col(name)).alias(name)
                for name in ("latitude", "longitude")
            ),
        )
        .distinct()
        .withColumns({name: number_or_null(name) for name in ("latitude", "longitude")})
    )
    name_key_sql = f"concat('name ', lower(replace(concat(location, coalesce(city, '{air.MISSING_CITY}')), ' ')))"
    position_key_sql = "if(latitude = 0 AND longitude = 0, NULL, concat('position ', latitude, ' ', longitude))"
    match_key = expr(
        f"explode(array_compact(array({name_key_sql}, {position_key_sql}))) AS trait"
    )
    station_keys = materialize(
        locations.select(air.station_id().alias("a"), "country", match_key).distinct()
    )
    edges = with_group_aggregates(
        station_keys, ["country", "trait"], "a", b=group_min("a")
    )
    components = with_connected_component(
        station_keys.selectExpr("a AS station_id").distinct(), "station_id", edges
    )
    return with_group_aggregates(
        components,
        ["component"],
        "station_id",
        canonical_id=group_min("station_id"),
        n_ids=group_count(),
    ).select("station_id", "canonical_id", "n_ids")


def station_history(fields: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive file releases in which a station is unchanged."""
    # This unpartitioned window processes only one row per file release.
    release_window = Window.orderBy("modified_at")
    releases = materialize(
        fields.select("modified_at")
        .distinct()
        .withColumns(
            {
                "release": row_number().over(release_window),
                "next_release": lead("modified_at").over(release_window),
            }
        )
    )
    deduplicated = first_per_key(
        parse_station_records(fields),
        ["station_id", "modified_at"],
        STATION_DETAIL_COLUMNS,
    )
    station_releases = deduplicated.join(broadcast_if_small(releases), "modified_at")
    return (
        label_runs(
            station_releases, ["station_id"], "release", constant=STATION_DETAIL_COLUMNS
        )
        .groupBy("station_id", "run", *STATION_DETAIL_COLUMNS)
        .agg(
            F.min("modified_at").alias("valid_from"),
            max_by("next_release", "release").alias("valid_to"),
        )
        .select("station_id", "valid_from", "valid_to", *STATION_DETAIL_COLUMNS)
    )


def _spatial_block_key(radius_km: float) -> Column:
    block_size = chord_of_arc(radius_km) / math.sqrt(3)
    return concat_ws(
        " ", *(floor(coordinate / block_size) for coordinate in cartesian().values())
    )
