"""Nearest-neighbour joins between air-quality stations and weather stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, struct

from skyledger.functions.dates import month_start
from skyledger.functions.geo import is_located
from skyledger.functions.measures import has_value, is_kpi
from skyledger.model import (
    AIR,
    FACT_KEY,
    SERIES,
    UNKNOWN_AIR_ELEVATION,
    UNKNOWN_WEATHER_ELEVATION,
    WEATHER,
)
from skyledger.operators.frames import broadcast_if_small, never_broadcast
from skyledger.operators.keys import repartition_by_key
from skyledger.operators.months import (
    days_filled,
    days_present,
    on_date,
    only_on,
    overlaid,
    pack_months,
)
from skyledger.operators.nearest import nearest, nearest_each_day
from skyledger.storage.scratch import materialize

LOCAL_RADIUS_KM = 50.0

WEATHER_COLUMNS = {"TMAX": "tmax_c", "TMIN": "tmin_c", "PRCP": "prcp_mm"}

_STATION_MONTH_KEY = ["station_id", "month"]
_SERIES_MONTH_KEY = ["weather_station_id", "common_kpi_name", "month"]


def weather_links(
    stations: DataFrame, k: int = 3, radius_km: float = 100.0
) -> DataFrame:
    """Return the ``k`` nearest weather stations within ``radius_km`` of each air station."""
    air_stations = _select_geolocated_stations(
        stations, AIR, "station_id AS air_station_id"
    )
    weather_stations = _select_geolocated_stations(
        stations, WEATHER, "station_id AS weather_station_id"
    )
    return nearest(air_stations, weather_stations, radius_km, k).select(
        "air_station_id", "rank", "weather_station_id", "distance_km"
    )


def borrowed_elevations(
    stations: DataFrame, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Impute missing air station elevations from the nearest weather station with a known elevation."""
    missing_elevation = stations.filter((col("source") == AIR) & ~_has_elevation())
    donors = _select_geolocated_stations(
        stations.filter(_has_elevation()),
        WEATHER,
        "station_id AS donor_id",
        "elevation",
    )
    matches = nearest(
        _select_geolocated_stations(missing_elevation, AIR, "station_id"),
        donors,
        radius_km,
    ).drop("rank")
    return missing_elevation.select("station_id").join(matches, "station_id", "left")


def country_crosswalk(
    stations: DataFrame, countries: DataFrame, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Map each air-quality country code to the weather source's country code.

    Uses the most frequent country code among the air stations' nearest weather stations.
    """
    with_country = stations.filter("country_id IS NOT NULL")
    air_stations = _select_geolocated_stations(
        with_country, AIR, "station_id", "country_id AS air_country_id"
    )
    weather_stations = _select_geolocated_stations(
        with_country,
        WEATHER,
        "station_id AS weather_station_id",
        "country_id AS weather_country_id",
    )
    best_matches = (
        nearest(air_stations, weather_stations, radius_km)
        .groupBy("air_country_id", "weather_country_id")
        .agg(count("*").alias("n_votes"))
        .groupBy("air_country_id")
        .agg(
            expr(
                "min_by(weather_country_id, struct(-n_votes, weather_country_id)) AS weather_country_id"
            ),
            F.max("n_votes").alias("n_votes"),
        )
    )
    country_names = countries.filter(col("source") == WEATHER).selectExpr(
        "country_id AS weather_country_id", "country"
    )
    return (
        air_stations.groupBy("air_country_id")
        .agg(count("*").alias("n_stations"))
        .join(best_matches, "air_country_id", "left")
        .join(broadcast_if_small(country_names), "weather_country_id", "left")
        .selectExpr(
            "air_country_id",
            "weather_country_id",
            "country",
            "n_stations",
            "coalesce(n_votes, 0) AS n_votes",
        )
    )


def with_local_weather(
    df: DataFrame,
    facts: DataFrame,
    stations: DataFrame,
    radius_km: float = LOCAL_RADIUS_KM,
) -> DataFrame:
    """Add the weather for each row's ``station_id`` and ``date_``, or nulls if none is reported within ``radius_km``.

    Each measure comes from the nearest weather station that reported it on that date. The search uses
    only the days of the month on which each station reported. Values are joined afterwards as packed
    months, and each station gets one value per day and measure regardless of its neighbour count.

    The result is partitioned by station, so per-station windows and aggregations need no further shuffle.
    """
    locations = stations.filter(is_located()).select(
        "station_id", "latitude", "longitude"
    )
    weather_locations = _select_geolocated_stations(
        stations, WEATHER, "station_id AS weather_station_id"
    )
    weather_facts = facts.filter(has_value() & is_kpi(*WEATHER_COLUMNS)).selectExpr(
        "station_id AS weather_station_id", "date_", "common_kpi_name", "data_value"
    )
    packed_months = pack_months(
        _with_month(weather_facts), _SERIES_MONTH_KEY, "data_value"
    )
    packed_months = never_broadcast(
        materialize(packed_months.withColumn("days", days_filled("by_day")))
    )
    available_days = never_broadcast(
        materialize(
            packed_months.drop("by_day").join(weather_locations, "weather_station_id")
        )
    )

    df_with_month = _with_month(df)
    required_days = never_broadcast(
        df_with_month.groupBy(*_STATION_MONTH_KEY).agg(days_present().alias("wanted"))
    )
    donors = nearest_each_day(
        required_days.join(locations, "station_id"),
        available_days,
        radius_km,
        ["month"],
        ["common_kpi_name"],
    )
    enriched = _with_monthly_donor_values(
        df_with_month, donors, packed_months.drop("days")
    )
    return enriched.select(
        *df.columns, *(on_date(name).alias(name) for name in WEATHER_COLUMNS.values())
    )


def air_with_weather(
    facts: DataFrame, stations: DataFrame, radius_km: float = LOCAL_RADIUS_KM
) -> DataFrame:
    """Enrich each air-quality value with the local weather for the same day."""
    air_facts = facts.filter(has_value() & (col("source") == AIR)).select(
        *FACT_KEY, "data_value"
    )
    return with_local_weather(air_facts, facts, stations, radius_km)


def compute_weather_correlation(
    air_weather: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute the Pearson correlation between each ``air_with_weather`` series and each weather measure."""
    stack_args = ", ".join(
        f"'{kpi}', double({column})" for kpi, column in WEATHER_COLUMNS.items()
    )
    unpivoted = air_weather.selectExpr(
        *SERIES,
        "double(data_value) AS air",
        f"stack({len(WEATHER_COLUMNS)}, {stack_args}) AS (weather_kpi, weather)",
    )
    # Rounding can give identical doubles a nonzero variance, so detect constant inputs by comparing min and max.
    correlation_sql = """
        if(min(air) < max(air) AND min(weather) < max(weather),
           try_divide(covar_pop(air, weather), stddev_pop(air) * stddev_pop(weather)), NULL) AS correlation
    """
    return (
        unpivoted.filter("weather IS NOT NULL")
        .groupBy(*SERIES, "weather_kpi")
        .agg(count("*").alias("n_days"), expr(correlation_sql))
        .filter(col("n_days") >= min_days)
    )


def _with_monthly_donor_values(
    df: DataFrame, donors: DataFrame, packed_months: DataFrame
) -> DataFrame:
    """Add one packed month per measure to each row, merging its donor stations' values for their assigned ``days``."""
    masked_values = only_on("by_day", "days").alias("by_day")
    donor_values = donors.join(packed_months, _SERIES_MONTH_KEY).select(
        *_STATION_MONTH_KEY, "common_kpi_name", masked_values
    )
    input_rows = df.select(
        *_STATION_MONTH_KEY, struct(*df.drop(*_STATION_MONTH_KEY).columns).alias("own")
    )
    measure_aggs = (
        expr(f"collect_list(by_day) FILTER (WHERE common_kpi_name = '{kpi}') AS {name}")
        for kpi, name in WEATHER_COLUMNS.items()
    )
    # Use a union because a join would also shuffle by month, spreading a station's rows across partitions.
    unioned = repartition_by_key(
        input_rows.unionByName(donor_values, allowMissingColumns=True),
        ["station_id"],
        df.count(),
    )
    grouped = unioned.groupBy(*_STATION_MONTH_KEY).agg(
        collect_list("own").alias("own"), *measure_aggs
    )
    merged = grouped.withColumns(
        {name: overlaid(name) for name in WEATHER_COLUMNS.values()}
    )
    return merged.select("station_id", *WEATHER_COLUMNS.values(), inline("own"))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start("date_"))


def _select_geolocated_stations(
    stations: DataFrame, source: str, *columns: str
) -> DataFrame:
    return stations.filter(is_located() & (col("source") == source)).selectExpr(
        *columns, "latitude", "longitude"
    )


def _has_elevation() -> Column:
    return expr(
        f"coalesce(elevation NOT IN ({UNKNOWN_WEATHER_ELEVATION}, {UNKNOWN_AIR_ELEVATION}), false)"
    )
