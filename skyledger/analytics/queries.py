"""Query entry points that run each analysis against a snapshot directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.analytics import (
    countries,
    hourly,
    identity,
    maps,
    neighbours,
    series,
    sketches,
    smog,
)
from skyledger.feeds import air
from skyledger.feeds.lookup import map_kpis
from skyledger.model import AIR, partition_by_year
from skyledger.plans.repairs import fill_air_elevations
from skyledger.sandbox import Sandbox
from skyledger.sources.fixed_width import STATION_LAYOUT
from skyledger.sources.snapshot import SNAPSHOT_DATE, Snapshot
from skyledger.storage.warehouse import Warehouse


def monthly_kpi_summary(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Publish the count, mean, min, max and sum per series and month."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    return sandbox.warehouse.publish(
        "monthly_summary", series.monthly_summary(sandbox.snapshot["climate_facts"])
    )


def monthly_anomalies(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute each month's deviation from the station's normal for that calendar month."""
    return series.compute_monthly_anomalies(
        Snapshot(spark, snapshot_dir)["climate_facts"]
    )


def fact_moving_average(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each fact with the trailing 7-day and 30-day averages of its series."""
    return series.compute_moving_averages(
        Snapshot(spark, snapshot_dir)["climate_facts"]
    )


def yearly_climate_indices(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute frost days, summer days, wet days and the longest dry spell per station and year."""
    return series.compute_climate_indices(
        Snapshot(spark, snapshot_dir)["climate_facts"]
    )


def station_day_wide(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The facts with one row per station and day, as spreadsheets and models want them."""
    return series.pivot_daily_kpis(Snapshot(spark, snapshot_dir)["climate_facts"])


def air_unit_harmonisation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Convert daily air-quality values to a common unit so that stations can be compared."""
    return series.convert_to_micrograms(Snapshot(spark, snapshot_dir)["climate_facts"])


def country_kpi_rollup(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Roll up each KPI by country and period, with all subtotals."""
    snapshot = Snapshot(spark, snapshot_dir)
    return countries.rollup_kpis(snapshot["climate_facts"], snapshot["stations"])


def most_polluted_stations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ten most polluted stations per country, pollutant and year."""
    snapshot = Snapshot(spark, snapshot_dir)
    return countries.rank_most_polluted_stations(
        snapshot["climate_facts"], snapshot["stations"]
    )


def air_daily_statistics(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the min, max, exact median and mean of each day's hourly readings."""
    return hourly.compute_daily_statistics(
        _load_air_readings(spark, snapshot_dir, run_date)
    )


def air_time_weighted_days(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute time-weighted daily means, including readings whose averaging period is not one hour."""
    snapshot = Snapshot(spark, snapshot_dir)
    records = air.parse_valid_records(
        snapshot["air_raw"].filter(air.is_dated_within(air.period(run_date)))
    )
    return hourly.compute_time_weighted_daily_means(
        map_kpis(records, snapshot["kpi_names"], AIR, "parameter", "unit")
    )


def regional_smog_events(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the duration and number of affected stations for each particulate pollution event."""
    snapshot = Snapshot(spark, snapshot_dir)
    return smog.detect_smog_events(snapshot["climate_facts"], snapshot["stations"])


def air_diurnal_profile(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the mean of each air-quality series by local hour of day."""
    return hourly.compute_diurnal_profile(
        _load_air_readings(spark, snapshot_dir, run_date)
    )


def air_eight_hour_peaks(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Compute the daily maximum eight-hour average, the metric used for ozone limits."""
    return hourly.compute_daily_peaks(_load_air_readings(spark, snapshot_dir, run_date))


def air_stuck_sensors(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Find runs of twelve hours or more in which a sensor reported a constant value."""
    return hourly.detect_stuck_sensors(
        _load_air_readings(spark, snapshot_dir, run_date)
    )


def local_surroundings_daily(
    spark: SparkSession,
    snapshot_dir: str,
    latitude: float = 52.5,
    longitude: float = 13.4,
    radius_km: float = 50.0,
) -> DataFrame:
    """Aggregate daily weather and air quality around a point, by default the centre of Berlin."""
    snapshot = Snapshot(spark, snapshot_dir)
    return maps.aggregate_nearby_stations(
        snapshot["climate_facts"], snapshot["stations"], latitude, longitude, radius_km
    )


def grid_monthly_means(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute the monthly mean of each KPI on a one-degree grid."""
    snapshot = Snapshot(spark, snapshot_dir)
    return maps.compute_monthly_grid(snapshot["climate_facts"], snapshot["stations"])


def temperature_grid_fill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build monthly temperature grids, filling gaps up to five cells from a measured cell."""
    snapshot = Snapshot(spark, snapshot_dir)
    return maps.fill_temperature_grid(snapshot["climate_facts"], snapshot["stations"])


def nearest_weather_stations(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Publish the three nearest weather stations within 100 km of each air station."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    return sandbox.warehouse.publish(
        "weather_links", neighbours.weather_links(sandbox.snapshot["stations"])
    )


def air_station_elevation_fill(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Impute missing air station elevations from the nearest weather station."""
    return fill_air_elevations(Sandbox(spark, snapshot_dir, "stations").warehouse)


def country_code_crosswalk(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Publish the mapping from air-quality country codes to the weather source's country codes."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    crosswalk = neighbours.country_crosswalk(
        sandbox.snapshot["stations"], sandbox.snapshot["countries"]
    )
    return sandbox.warehouse.publish("country_crosswalk", crosswalk)


def air_weather_daily(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Publish daily air-quality values enriched with same-day local temperature and precipitation."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    air_weather = neighbours.air_with_weather(
        sandbox.snapshot["climate_facts"], sandbox.snapshot["stations"]
    )
    # Clustering by day would separate each station's rows, so the long station ids would compress poorly.
    return sandbox.warehouse.publish(
        "air_with_weather",
        air_weather,
        partition_by_year("date_")._replace(cluster_by="year"),
    )


def air_weather_correlation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Correlate each air-quality series with local temperature and precipitation."""
    snapshot = Snapshot(spark, snapshot_dir)
    return neighbours.compute_weather_correlation(
        neighbours.air_with_weather(snapshot["climate_facts"], snapshot["stations"])
    )


def colocated_station_sites(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Assign each station to a site by clustering stations up to 1 km apart."""
    return identity.cluster_stations(Snapshot(spark, snapshot_dir)["stations"])


def air_station_identity_merge(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish a mapping from the ids of each respelled or renamed air station to one canonical id."""
    sandbox = Sandbox(spark, snapshot_dir)
    return sandbox.warehouse.publish(
        "air_station_ids", identity.resolve_air_station_ids(sandbox.snapshot["air_raw"])
    )


def station_release_history(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish every version of each weather station with its validity interval."""
    sandbox = Sandbox(spark, snapshot_dir)
    history = identity.station_history(
        STATION_LAYOUT.cut(sandbox.snapshot["station_lines"])
    )
    return sandbox.warehouse.publish("station_history", history)


def approx_reporting_stations(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Estimate the number of distinct stations reporting each KPI per month, per year and overall."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    monthly_sketches = sketches.monthly_station_sketches(
        sandbox.snapshot["climate_facts"]
    )
    return sketches.estimate_reporting_stations(
        sandbox.warehouse.publish("monthly_station_sketches", monthly_sketches)
    )


def approx_air_quantiles(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Estimate the median, 90th and 98th percentiles of hourly pollution per country."""
    return sketches.estimate_pollution_quantiles(
        _load_air_readings(spark, snapshot_dir, run_date)
    )


def approx_busiest_air_stations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find heavy hitters: stations that account for at least 1% of the air feed."""
    return sketches.find_busiest_stations(Snapshot(spark, snapshot_dir)["air_raw"])


def _load_air_readings(
    spark: SparkSession, snapshot_dir: str, run_date: date
) -> DataFrame:
    snapshot = Snapshot(spark, snapshot_dir)
    return air.get_hourly_readings(
        snapshot["air_raw"], snapshot["kpi_names"], air.period(run_date)
    )
