"""Example-based tests covering the key edge cases of each analysis."""

from __future__ import annotations

from datetime import date, datetime

from skyledger.analytics import countries, hourly, identity, maps, neighbours, series
from skyledger.model import DECIMAL, SERIES, STATIONS
from skyledger.operators.frames import text_columns
from skyledger.quality import fact_audits
from skyledger.sources.fixed_width import STATION_LAYOUT
from tests.builders import (
    BERLIN,
    JERSEY,
    make_fact,
    make_facts_df,
    make_df,
    rows_of,
    make_station_line,
)


def make_stations_df(spark, *stations: tuple):
    rows = (
        (station_id, source, latitude, longitude, None, "GM", None)
        for station_id, source, latitude, longitude in stations
    )
    return make_df(spark, rows, **STATIONS.columns)


def make_readings_df(spark, readings: list[tuple[int, float]]):
    """Build a DataFrame for a single series from (hours since 2024-01-01, value) pairs."""
    timestamped_values = (
        (f"2024-01-{1 + hour // 24:02}T{hour % 24:02}:30", value)
        for hour, value in readings
    )
    rows = (
        ("s", "O3", "ppm", timestamp, timestamp[:10], value)
        for timestamp, value in timestamped_values
    )
    return make_df(
        spark, rows, **text_columns((*SERIES, "date_utc")), date_="date", value=DECIMAL
    )


def test_moving_average_uses_calendar_days_across_year_boundary(spark):
    facts_df = make_facts_df(
        spark,
        make_fact("2021-12-26", 10),
        make_fact("2022-01-01", 20),
        make_fact("2022-01-08", None),
    )
    assert rows_of(
        series.compute_moving_averages(facts_df),
        "day(date_)",
        "n_7d",
        "mean_7d",
        "mean_30d",
    ) == [
        (1, 2, 15.0, 15.0),
        (8, 0, None, 15.0),
        (26, 1, 10.0, 10.0),
    ]


def test_dry_spell_ends_on_rain_missing_day_or_year_boundary(spark):
    rainfall_by_day = {
        "2021-12-31": 0,
        "2022-01-01": 0,
        "2022-01-02": 0.9,
        "2022-01-03": 1,
        "2022-01-04": 0,
        "2022-01-06": 0,
    }
    facts_df = make_facts_df(
        spark,
        *(make_fact(day, mm, kpi="PRCP") for day, mm in rainfall_by_day.items()),
        make_fact("2022-01-02", 25),
    )
    assert rows_of(series.compute_climate_indices(facts_df)) == [
        (BERLIN, 2021, None, None, 0, 1),
        (BERLIN, 2022, None, 0, 1, 2),
    ]


def test_gap_and_spike_detection_use_adjacent_calendar_days(spark):
    values_by_day = {1: 0, 2: 30, 3: 0, 4: None, 6: 30, 7: 0}
    facts_df = make_facts_df(
        spark,
        *(make_fact(f"2022-01-0{day}", value) for day, value in values_by_day.items()),
    )
    assert rows_of(
        fact_audits.find_series_gaps(facts_df),
        "day(gap_start)",
        "day(gap_end)",
        "n_days",
    ) == [(4, 5, 2)]
    assert rows_of(
        fact_audits.find_implausible_facts(facts_df), "day(date_)", "rule"
    ) == [(2, "temperature_spike")]


def test_rollup_counts_distinct_stations_per_period(spark):
    facts_df = make_facts_df(
        spark,
        make_fact("2022-01-01", 1),
        make_fact("2022-02-01", 2),
        make_fact("2022-02-01", 6, JERSEY),
    )
    rollup_df = countries.rollup_kpis(
        facts_df, make_stations_df(spark, (BERLIN, "noaa", 0, 0))
    ).filter("period = '2022'")
    assert rows_of(rollup_df, "country_id", "n_values", "n_stations", "avg_value") == [
        ("??", 1, 1, 6.0),
        ("ALL", 3, 2, 3.0),
        ("GM", 2, 1, 1.5),
    ]


def test_eight_hour_window_is_assigned_to_its_end_date(spark):
    readings_df = make_readings_df(
        spark,
        [(17, 6), (19, 0), (20, 0), (22, 0), (23, 0), (24, 4), (24, 8), (24, -999)],
    )
    assert rows_of(
        hourly.compute_daily_peaks(readings_df), "date_", "n_spans", "peak_value"
    ) == [(date(2024, 1, 2), 1, 2.0)]


def test_single_different_reading_ends_stuck_sensor_run(spark):
    readings_df = make_readings_df(
        spark, [*((hour, 7) for hour in range(18, 42)), (30, 8)]
    )
    assert rows_of(
        hourly.detect_stuck_sensors(readings_df),
        "hour(first_hour)",
        "hour(last_hour)",
        "n_hours",
    ) == [(18, 5, 12)]


def test_weather_join_falls_back_to_nearest_station_with_data(spark):
    gauges = [(f"gauge{i}", "noaa", 0, 179.99 - i / 100) for i in range(8)]
    stations_df = make_stations_df(
        spark, ("air", "openaq", 0, -179.99), ("far", "noaa", 0, 179), *gauges
    )
    facts = [make_fact("2022-01-01", i, f"gauge{i}") for i in range(8)]
    facts += [
        make_fact("2022-01-02", None, "gauge0"),
        make_fact("2022-01-02", 6, "gauge6"),
        make_fact("2022-01-02", 7, "gauge7"),
    ]
    facts += [
        make_fact("2022-01-02", 1, "gauge1", "PRCP"),
        make_fact("2022-01-03", 99, "far"),
    ]
    facts += [
        make_fact(f"2022-01-0{day}", 10, "air", "PM25", "openaq") for day in (1, 2, 3)
    ]
    joined_df = neighbours.air_with_weather(make_facts_df(spark, *facts), stations_df)
    assert rows_of(joined_df, "day(date_)", "tmax_c", "prcp_mm") == [
        (1, 0, None),
        (2, 6, 1),
        (3, None, None),
    ]


def test_grid_fill_wraps_at_date_line_and_stops_at_pole(spark):
    stations_df = make_stations_df(
        spark, ("east", "noaa", 90, 178.5), ("west", "noaa", 89.5, 180)
    )
    facts_df = make_facts_df(
        spark,
        make_fact("2022-01-01", -10, "east"),
        make_fact("2022-01-01", -20, "west"),
    )
    grid_df = maps.fill_temperature_grid(facts_df, stations_df, reach_cells=1).filter(
        "fill_round = 1"
    )
    assert rows_of(grid_df, "cell_lat", "cell_lon", "tmax_c") == [
        (88, -180, -20.0),
        (88, 178, -10.0),
        (89, -179, -20.0),
        (89, 177, -10.0),
        (89, 179, -15.0),
    ]


def test_reappearing_station_starts_new_version(spark):
    first, second, third, fourth = (datetime(2024, 1, day) for day in range(1, 5))
    line = make_station_line(BERLIN, "BERLIN")
    rows = [(first, line), (second, line), (third, ""), (fourth, line)]
    parsed_df = STATION_LAYOUT.cut(
        make_df(spark, rows, modified_at="timestamp_ntz", line="string")
    )
    assert rows_of(identity.station_history(parsed_df), "valid_from", "valid_to") == [
        (first, third),
        (fourth, None),
    ]
