"""Tests for streaming queries with restarts, replays and late-arriving data."""

from __future__ import annotations

from datetime import date

import pytest
from skyledger.feeds import weather
from skyledger.model import DECIMAL, MICROGRAMS
from skyledger.operators.frames import to_ddl, text_columns
from skyledger.plans.setup import add_mappings
from skyledger.sources.day_folders import DayFolders
from skyledger.streaming import air_streams, episodes, queries, runner
from tests.builders import SourceFolders, make_air_line, make_df, rows_of

STREAMING_QUERIES = [
    queries.stream_air_files_ingest,
    queries.stream_air_daily_means,
    queries.stream_air_deduplicate,
    queries.stream_latest_air_readings,
    queries.stream_pollution_episodes,
    queries.stream_weather_facts_load,
    queries.stream_monthly_datamart,
]
READING_COLUMNS = {
    **text_columns(["station_id", "common_kpi_name", "common_unit", "date_utc"]),
    "date_": "date",
    "value": DECIMAL,
}


def test_each_file_is_staged_once(spark, warehouse, tmp_path):
    def write_and_stage(*file_names: str) -> list[tuple]:
        for name in file_names:
            sources.write(f"air/{name}", make_air_line("2021-02-01T00", 1), "cut off")
        lines_df = DayFolders(spark, str(tmp_path / "air")).line_stream(
            max_files_per_batch=1
        )
        runner.run_available_now(air_streams.stage_files(lines_df, warehouse))
        return rows_of(
            warehouse.table(air_streams.STAGED_RECORDS).read(),
            "day(folder_day)",
            "file_name",
        )

    sources = SourceFolders(tmp_path)
    assert (
        write_and_stage("2021-02-01/a.gz", "2021-02-02/a.gz")
        == write_and_stage()
        == [(1, "a.gz"), (2, "a.gz")]
    )
    assert write_and_stage("2021-02-01/b.gz") == [(1, "a.gz"), (1, "b.gz"), (2, "a.gz")]
    assert warehouse.quarantined("air_lines").count() == 3


def test_late_reading_merges_episodes_across_month_boundary(spark, warehouse, tmp_path):
    landing_zone = runner.LandingZone(
        spark, str(tmp_path / "inbox"), to_ddl(READING_COLUMNS)
    )

    def process_batch(batch_name: str, readings: dict[str, int]) -> list[tuple]:
        rows = (
            ("s", "PM25", MICROGRAMS, timestamp, timestamp[:10], value)
            for timestamp, value in readings.items()
        )
        landing_zone.deliver(batch_name, make_df(spark, rows, **READING_COLUMNS))
        runner.run_available_now(
            episodes.keep_episodes(landing_zone.stream(), warehouse)
        )
        episodes_df = warehouse.table(episodes.EPISODES).read()
        return rows_of(
            episodes_df, "hour(first_hour)", "hour(last_hour)", "n_hours", "peak_value"
        )

    initial_readings = {"2024-01-31T21": 60, "2024-02-01T00": 50, "2024-02-01T03": 90}
    assert process_batch("first", initial_readings) == [(3, 3, 1, 90), (21, 21, 1, 60)]
    assert process_batch("late", {"2024-02-01T00": 51, "2024-01-31T21": 70}) == [
        (21, 3, 3, 90)
    ]
