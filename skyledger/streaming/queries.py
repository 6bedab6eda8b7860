"""Run the streaming jobs by replaying the deliveries in a snapshot directory.

Deliveries are replayed in up to ``n_waves`` batches of whole days. After each batch lands, the job resumes
from its checkpoint, processes the new data and stops, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import DataStreamWriter

from skyledger.config import DATAMART_COUNTRY
from skyledger.feeds import air, weather
from skyledger.model import FACT_KEY, TableSpec
from skyledger.plans.datamart import build_datamart
from skyledger.sandbox import Sandbox
from skyledger.session import run_concurrently
from skyledger.sources.day_folders import FILE_COLUMNS
from skyledger.sources.snapshot import SNAPSHOT_DATE
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import air_streams, episodes, weather_streams
from skyledger.streaming.runner import (
    LandingZone,
    run_available_now,
    split_into_batches,
)

NUM_REPLAY_BATCHES = 3


def stream_air_files_ingest(
    spark: SparkSession, snapshot_dir: str, n_waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Stream all air-quality files into the staging table and return summary statistics per file."""
    sandbox = Sandbox(spark, snapshot_dir)
    for _, lines_df in split_into_batches(
        sandbox.snapshot["air_lines"], "folder_day", n_waves
    ):
        sandbox.day_folders.write(lines_df)
        run_available_now(
            air_streams.stage_files(
                sandbox.day_folders.line_stream(), sandbox.warehouse
            )
        )
    return (
        sandbox.warehouse.table(air_streams.STAGED_RECORDS)
        .read()
        .groupBy(*FILE_COLUMNS)
        .agg(
            count("*").alias("n_records"),
            count_distinct("location").alias("n_locations"),
            F.min("date_utc").alias("min_date_utc"),
            F.max("date_utc").alias("max_date_utc"),
        )
    )


def stream_air_daily_means(
    spark: SparkSession, snapshot_dir: str, n_waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return daily means over all readings, regardless of how late they arrived."""
    means_df = _replay_air(
        spark,
        snapshot_dir,
        n_waves,
        air_streams.keep_daily_means,
        air_streams.DAILY_MEANS,
    )
    return means_df.select(*FACT_KEY, "n_readings", "data_value")


def stream_air_deduplicate(
    spark: SparkSession, snapshot_dir: str, n_waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Deduplicate the air-quality feed, keeping the first delivered version of each measurement."""
    job = air_streams.pass_first_deliveries
    spec = air_streams.FIRST_DELIVERIES
    return _replay_air(spark, snapshot_dir, n_waves, job, spec).drop("date_")


def stream_latest_air_readings(
    spark: SparkSession, snapshot_dir: str, n_waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return the latest reading for each air-quality series."""
    job = air_streams.keep_latest_readings
    spec = air_streams.LATEST_READINGS
    return _replay_air(spark, snapshot_dir, n_waves, job, spec).drop("file_name")


def stream_pollution_episodes(
    spark: SparkSession, snapshot_dir: str, n_waves: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Return all episodes of high PM2.5 pollution for each station."""
    episodes_df = _replay_air(
        spark, snapshot_dir, n_waves, episodes.keep_episodes, episodes.EPISODES
    )
    return episodes_df.drop("months", "epoch_hours")


def stream_weather_facts_load(
    spark: SparkSession,
    snapshot_dir: str,
    n_waves: int = NUM_REPLAY_BATCHES,
    run_date: date = SNAPSHOT_DATE,
) -> DataFrame:
    """Stream the weather records into the fact table and return the newly inserted facts."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts", "kpi_names")

    def build_writer(records_df: DataFrame) -> DataStreamWriter:
        return weather_streams.load_facts(
            records_df, sandbox.warehouse, weather.period(run_date)
        )

    _replay(sandbox, "weather_raw", "published_on", n_waves, build_writer)
    return sandbox.added_facts()


def stream_monthly_datamart(
    spark: SparkSession,
    snapshot_dir: str,
    n_waves: int = NUM_REPLAY_BATCHES,
    run_date: date = SNAPSHOT_DATE,
    country: str = DATAMART_COUNTRY,
) -> DataFrame:
    """Build the monthly datamart, update it incrementally from the weather stream and return it."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts", "stations", "kpi_names")
    warehouse = sandbox.warehouse
    build_datamart(
        warehouse.datamart, warehouse.facts.read(), warehouse.stations.read(), country
    )

    def build_writer(records_df: DataFrame) -> DataStreamWriter:
        return weather_streams.load_facts_and_datamart(
            records_df, warehouse, weather.period(run_date), country
        )

    _replay(sandbox, "weather_raw", "published_on", n_waves, build_writer)
    return warehouse.datamart.read()


def _replay_air(
    spark: SparkSession,
    snapshot_dir: str,
    n_waves: int,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    target_spec: TableSpec,
) -> DataFrame:
    sandbox = Sandbox(spark, snapshot_dir)

    def build_writer(records_df: DataFrame) -> DataStreamWriter:
        readings_df = air.get_hourly_readings(
            records_df, sandbox.snapshot["kpi_names"], air.period(SNAPSHOT_DATE)
        )
        return job(readings_df, sandbox.warehouse)

    _replay(sandbox, "air_raw", "folder_day", n_waves, build_writer)
    return sandbox.warehouse.table(target_spec).read()


def _replay(
    sandbox: Sandbox,
    table_name: str,
    day_column: str,
    n_waves: int,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    source_df = sandbox.snapshot[table_name]
    landing_zone = LandingZone(
        sandbox.spark, f"{sandbox.folder}/inbox", source_df.schema
    )
    staging_tasks = (
        partial(landing_zone.prepare, str(days.last), df)
        for days, df in split_into_batches(source_df, day_column, n_waves)
    )
    for commit in run_concurrently(sandbox.spark, *staging_tasks):
        commit()
        run_available_now(build_writer(landing_zone.stream()))
