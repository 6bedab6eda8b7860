"""Tests for incremental jobs that skip historical partitions and can be rerun after an interruption."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

from skyledger.feeds import weather
from skyledger.model import DECIMAL
from skyledger.plans.compaction import compact_small_files
from skyledger.plans.exports import Subscription
from skyledger.quality.constraints import verify_warehouse
from skyledger.sources.snapshot import TABLES
from skyledger.streaming import air_streams, episodes
from tests.builders import BERLIN, make_fact, make_facts_df, make_df, rows_of

TODAY = date(2022, 6, 1)


def corrupt_data_files(folder: str) -> None:
    paths = list(Path(folder).glob("part-*"))
    assert paths
    for path in paths:
        path.write_bytes(b"reading this file would fail")


def weather_records(spark, *records):
    rows = (
        (2022, BERLIN, day, kpi, "55", None, quality_flag, None, None, arrival_date)
        for day, kpi, quality_flag, arrival_date in records
    )
    return make_df(spark, rows, **TABLES["weather_raw"])


def test_fetches_and_nightly_checks_skip_unchanged_year_partitions(spark, warehouse):
    facts_table = warehouse.facts
    subscription = Subscription(warehouse, "lab")
    facts_table.append(
        make_facts_df(
            spark,
            make_fact("2020-06-01", 1),
            make_fact("2021-06-01", 2),
            make_fact("2022-06-02", 3),
        )
    )
    subscription.fetch_stored(facts_table, TODAY)
    verify_warehouse(warehouse, only_written=True)
    corrupt_data_files(facts_table.partition_path(2021))

    facts_table.append(make_facts_df(spark, make_fact("2020-01-01", 4, source="buoys")))
    subscription.fetch_stored(facts_table, date(2022, 7, 1))
    verify_warehouse(warehouse, only_written=True)
    assert rows_of(subscription.delivered(), "data_value") == [(1,), (2,), (3,), (4,)]


def test_running_means_read_only_date_partitions_in_batch(spark, warehouse):
    table = warehouse.table(air_streams.DAILY_MEANS)

    def process_batch(batch_id: int, *readings: tuple) -> None:
        batch_df = make_facts_df(spark, *readings).withColumnRenamed(
            "data_value", "value"
        )
        air_streams.add_to_means(table, batch_df, batch_id)

    process_batch(
        0,
        make_fact("2022-06-01", 1),
        make_fact("2022-06-01", 7, "other"),
        make_fact("2022-06-02", 1),
    )
    corrupt_data_files(table.partition_path("2022-06-02"))
    process_batch(1, make_fact("2022-06-01", 3))
    assert rows_of(table.read([TODAY]), "data_value") == [(2,), (7,)]


def test_late_arriving_hour_updates_only_adjacent_episodes_of_any_length(
    spark, warehouse
):
    table = warehouse.table(episodes.EPISODES)

    def add_hours(*hours: int) -> None:
        rows = (("s", hour, 60) for hour in hours)
        episodes.add_high_hours(
            table,
            make_df(
                spark, rows, station_id="string", epoch_hour="int", peak_value=DECIMAL
            ),
            0,
        )

    add_hours(*range(10, 2000, 2), 4000, 8000)
    corrupt_data_files(table.partition_path("1970-06_1970-06"))
    add_hours(1001, 8001)
    assert rows_of(table.read(["1970-01_1970-03", "1970-11_1970-11"]), "n_hours") == [
        (2,),
        (996,),
    ]
