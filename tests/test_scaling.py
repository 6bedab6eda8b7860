"""Tests that shuffles and individual tasks stay small as tables grow. All test data is synthetic."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from skyledger.analytics import queries as analytics
from skyledger.analytics.neighbours import with_local_weather
from skyledger.feeds.weather import period
from skyledger.model import KPI, KPI_NAMES, STATIONS
from skyledger.models import queries as models
from skyledger.models.fine_dust import prepare_train_test_split
from skyledger.plans import queries as plans
from skyledger.plans.compaction import compact_small_files
from skyledger.quality import queries as quality
from skyledger.quality.fact_audits import find_implausible_facts
from skyledger.sandbox import Sandbox
from skyledger.sources.snapshot import Snapshot
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import queries as streaming
from skyledger.streaming.runner import LandingZone, run_available_now
from skyledger.streaming.weather_streams import load_facts
from tests.builders import (
    list_data_files,
    make_fact,
    make_facts_df,
    make_df,
    rows_of,
    stopping_at,
)
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot


@pytest.fixture(scope="module")
def session(spark):
    """Session that plans as if tables were large: no auto-broadcast and no file splitting just to fill idle cores."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture(scope="module")
def snapshot_dir(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("scaling"), generate_edge_case_tables()
    )


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Exchange hashpartitioning(.*)", plan)
    ]


def test_redelivery_report_scans_once_and_shuffles_by_series_and_day(
    session, snapshot_dir
):
    plan = get_physical_plan(quality.air_redelivery_report(session, snapshot_dir))
    assert plan.count("FileScan") == 1
    assert get_shuffle_keys(plan) == [
        {"folder_day", "country"},
        {"station_id", "date_", "parameter", "unit"},
    ]


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        captured_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return captured_plans


@pytest.mark.parametrize(
    "query",
    [
        analytics.air_weather_daily,
        analytics.air_weather_correlation,
        models.pm25_next_day_forecast,
        models.pm25_exceedance_classifier,
    ],
)
def test_local_weather_is_scanned_once_and_joined_by_month(
    session, snapshot_dir, written, query
):
    query(session, snapshot_dir)
    (weather_plan,) = [
        plan
        for plan in written
        if re.search(r"FileScan .*PRCP.*climate_facts.parquet", plan)
    ]
    assert get_shuffle_keys(weather_plan) and not any(
        "date_" in keys for keys in get_shuffle_keys(weather_plan)
    )


@pytest.fixture(scope="module")
def patchy_snapshot_dir(session, tmp_path_factory) -> str:
    """Snapshot with one air station and ten weather stations, where the n-th nearest reports only through day n."""
    path = write_snapshot(tmp_path_factory.mktemp("patchy"), {})
    days = range(1, 11)
    pm25_rows = [
        make_fact(f"2023-10-{day:02}", 20 + day, "air", "PM25", "openaq")
        for day in days
    ]
    weather_rows = [
        make_fact(f"2023-10-{day:02}", rank, f"w{rank}")
        for rank in days
        for day in days[:rank]
    ]
    locations = [
        ("air", "openaq", 50, 8),
        *((f"w{rank}", "noaa", 50, 8 + rank / 100) for rank in days),
    ]
    stations_df = make_df(
        session,
        [(*location, None, None, None) for location in locations],
        **STATIONS.columns,
    )
    stations_df.write.mode("overwrite").parquet(f"{path}/stations.parquet")
    make_facts_df(session, *pm25_rows, *weather_rows).write.mode("overwrite").parquet(
        f"{path}/climate_facts.parquet"
    )
    return path


def test_daily_weather_comes_from_nearest_reporting_station(
    session, patchy_snapshot_dir
):
    joined_df = analytics.air_weather_daily(session, patchy_snapshot_dir)
    assert rows_of(joined_df, "day(date_)", "tmax_c", "prcp_mm") == [
        (day, day, None) for day in range(1, 11)
    ]


@pytest.mark.parametrize(
    "query",
    [
        analytics.air_weather_daily,
        analytics.air_weather_correlation,
        models.pm25_next_day_forecast,
        models.pm25_exceedance_classifier,
    ],
)
def test_weather_gaps_do_not_trigger_per_day_spatial_join(
    session, patchy_snapshot_dir, written, query
):
    result_df = query(session, patchy_snapshot_dir)
    spatial_keys = [
        keys
        for keys in get_shuffle_keys("".join([*written, get_physical_plan(result_df)]))
        if "cube" in keys
    ]
    assert spatial_keys and not any("date_" in keys for keys in spatial_keys)


def test_stream_deduplication_shuffles_once_per_batch(session, snapshot_dir, written):
    streaming.stream_air_deduplicate(session, snapshot_dir, n_waves=2)
    assert (
        get_shuffle_keys("".join(written))
        == [{"station_id", "date_", "common_kpi_name", "common_unit"}] * 2
    )


def test_bulk_load_files_are_gzip_compressed(session, snapshot_dir):
    files = []

    def capture_files(table, folders, *args, **kwargs) -> bool:
        files.extend(
            name
            for folder in folders.values()
            for name in list_data_files(folder.removeprefix("file:"))
        )
        return True

    with stopping_at(plans.staging, "bulk_load", when=capture_files):
        plans.air_staging_bulk_load(session, snapshot_dir)
    assert files and all(name.endswith(".csv.gz") for name in files)


def test_merge_shuffles_existing_rows_only_for_days_too_large_to_broadcast(
    session, tmp_path, written
):
    facts = Warehouse(session, str(tmp_path)).facts
    facts.broadcast_limit = 15
    existing_rows = [
        make_fact(f"2022-01-0{day}", 0, station)
        for day in (1, 2, 3)
        for station in "abc"
    ]
    updated_rows = [
        make_fact("2022-01-01", 1, "a"),
        make_fact("2022-01-03", 1, "b"),
        make_fact("2022-01-03", 1, "c"),
    ]
    facts.append(make_facts_df(session, *existing_rows))
    facts.merge(make_facts_df(session, *updated_rows), update=["data_value"])

    (rewrite_plan,) = [plan for plan in written if "LeftAnti" in plan]
    assert re.search(r"BroadcastHashJoin .*LeftAnti", rewrite_plan)
    assert (
        "EqualTo(date_,2022-01-03)"
        in re.search(r"SortMergeJoin(?s:.*?)FileScan(.*)", rewrite_plan)[1]
    )
    assert rows_of(facts.read()) == sorted(existing_rows[1:-2] + updated_rows)


def test_time_weighted_daily_aggregation_shuffles_once(session, snapshot_dir):
    plan = get_physical_plan(analytics.air_time_weighted_days(session, snapshot_dir))
    assert get_shuffle_keys(plan) == [
        {"station_id", "date_", "common_kpi_name", "common_unit"}
    ]


def make_large_facts_df(session, n_rows: int):
    """Build one day of facts in a single partition, with hashed station IDs so the data compresses poorly."""
    ids_df = session.range(0, n_rows, 1, 1).selectExpr("md5(string(id)) AS station_id")
    return ids_df.crossJoin(
        make_facts_df(session, make_fact("2022-01-01", 1))
        .drop("station_id")
        .hint("broadcast")
    )


def test_large_year_partition_is_read_by_multiple_tasks(session, tmp_path):
    facts = Warehouse(session, str(tmp_path)).facts
    original_conf = session.conf.getAll
    facts.append(make_large_facts_df(session, 600_000), rebalance=False)
    (file,) = list_data_files(facts.path)
    assert pq.ParquetFile(Path(facts.path, file)).num_row_groups == 2
    assert facts.read([2022]).selectExpr("spark_partition_id()").distinct().count() == 2
    assert facts.read().sparkSession is session and session.conf.getAll == original_conf


def test_compaction_neither_shuffles_nor_sorts(spark, warehouse, written):
    rows = [make_fact(f"2022-01-0{day}", day) for day in range(1, 9)]
    warehouse.facts.append(make_facts_df(spark, *rows).repartition(4), rebalance=False)
    written.clear()
    compact_small_files(warehouse, [2022])
    assert written and not re.search("Exchange|Sort", "".join(written))
    assert (
        len(list_data_files(warehouse.facts.path)) == 1
        and rows_of(warehouse.facts.read()) == rows
    )


def test_plausibility_check_partitions_scale_with_row_count(session, monkeypatch):
    monkeypatch.setattr("skyledger.operators.keys._ROWS_PER_TASK", 10)
    for n_facts in (100, 1000):
        plan = get_physical_plan(
            find_implausible_facts(make_large_facts_df(session, n_facts))
        )
        assert re.findall(r"hashpartitioning\(station_id#\d+, (\d+)\)", plan) == [
            str(n_facts // 10)
        ]


@pytest.fixture(scope="module")
def large_snapshot_dir(session, tmp_path_factory) -> str:
    path = write_snapshot(tmp_path_factory.mktemp("large"), {})
    make_large_facts_df(session, 400_000).write.mode("overwrite").parquet(
        f"{path}/climate_facts.parquet"
    )
    return path


@pytest.fixture(scope="module")
def one_row_group_dir(session, tmp_path_factory) -> str:
    path = write_snapshot(tmp_path_factory.mktemp("row_group"), {})
    make_large_facts_df(session, 2_000).write.mode("overwrite").parquet(
        f"{path}/climate_facts.parquet"
    )
    return path


def test_facts_in_small_splits_are_imported_without_shuffle(
    session, one_row_group_dir, written
):
    assert (
        Sandbox(session, one_row_group_dir, "climate_facts")
        .warehouse.facts.read()
        .count()
        == 2_000
    )
    assert written and "Exchange" not in "".join(written)


@pytest.mark.parametrize(
    "query", [models.pm25_next_day_forecast, models.pm25_exceedance_classifier]
)
def test_pm25_levels_are_not_reshuffled_after_weather_join(
    session, patchy_snapshot_dir, written, monkeypatch, query
):
    monkeypatch.setattr("skyledger.operators.keys._ROWS_PER_TASK", 2)
    query(session, patchy_snapshot_dir)
    (features_plan,) = [plan for plan in written if "usual_level" in plan]
    last_shuffle = re.search(r"Exchange .*", features_plan)
    assert features_plan.index("collect_list(by_day") < last_shuffle.start()
    assert re.match(r"Exchange hashpartitioning\(station_id#\d+, 5\)", last_shuffle[0])


def test_local_weather_join_preserves_duplicates_and_null_keys(
    session, patchy_snapshot_dir
):
    snapshot = Snapshot(session, patchy_snapshot_dir)
    day = date(2023, 10, 3)
    rows = [
        (None, None),
        (None, day),
        ("air", None),
        ("air", day),
        ("air", day),
        ("unlisted", day),
    ]
    station_days_df = make_df(session, rows, station_id="string", date_="date")
    joined_df = with_local_weather(
        station_days_df, snapshot["climate_facts"], snapshot["stations"]
    )
    assert rows_of(joined_df) == [
        (*row, 3 if row == ("air", day) else None, None, None) for row in rows
    ]


def test_materialized_training_set_stays_within_size_budget(
    session, patchy_snapshot_dir
):
    pm25_df = session.range(40_000).selectExpr(
        "string(id DIV 1000) AS station_id",
        "date_add(DATE'2021-01-01', int(id % 1000)) AS date_",
        "pmod(hash(id), 500) / 10 AS data_value",
    )
    facts_df = pm25_df.crossJoin(
        make_facts_df(session, make_fact("2021-01-01", 1, kpi="PM25"))
        .select(*KPI)
        .hint("broadcast")
    )
    train_df = prepare_train_test_split(
        facts_df, Snapshot(session, patchy_snapshot_dir)["stations"], date(2024, 1, 1)
    ).learning
    assert train_df.count() == 39_960
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in train_df.inputFiles())
        < 22 * 39_960
    )


def test_existing_key_filter_partitions_scale_with_table_size(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.keys._ROWS_PER_TASK", 10)
    new_rows = [
        make_fact("2022-01-01", 2, None),
        make_fact("2022-01-01", 2, "new"),
        make_fact("2022-01-01", 2, "new"),
    ]
    batch_df = make_large_facts_df(session, 7).unionByName(
        make_facts_df(session, *new_rows)
    )
    for n_facts in (100, 1000):
        facts = Warehouse(session, str(tmp_path / str(n_facts))).facts
        facts.broadcast_limit = 0
        facts.append(make_large_facts_df(session, n_facts), rebalance=False)
        missing_df = facts.missing(batch_df)
        assert re.findall(
            r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(missing_df)
        ) == [str(n_facts // 10 + 1)]
        assert rows_of(missing_df) == new_rows


def test_existing_key_lookup_pushes_down_batch_kpi_filter(session, tmp_path):
    facts = Warehouse(session, str(tmp_path)).facts
    facts.broadcast_limit = 0
    existing_row = make_fact("2022-01-01", 1, "a", "TAVG")
    new_row = make_fact("2022-01-01", 2, "b", "TAVG")
    facts.append(
        make_large_facts_df(session, 100).unionByName(
            make_facts_df(session, existing_row)
        ),
        rebalance=False,
    )
    batch_df = make_facts_df(session, existing_row, new_row)
    assert rows_of(facts.stored_near(batch_df)) == [existing_row]
    assert "EqualTo(common_kpi_name,TAVG)" in get_physical_plan(facts.missing(batch_df))
    assert rows_of(facts.missing(batch_df)) == [new_row]


def test_weather_stream_deduplication_partitions_scale_with_record_count(
    session, snapshot_dir, tmp_path, written, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.keys._ROWS_PER_TASK", 10)
    for n_records in (100, 300):
        warehouse = Warehouse(session, str(tmp_path / str(n_records)))
        warehouse.kpi_names.append(
            make_df(
                session, [("TMAX", "", "TMAX", "°C", "noaa", None)], **KPI_NAMES.columns
            )
        )
        raw_df = session.range(n_records).selectExpr(
            "string(id DIV 2) AS id",
            "'20240101' AS date_",
            "'TMAX' AS element",
            "string(id % 2 + 10) AS data_value",
        )
        raw_df = (
            Snapshot(session, snapshot_dir)["weather_raw"]
            .limit(0)
            .unionByName(raw_df, allowMissingColumns=True)
        )
        landing_zone = LandingZone(session, f"{warehouse.root}/inbox", raw_df.schema)
        landing_zone.deliver("day", raw_df.coalesce(1))
        written.clear()
        run_available_now(
            load_facts(landing_zone.stream(), warehouse, period(date(2024, 1, 2)))
        )

        (dedup_plan,) = [plan for plan in written if "min_by" in plan]
        assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", dedup_plan) == [
            str(n_records // 10)
        ]
        assert "Sort" not in dedup_plan[dedup_plan.index("Exchange hashpartitioning") :]
        assert rows_of(warehouse.facts.read(), "data_value") == [(1,)] * (
            n_records // 2
        )
