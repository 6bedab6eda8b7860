"""Test late-arriving files, malformed lines and quality gate failures. All corrupt data here is synthetic."""

from __future__ import annotations

import os
import time
from dataclasses import replace
from datetime import date, timedelta

import pytest

from skyledger.errors import ConfigurationError, DataQualityError
from skyledger.feeds import weather
from skyledger.functions.dates import DateRange
from skyledger.model import STANDARD_MAPPINGS, TableSpec
from skyledger.plans import (
    air_loads,
    setup,
    staging,
    watermarks,
    weather_loads,
    weather_staging,
)
from skyledger.plans.air_imports import AirImports
from skyledger.quality.completeness import compare_counts
from skyledger.quality.constraints import verify_warehouse
from skyledger.sources.day_folders import DayFolders
from skyledger.sources.delimited import Dialect
from skyledger.sources.year_files import YearFiles
from skyledger.storage.journal import Journal
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import air_streams, runner, weather_streams
from tests.builders import (
    BERLIN,
    SourceFolders,
    make_air_line,
    make_fact,
    make_facts_df,
    rows_of,
    stopping_at,
)

DAY = date(2021, 2, 1)
NEXT_DAY = date(2021, 2, 2)
RUN_DATE = date(2021, 3, 1)
AIR_READING = make_air_line("2021-02-01T00", 40)
WEATHER_RECORD = f"{BERLIN},20210201,TMAX,50,,,S,"


@pytest.fixture
def sources(tmp_path) -> SourceFolders:
    return SourceFolders(tmp_path)


@pytest.fixture
def folders(spark, tmp_path) -> DayFolders:
    return DayFolders(spark, str(tmp_path / "air"))


def backdate(path, days: int) -> None:
    os.utime(path, (0, time.time() - days * 86_400))


def test_catch_up_loads_late_and_replaced_files_in_oldest_folders(
    spark, sources, warehouse
):
    setup.add_mappings(warehouse, STANDARD_MAPPINGS)
    for offset in range(20):
        sources.write(f"air/{DAY + timedelta(days=offset)}/a.ndjson", AIR_READING)
    args = (spark, sources.settings(), RUN_DATE, DateRange())
    assert len(air_loads.catch_up(*args)) == 20

    backdate(
        sources.write(f"air/{DAY}/late.ndjson", make_air_line("2021-02-02T00", 5)), 365
    )
    sources.write(f"air/{NEXT_DAY}/a.ndjson", make_air_line("2021-02-03T00", 60))
    assert air_loads.catch_up(*args) == [DAY, NEXT_DAY]
    assert rows_of(warehouse.facts.read(), "data_value") == [(5,), (40,), (60,)]


def test_stream_ingests_month_old_file(sources, folders, warehouse):
    for name, age_days in (("new", 0), ("old", 30)):
        backdate(sources.write(f"air/{DAY}/{name}", AIR_READING), age_days)
        runner.run_available_now(
            air_streams.stage_files(folders.line_stream(), warehouse)
        )
    assert rows_of(warehouse.table(air_streams.STAGED_RECORDS).read(), "file_name") == [
        ("new",),
        ("old",),
    ]


def test_warehouse_state_after_quality_gate_failure_is_independent_of_batch_size(
    spark, sources, tmp_path
):
    sources.write(f"air/{DAY}/a.ndjson", AIR_READING)
    sources.write(f"air/{NEXT_DAY}/a.ndjson", "<html>", AIR_READING[:30])
    sources.write(
        "air/2021-02-03/a.ndjson", make_air_line("2021-02-03T00", 60, location="Beta")
    )
    states = []
    for batch_size in (1, air_loads.DAYS_PER_BATCH):
        settings = replace(
            sources.settings(strict=True),
            warehouse=str(tmp_path / f"warehouse{batch_size}"),
        )
        warehouse = Warehouse(spark, settings.warehouse)
        setup.add_mappings(warehouse, STANDARD_MAPPINGS)
        with pytest.raises(DataQualityError, match="2021-02-02: n_lines=2, n_staged=0"):
            air_loads.catch_up(spark, settings, RUN_DATE, DateRange(), batch_size)
        tables = (
            warehouse.facts.read(),
            warehouse.stations.read(),
            warehouse.quarantined("air_lines"),
        )
        states.append(
            [warehouse.journal.get(air_loads.COMPLETED_FOLDERS), *map(rows_of, tables)]
        )
    assert states[0] == states[1]
    assert list(map(len, states[0])) == [1, 1, 1, 2]

    sources.write(f"air/{NEXT_DAY}/a.ndjson", AIR_READING)
    assert len(air_loads.catch_up(spark, settings, RUN_DATE, DateRange())) == 2
    assert warehouse.quarantined("air_lines").isEmpty()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (weather_loads.backfill, "2021.csv.gz"),
        (weather_loads.daily_run, "2021.csv.gz/part.gz"),
    ],
)
def test_malformed_lines_are_quarantined_without_blocking_later_facts(
    spark, sources, warehouse, monkeypatch, job, name
):
    setup.add_mappings(warehouse, STANDARD_MAPPINGS)
    malformed_lines = {
        "open_quote": f'{BERLIN},20210204,"TMAX,5,,,S,',
        "too_few_fields": f"{BERLIN},20210203,TMAX",
        "too_many_fields": f"{BERLIN},20210205,TMAX,5,,,S," * 2,
    }
    sources.write(
        f"years/{name}", *malformed_lines.values(), f"{BERLIN},20210201,TMAX,,,,S,"
    )
    files = YearFiles(spark, sources.settings().weather.year_files)
    counts_df = compare_counts(
        files.lines([2021]), files.records([2021]), ["file_year"]
    )
    assert rows_of(counts_df) == [(2021, 4, 1, 3, False)]

    parse_calls = []
    original_parsed = YearFiles.parsed
    monkeypatch.setattr(
        YearFiles,
        "parsed",
        lambda self, years: parse_calls.append(years) or original_parsed(self, years),
    )
    job(spark, sources.settings(), RUN_DATE)
    assert parse_calls == [[2021]]
    assert rows_of(warehouse.facts.read()) == [make_fact("2021-02-01", None)]
    quarantined_df = warehouse.quarantined("weather_lines", {"raw_line": "string"})
    assert rows_of(quarantined_df, "reason", "raw_line") == list(
        malformed_lines.items()
    )

    sources.write(f"years/{name}", f"{BERLIN},20210203,TMAX,70,,,S,")
    job(spark, sources.settings(), RUN_DATE)
    assert rows_of(warehouse.facts.read()) == [
        make_fact("2021-02-01", None),
        make_fact("2021-02-03", 7),
    ]
    assert warehouse.quarantined("weather_lines").isEmpty()


def test_repartitioning_large_gzip_files_preserves_all_lines(
    sources, folders, monkeypatch
):
    monkeypatch.setattr("skyledger.operators.frames._LARGE_GZIP_BYTES", 1000)
    sources.write(f"air/{DAY}/large.gz", *map(str, range(5000)))
    sources.write(f"air/{DAY}/small.gz", "1")
    assert rows_of(folders.lines_for_parsing([DAY])) == rows_of(folders.lines([DAY]))


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("damage", ["1|2|3", "4", '5|"open', ""])
def test_bulk_load_rejects_malformed_file_before_writing(
    sources, warehouse, damage, multi_line
):
    table = warehouse.table(
        TableSpec("staging/pairs", {"folder_day": "date", "a": "string", "b": "string"})
    )
    input_dir = sources.write("pairs/pairs.csv", "a|b", damage, "6|7", "8|9").parent
    with pytest.raises(DataQualityError, match="pairs.csv"):
        staging.bulk_load(
            table, {DAY: str(input_dir)}, dialect=Dialect(multi_line=multi_line)
        )
    assert not table.exists()


def test_flattening_one_day_preserves_previous_days(sources, folders, warehouse):
    for day in (DAY, NEXT_DAY):
        sources.write(
            f"air/{day}/a.ndjson", make_air_line(f"{day}T00", 1, city="two\nlines")
        )
        assert staging.flatten_air_files(warehouse, folders, [day]).count() == 1
    table = warehouse.table(staging.BULK_STAGING)
    assert (
        staging.bulk_load(table, staging.flattened_folders(warehouse, DateRange())) == 2
    )
    assert rows_of(table.read(), "folder_day", "city") == [
        (DAY, "two\nlines"),
        (NEXT_DAY, "two\nlines"),
    ]


def test_import_stages_each_file_exactly_once_after_crash(sources, folders, warehouse):
    imports = AirImports(warehouse)
    sources.write(f"air/{DAY}/a [1].ndjson", AIR_READING, "cut off")
    with stopping_at(Journal, "put"):
        imports.run(folders)
    assert imports.records().isEmpty()
    sources.write(f"air/{DAY}/b.ndjson.gz", AIR_READING)
    assert (imports.run(folders), imports.run(folders)) == (1, None)
    assert rows_of(imports.records(), "file_name") == [
        ("a [1].ndjson",),
        ("b.ndjson.gz",),
    ]
    assert imports.rejected_lines().count() == 1


def test_strict_weather_jobs_fail_on_missing_file_or_overlong_fields(
    spark, sources, strict_warehouse
):
    settings = sources.settings(strict=True)
    with pytest.raises(DataQualityError, match="file of 2021 is missing"):
        weather_loads.daily_run(spark, settings, RUN_DATE)
    sources.write("years/2021.csv.gz", f"X{WEATHER_RECORD}")
    with pytest.raises(DataQualityError, match="table_name=weather_raw, field_name=id"):
        weather_loads.backfill(spark, settings, RUN_DATE)
    with pytest.raises(
        DataQualityError, match="weather_raw failed: field_name=id, reason=too_long"
    ):
        weather_staging.load_staging(
            strict_warehouse, settings.weather, settings.dialect
        )
    assert not weather_staging.staging_table(strict_warehouse, "weather_raw").exists()


@pytest.mark.parametrize("only_written", [False, True])
def test_strict_verification_is_not_skipped_after_lenient_run(
    spark, warehouse, strict_warehouse, only_written
):
    warehouse.facts.append(
        make_facts_df(spark, (*make_fact("2021-01-01", 1)[:-1], "too long"))
    )
    verify_warehouse(warehouse, only_written)
    with pytest.raises(DataQualityError, match="text_widths"):
        verify_warehouse(strict_warehouse, only_written)


def test_watermark_does_not_overflow_at_max_date(spark):
    (result,) = watermarks.find_watermarks(
        make_facts_df(spark, make_fact("9999-12-31", 1)), "date_", {"all": "true"}, DAY
    )
    assert result.watermark == date.max


def test_weather_streams_are_mutually_exclusive_per_warehouse(spark, warehouse):
    stream_df = spark.readStream.format("rate").load()
    date_range = weather.period(RUN_DATE)
    weather_streams.load_facts(stream_df, warehouse, date_range)
    with pytest.raises(ConfigurationError, match="cannot run beside"):
        weather_streams.load_facts_and_datamart(stream_df, warehouse, date_range, "GM")
