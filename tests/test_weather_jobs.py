"""End-to-end tests for the weather jobs, from source files to warehouse tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from skyledger.errors import DataQualityError
from skyledger.model import STANDARD_MAPPINGS
from skyledger.plans import setup, staging, watermarks, weather_loads
from skyledger.plans.datamart import build_datamart
from skyledger.plans.weather_dimensions import load_dimension
from skyledger.sources.fixed_width import STATION_LAYOUT
from skyledger.sources.releases import read_releases
from skyledger.sources.year_files import YearFiles
from tests.builders import (
    BERLIN,
    JERSEY,
    SourceFolders,
    list_data_files,
    make_fact,
    make_facts_df,
    make_df,
    make_inventory_line,
    rows_of,
    make_station_line,
    stopping_at,
)

RUN_DATE = date(2021, 3, 1)


@pytest.fixture
def sources(tmp_path, warehouse) -> SourceFolders:
    setup.add_mappings(warehouse, STANDARD_MAPPINGS)
    return SourceFolders(tmp_path)


def record(
    day: str,
    value: object,
    element: str = "TMAX",
    station: str = BERLIN,
    rest: str = ",,S,",
) -> str:
    return f"{station},{day},{element},{value},{rest}"


def test_backfill_loads_facts_that_aggregate_into_datamart(spark, sources, warehouse):
    sources.write(
        "years/2021.csv.gz",
        record("20210105", 50),
        record("20210106", 70, rest=",,S,0700"),
        record("20210105", -10, "TMIN"),
        record("20210106", -30, "TMIN", rest=",X,S,"),
        record("20210105", 5, "PRCP"),
        record("20210106", 10, "PRCP"),
        record("20210105", 20, "TAVG"),
        record("20210205", 12, "SNOW"),
        record("20210106", 70, rest=",,S,0700"),
        record("20210105", 100, station=JERSEY),
    )
    settings = sources.settings()
    assert watermarks.find_fact_watermark(
        warehouse.facts, "noaa", date(2021, 2, 1)
    ).watermark == date(2021, 2, 1)
    weather_loads.backfill(spark, settings, RUN_DATE)
    load_dimension(warehouse, settings.weather, "stations")

    assert rows_of(
        warehouse.facts.read(), "common_kpi_name", "double(data_value)", "observ_time"
    ) == [
        ("PRCP", 0.5, None),
        ("PRCP", 1.0, None),
        ("SNOW", 12.0, None),
        ("TMAX", 5.0, None),
        ("TMAX", 7.0, "0700"),
        ("TMAX", 10.0, None),
        ("TMIN", -3.0, None),
        ("TMIN", -1.0, None),
    ]
    assert watermarks.find_fact_watermark(
        warehouse.facts, "noaa", date(2021, 2, 1)
    ).watermark == date(2021, 2, 6)
    assert rows_of(
        build_datamart(
            warehouse.datamart, warehouse.facts.read(), warehouse.stations.read(), "GM"
        )
    ) == [
        (BERLIN, date(2021, 1, 1), 7.0, -3.0, 6.0, -2.0, 1.5),
        (BERLIN, date(2021, 2, 1), -9999.0, -9999.0, -9999.0, -9999.0, 0.0),
    ]


def test_datamart_is_overwritten_unless_keep_existing_is_set(spark, warehouse):
    stations_df = make_df(
        spark, [(BERLIN, "GM")], station_id="string", country_id="string"
    )

    def build_and_get_months(day: str, keep_existing: bool) -> list[tuple]:
        facts_df = make_facts_df(spark, make_fact(day, 1))
        return rows_of(
            build_datamart(
                warehouse.datamart, facts_df, stations_df, "GM", keep_existing
            ),
            "string(month)",
        )

    assert build_and_get_months("2021-01-05", keep_existing=True) == [("2021-01-01",)]
    assert build_and_get_months("2022-03-05", keep_existing=True) == [("2021-01-01",)]
    assert build_and_get_months("2022-03-05", keep_existing=False) == [("2022-03-01",)]


def test_watermark_lookup_searches_older_partitions(spark, warehouse):
    recent_rows = (
        make_fact(f"{year}-01-01", 1, source="openaq") for year in (2023, 2024)
    )
    warehouse.facts.append(
        make_facts_df(spark, make_fact("2021-12-31", None), *recent_rows)
    )
    assert watermarks.find_fact_watermark(
        warehouse.facts, "noaa", RUN_DATE
    ).watermark == date(2022, 1, 1)


def test_stations_and_countries_are_insert_only_and_inventory_is_upserted(
    sources, warehouse, tmp_path
):
    source = replace(sources.settings().weather, local_copies=str(tmp_path / "copies"))

    def load_all_dimensions() -> None:
        for name in source.dimension_files:
            load_dimension(warehouse, source, name)

    sources.write(
        "stations.txt",
        make_station_line(BERLIN, 'BERLIN-TEST "A"'),
        make_station_line(BERLIN, "BERLIN DUPLICATE", 99),
    )
    load_all_dimensions()
    sources.write(
        "stations.txt",
        make_station_line(BERLIN, "A RENAMED"),
        make_station_line(JERSEY, "PIPE|TOWN", -999.9),
        "XX1",
    )
    sources.write(
        "inventory.txt",
        *(
            make_inventory_line(BERLIN, element, 1876, 2022)
            for element in ("TMAX", "TAVG")
        ),
    )
    sources.write("countries.txt", "GM Deutschland", "US United States")
    load_all_dimensions()

    assert rows_of(
        warehouse.stations.read(), "station_id", "country_id", "elevation", "name"
    ) == [
        (BERLIN, "GM", 99, "BERLIN DUPLICATE"),
        (JERSEY, "US", Decimal("-999.9"), "PIPE|TOWN"),
    ]
    assert rows_of(warehouse.inventory.read()) == [
        (f"noaa{BERLIN}", "noaa", "TMAX", "°C", 1876, 2022)
    ]
    assert rows_of(warehouse.countries.read(), "country") == [
        ("Germany",),
        ("United States",),
    ]
    rejected_df = warehouse.quarantined("stations_file", {"line": "string"})
    assert rows_of(rejected_df, "line", "reason") == [("XX1", "bad_value")]


def test_inventory_ids_match_station_ids_with_empty_prefix(sources, warehouse):
    load_dimension(
        warehouse,
        replace(sources.settings().weather, inventory_id_prefix=""),
        "inventory",
    )
    assert rows_of(warehouse.inventory.read(), "station_id") == [(BERLIN,)]


def test_daily_run_quarantines_invalid_records_or_fails_in_strict_mode(
    spark, sources, warehouse
):
    invalid = [
        record("20210210", 1, station=" "),
        record("20210230", 1),
        record("20210211", "T"),
        record("20310101", 1),
    ]
    sources.write("years/2021.csv.gz", record("20210210", 10), *invalid)
    with pytest.raises(DataQualityError, match="missing_key"):
        weather_loads.daily_run(spark, sources.settings(strict=True), RUN_DATE)
    assert warehouse.facts.read().isEmpty() and warehouse.stations.read().isEmpty()

    weather_loads.daily_run(spark, sources.settings(), RUN_DATE)
    assert rows_of(warehouse.facts.read()) == [make_fact("2021-02-10", 1)]
    reasons = rows_of(warehouse.quarantined("weather_records"), "reason")
    assert reasons == [
        ("bad_date",),
        ("bad_value",),
        ("missing_key",),
        ("out_of_range",),
    ]


def test_strict_mode_fails_on_malformed_numbers(spark, sources, strict_warehouse):
    sources.write("years/2021.csv.gz", record("20210210", "T"))
    with pytest.raises(
        DataQualityError,
        match="table_name=year_files, check_name=bad_value, observed=1",
    ):
        weather_loads.backfill(spark, sources.settings(strict=True), RUN_DATE)
    sources.write("stations.txt", BERLIN)
    with pytest.raises(
        DataQualityError, match="table_name=stations, check_name=bad_value, observed=1"
    ):
        load_dimension(strict_warehouse, sources.settings().weather, "stations")


def test_backfill_resumes_after_last_completed_year(spark, sources, warehouse):
    sources.write("years/2020.csv.gz", record("20210102", 99))
    sources.write("years/2021.csv.gz", record("20210101", 10))
    sources.write("years/2022.csv.gz", record("20210101", 0), record("20220101", 20))
    backfill_args = (spark, sources.settings(), date(2022, 6, 1))
    with stopping_at(YearFiles, "parsed", when=lambda files, years: years == [2022]):
        weather_loads.backfill(*backfill_args, years_per_batch=1)

    assert weather_loads.backfill(*backfill_args) == [2022]
    assert rows_of(warehouse.facts.read()) == [
        make_fact("2021-01-01", 1),
        make_fact("2022-01-01", 2),
    ]
    assert weather_loads.backfill(*backfill_args) == []
    assert weather_loads.backfill(
        *backfill_args, first_date=date(2022, 1, 1), again=True
    ) == [2022]


@pytest.mark.parametrize("job", [weather_loads.backfill, weather_loads.daily_run])
def test_unclosed_quote_fails_completeness_check(spark, sources, job):
    sources.write(
        "years/2021.csv.gz/part.gz",
        record("20210101", 1, rest='",,,'),
        record("20210102", 2),
    )
    with pytest.raises(DataQualityError, match="n_lines=2, n_staged=1"):
        job(spark, sources.settings(strict=True), RUN_DATE)


def test_restaging_year_overwrites_only_its_partition(
    spark, sources, warehouse, tmp_path
):
    year_files = YearFiles(spark, str(tmp_path / "years"))
    for year in (2021, 2022):
        sources.write(f"years/{year}.csv.gz", record(f"{year}0101", "007"))
    table = staging.land_year_files(warehouse, year_files, [2021, 2022])
    files_2021 = list_data_files(table.partition_path(2021))
    sources.write("years/2022.csv.gz", record("20220102", '""'))
    staging.land_year_files(warehouse, year_files, [2022])
    staged_rows = rows_of(table.read(), "file_year", "date_", "data_value")
    assert staged_rows == [(2021, "20210101", "007"), (2022, "20220102", None)]
    assert list_data_files(table.partition_path(2021)) == files_2021


def test_reformat_fixed_width_quotes_all_fields_and_overwrites_output(
    spark, sources, warehouse
):
    for name in ("OLD", 'BERLIN-TEST "A"'):
        lines_df = read_releases(
            spark, str(sources.write("stations.txt", make_station_line(BERLIN, name)))
        )
        staging.reformat_fixed_width(warehouse, "stations", lines_df, STATION_LAYOUT)
    (path,) = Path(warehouse.root, "delimited/stations").rglob("part-*")
    assert path.read_text().splitlines() == [
        '"id"|"latitude"|"longitude"|"elevation"|"state"|"name"|"gsn_flag"|"hcn_crn_flag"|"wmo_id"',
        f'"{BERLIN}"|"52.4500"|"13.3000"|"51.0"|""|"BERLIN-TEST ""A"""|"GSN"|""|"10381"',
    ]
