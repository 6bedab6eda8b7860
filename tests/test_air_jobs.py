"""End-to-end tests for the air-quality jobs, from source files to warehouse tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from skyledger.errors import DataQualityError
from skyledger.functions.dates import DateRange
from skyledger.model import MICROGRAMS, STANDARD_MAPPINGS, TableSpec
from skyledger.plans import air_loads, setup, staging
from skyledger.sources.day_folders import DayFolders
from skyledger.sources.delimited import Dialect
from skyledger.sources.ndjson import FIELDS
from tests.builders import ALPHA, SourceFolders, make_air_line, rows_of, stopping_at

DAY = date(2021, 2, 1)
RUN_DATE = date(2021, 2, 2)


@pytest.fixture
def sources(tmp_path, warehouse) -> SourceFolders:
    setup.add_mappings(warehouse, STANDARD_MAPPINGS)
    return SourceFolders(tmp_path)


@pytest.fixture
def folders(spark, tmp_path) -> DayFolders:
    return DayFolders(spark, str(tmp_path / "air"))


def test_daily_run_loads_stations_and_means_from_previous_day(
    spark, sources, warehouse
):
    midnight = "2021-02-01T00"
    sources.write(f"air/{DAY}/a.ndjson", make_air_line(midnight, 40), "cut off")
    sources.write(
        f"air/{DAY}/b.ndjson.gz",
        make_air_line("2021-02-01T01", 50),
        make_air_line(
            "2021-02-01T02", 900, averagingPeriod={"unit": "hours", "value": 24}
        ),
        make_air_line(
            "2021-02-01T03", 900, averagingPeriod={"unit": "hours", "value": 1.0}
        ),
        make_air_line("2021-01-31T23", 900),
        make_air_line(midnight, 0.021, unit="ppm"),
        make_air_line(
            midnight, 3, parameter="bc", location="Beta", city="Paris", country="FR"
        ),
        make_air_line(midnight, 12, parameter="pm10", city=None),
        make_air_line(midnight, 12, parameter="pm10", location=None),
        make_air_line(
            midnight,
            None,
            parameter="pm25",
            location="Delta",
            city="Lyon",
            country="FR",
        ),
    )
    sources.write(f"air/{DAY}/index.html", "<html>")
    sources.write(
        f"air/{RUN_DATE}/still-growing.ndjson", make_air_line("2021-02-02T00", 1)
    )
    with pytest.raises(
        DataQualityError,
        match="folder_day=2021-02-01, .*check_name=missing_key, observed=1",
    ):
        air_loads.daily_run(spark, sources.settings(strict=True), RUN_DATE)
    assert warehouse.stations.read().isEmpty()

    air_loads.daily_run(spark, sources.settings(), RUN_DATE)
    null_city_station_id = "6a0939c0fa9eeb2dbba871578b3d6e1cDE"
    assert rows_of(warehouse.facts.read()) == [
        (ALPHA, "openaq", DAY, "O3", "ppm", Decimal("0.021"), None),
        (ALPHA, "openaq", DAY, "O3", MICROGRAMS, 45, None),
        (null_city_station_id, "openaq", DAY, "PM10", MICROGRAMS, 12, None),
    ]
    assert rows_of(
        warehouse.stations.read(), "station_id", "name", "double(elevation)"
    ) == [
        (ALPHA, "Alpha", -99999.9),
        ("5a4e91a089c5e9c964772cdf74bcf787FR", "Delta", -99999.9),
        (null_city_station_id, "Alpha", -99999.9),
        ("7fca9173c61cfbec38716ab7c9e75b06FR", "Beta", -99999.9),
    ]
    assert rows_of(warehouse.quarantined("air_lines", {"line": "string"}), "line") == [
        ("cut off",)
    ]
    assert rows_of(warehouse.quarantined("air_records"), "reason") == [
        ("bad_value",),
        ("missing_key",),
    ]


def test_strict_run_fails_on_missing_folder(spark, sources):
    with pytest.raises(DataQualityError, match="2021-02-01 is missing"):
        air_loads.daily_run(spark, sources.settings(strict=True), RUN_DATE)


def test_catch_up_resumes_and_keeps_mean_from_earliest_folder(
    spark, sources, warehouse
):
    sources.write("air/2021-02-01/a.ndjson", make_air_line("2021-02-01T00", 40))
    sources.write(
        "air/2021-02-02/a.ndjson",
        make_air_line("2021-02-01T00", 80),
        make_air_line("2021-02-02T00", 10),
    )
    args = (spark, sources.settings(), date(2021, 2, 9), DateRange(DAY, RUN_DATE))
    with stopping_at(
        DayFolders, "lines", when=lambda folders, days: days == [RUN_DATE]
    ):
        air_loads.catch_up(*args, days_per_batch=1)

    assert air_loads.catch_up(*args) == [RUN_DATE]
    assert rows_of(warehouse.facts.read(), "date_", "data_value") == [
        (DAY, 40),
        (RUN_DATE, 10),
    ]
    assert air_loads.catch_up(*args) == []
    sources.write(
        "air/2021-02-01/late.ndjson", make_air_line("2021-02-01T05", 5, parameter="no2")
    )
    assert air_loads.catch_up(*args) == [DAY]


def test_completeness_check_excludes_headers_only_when_configured(
    sources, folders, strict_warehouse
):
    sources.write(f"air/{DAY}/a.ndjson", "header", "{}", "{}", "{}")
    sources.write(f"air/{DAY}/b.ndjson", "header")
    report_df = staging.stage_air_files(strict_warehouse, folders, [DAY], header=True)
    assert rows_of(report_df, "n_lines", "n_staged", "folder_complete") == [
        (0, 0, True),
        (3, 3, True),
    ]
    with pytest.raises(DataQualityError, match="n_lines=5, n_staged=3"):
        staging.stage_air_files(strict_warehouse, folders, [DAY])


def test_flattened_files_have_fifteen_columns_and_preserve_raw_text(
    sources, folders, warehouse
):
    sources.write(
        f"air/{DAY}/a.ndjson",
        make_air_line("2021-02-01T00", 1e-05, location='A|"B"'),
        "[]",
    )
    staging.flatten_air_files(warehouse, folders, [DAY])
    (path,) = Path(warehouse.root, f"delimited/air/folder_day={DAY}").rglob("part-*")
    assert path.read_text().splitlines() == [
        "|".join(FIELDS),
        f'2021-02-01T00:00:00.000Z||o3|1e-05|{MICROGRAMS}|"A|""B"""|Berlin|DE|52.5|13.4||||hours|1',
    ]
    assert warehouse.quarantined("air_lines").count() == 1


def test_bulk_load_appends_or_truncates(sources, warehouse):
    table = warehouse.table(
        TableSpec("staging/notes", {"folder_day": "date", "note": "string"})
    )

    def load(note: str, mode: str) -> list[tuple]:
        sources.write(f"{note}/readme.txt", "note", "not data")
        folder = sources.write(f"{note}/notes.csv.gz", "note", f"'{note};'").parent
        assert (
            staging.bulk_load(
                table,
                {DAY: str(folder)},
                mode,
                Dialect(delimiter=";", quote="'"),
                "*.csv.gz",
            )
            == 1
        )
        return rows_of(table.read(), "note")

    assert load("a", staging.APPEND) == [("a;",)]
    assert load("b", staging.APPEND) == [("a;",), ("b;",)]
    assert load("c", staging.TRUNCATE) == [("c;",)]
