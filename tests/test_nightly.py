"""End-to-end tests for the nightly refresh and the other CLI commands."""

from __future__ import annotations

import json
import subprocess
import sys
from dataclasses import asdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml.regression import LinearRegressionModel

from skyledger.cli import main
from skyledger.config import parse_settings
from skyledger.errors import ConfigurationError, DataQualityError
from skyledger.model import STANDARD_MAPPINGS, KpiMapping
from skyledger.plans import air_loads, nightly, setup
from skyledger.plans.queries import warehouse_setup
from skyledger.sources.snapshot import Snapshot
from tests.builders import (
    BERLIN,
    SourceFolders,
    make_air_line,
    make_fact,
    make_facts_df,
    rows_of,
    stopping_at,
)

RUN_DATE = date(2021, 2, 3)
BUOY_SOURCE_CONFIG = {
    "name": "buoys",
    "format": "csv",
    "schema": "buoy string, taken string, measure string, amount string",
    "station_id": "concat('buoy', buoy)",
    "day": "left(taken, 10)",
    "kpi": "measure",
    "value": "amount",
    "mappings": [
        {
            "orig_kpi_name": "sst",
            "orig_unit": "°C",
            "common_kpi_name": "SST",
            "common_unit": "°C",
        }
    ],
}


@pytest.fixture
def sources(tmp_path) -> SourceFolders:
    sources = SourceFolders(tmp_path)
    sources.write("years/2021.csv.gz", f"{BERLIN},20210201,TMAX,50,,,S,")
    sources.write("air/2021-02-02/a.ndjson.gz", make_air_line("2021-02-02T00", 40))
    sources.write(
        "air/2021-02-03/unfinished.ndjson.gz", make_air_line("2021-02-03T00", 40)
    )
    sources.write(
        "buoys.csv",
        "1,2021-02-02 01:00,sst,3",
        "1,2021-02-02 02:00,sst,4",
        "1,soon,sst,4",
        "1,2021-02-02,x,1",
    )
    return sources


@pytest.fixture
def config(sources, tmp_path) -> list[str]:
    settings = asdict(sources.settings()) | {
        "extra_sources": [BUOY_SOURCE_CONFIG | {"path": str(tmp_path / "buoys.csv")}]
    }
    return [
        "--config",
        str(sources.write("settings.json", json.dumps(settings, default=str))),
    ]


def in_another_process(arguments: list[str]) -> int:
    command = [sys.executable, "-m", "skyledger", *arguments, "--master", "local[2]"]
    return subprocess.run(
        command, cwd=Path(__file__).parents[1], timeout=600
    ).returncode


def test_refresh_loads_all_sources_idempotently(spark, config, warehouse, tmp_path):
    for name in ("first", "second"):
        assert (
            main(
                [
                    "refresh",
                    *config,
                    "--run-date",
                    str(RUN_DATE),
                    "--output",
                    str(tmp_path / name),
                ]
            )
            == 0
        )
    first_report, second_report = (
        rows_of(spark.read.parquet(str(tmp_path / name)))
        for name in ("first", "second")
    )
    assert [
        row
        for row in first_report
        if row[0] in ("climate_facts", "kpi_names", "monthly_datamart")
    ] == [
        ("climate_facts", "buoys", 0, 1),
        ("climate_facts", "noaa", 0, 1),
        ("climate_facts", "openaq", 0, 1),
        ("kpi_names", "buoys", 0, 1),
        ("kpi_names", "noaa", 0, 5),
        ("kpi_names", "openaq", 0, 10),
        ("monthly_datamart", "all", 0, 1),
    ]
    assert second_report == [
        (table, source, rows_after, rows_after)
        for table, source, _, rows_after in first_report
    ]
    assert rows_of(
        warehouse.facts.read().filter("source = 'buoys'"), "station_id", "data_value"
    ) == [("buoy1", 3.5)]
    assert rows_of(warehouse.quarantined("buoys_records"), "reason") == [("bad_date",)]
    assert not list(Path(warehouse.root, "_staging").iterdir())


def test_failed_refresh_preserves_staging_and_skips_datamart(spark, sources, warehouse):
    with stopping_at(air_loads, "load_folders"):
        nightly.refresh(spark, sources.settings(), RUN_DATE)
    assert not warehouse.datamart.exists()
    assert list(Path(warehouse.root, "_staging").rglob("*.parquet"))

    nightly.refresh(spark, sources.settings(), RUN_DATE)
    assert rows_of(warehouse.facts.read(), "source", "data_value") == [
        ("noaa", 5),
        ("openaq", 40),
    ]
    assert warehouse.datamart.read().count() == 1


def test_duplicate_key_fails_verification(spark, sources, warehouse):
    warehouse.facts.append(
        make_facts_df(spark, make_fact("2021-01-01", 1), make_fact("2021-01-01", 2))
    )
    with pytest.raises(
        DataQualityError, match="table_name=climate_facts, check_name=unique_key"
    ):
        nightly.refresh(spark, sources.settings(), RUN_DATE)
    assert not warehouse.datamart.exists()


def test_individual_commands_run_against_same_warehouse(
    spark, config, warehouse, tmp_path, capsys
):
    for command in ("setup", "backfill", "weather", "air", "catch-up"):
        assert main([command, *config, "--run-date", str(RUN_DATE)]) == 0
    export_args = [
        "export",
        str(tmp_path / "slice"),
        "--countries",
        "GM",
        "--from",
        "2021-02-01",
        "--delimiter",
        ";",
    ]
    for command in (
        ["verify"],
        ["compact"],
        ["datamart"],
        ["fetch", "lab"],
        export_args,
    ):
        assert main([*command, *config]) == 0
    (export_file,) = (tmp_path / "slice").glob("part-*")
    assert export_file.read_text().splitlines()[1].endswith(";Germany")

    capsys.readouterr()
    main(
        [
            "sql",
            "SELECT concat(count(*), ' facts') FROM climate_facts JOIN stations USING (station_id)",
            *config,
        ]
    )
    assert "2 facts" in capsys.readouterr().out
    main(["query", "station_day_wide", warehouse.root])
    assert BERLIN in capsys.readouterr().out
    main(["queries"])
    assert "station_day_wide: The facts with one row" in capsys.readouterr().out


def test_repair_applies_corrections_and_backfills_air_dimensions(
    spark, sources, config, warehouse
):
    run_args = [*config, "--run-date", str(RUN_DATE)]
    for command in ("weather", "air"):
        main([command, *run_args])
    sources.write(
        "air/2021-02-02/b.ndjson",
        make_air_line("2021-02-02T00", 10),
        make_air_line("2021-02-02T01", 20),
    )
    assert main(["repair-air", *run_args]) == main(["stream-air", *config]) == 0

    assert rows_of(warehouse.facts.read(), "source", "data_value") == [
        ("noaa", 5),
        ("openaq", 15),
    ]
    assert rows_of(warehouse.stations.read(), "name", "elevation") == [
        ("Alpha", 51),
        ("BERLIN", 51),
    ]
    assert rows_of(warehouse.inventory.read(), "source", "from_year") == [
        ("noaa", 1876),
        ("openaq", 2021),
    ]
    assert rows_of(warehouse.countries.read(), "country_id") == [("DE",), ("GM",)]
    assert spark.read.parquet(f"{warehouse.root}/staging/air_stream").count() == 4


def test_staging_commands_use_configured_dialect(spark, sources, warehouse):
    settings = asdict(sources.settings()) | {"dialect": {"delimiter": ";"}}
    settings["added_kpis"] = [
        {
            "mapping": BUOY_SOURCE_CONFIG["mappings"][0] | {"source": "noaa"},
            "divisor": 10,
        }
    ]
    config = [
        "--config",
        str(sources.write("settings.json", json.dumps(settings, default=str))),
    ]
    for command in ("reformat", "stage-weather", "import-air"):
        assert main([command, *config]) == 0
    for command in (
        "setup",
        "flatten",
        "bulk-load",
        "add-kpis",
        "air-extremes",
        "withdraw",
    ):
        assert main([command, *config, "--run-date", str(RUN_DATE)]) == 0
    assert all(
        ";" in path.read_text()
        for path in Path(warehouse.root, "delimited").rglob("part-*")
    )
    tables = ("weather_raw", "station_lines", "air_imports", "air_bulk")
    assert [
        spark.read.parquet(f"{warehouse.root}/staging/{table}").count()
        for table in tables
    ] == [1, 1, 2, 1]
    assert rows_of(warehouse.facts.read(), "common_kpi_name") == [
        ("O3_MAX",),
        ("O3_MEDIAN",),
        ("O3_MIN",),
    ]
    assert rows_of(warehouse.lookup().filter("divisor = 10"), "common_kpi_name") == [
        ("SST",)
    ]


def test_built_tables_and_models_are_persisted_in_warehouse(
    spark, config, warehouse, data_dir, tmp_path
):
    snapshot = Snapshot(spark, str(data_dir / "sf0.001"))
    for table in (warehouse.facts, warehouse.stations, warehouse.kpi_names):
        table.append(snapshot[table.spec.name])
    keys_per_run = []
    for run_cli in (main, in_another_process):
        assert run_cli(["build", "fact_surrogate_keys", *config]) == 0
        keys_per_run.append(
            rows_of(spark.read.parquet(f"{warehouse.root}/station_keys"))
        )
    assert keys_per_run[0] == keys_per_run[1] != []
    assert in_another_process(["build", "pm25_next_day_forecast", *config]) == 0
    assert LinearRegressionModel.load(
        warehouse.journal.get("models/fine_dust_level")
    ).numFeatures

    snapshot["air_raw"].write.parquet(str(tmp_path / "inbox"))
    assert main(["stream", "latest-readings", str(tmp_path / "inbox"), *config]) == 0
    assert spark.read.parquet(f"{warehouse.root}/latest_readings").count() > 0


@pytest.mark.parametrize(
    "text", ["", "{}", '{"warehouse": "w", "weather": {"colour": 1}, "air": {}}']
)
def test_invalid_settings_are_reported(spark, tmp_path, text):
    with pytest.raises(ConfigurationError):
        parse_settings(text)
    (tmp_path / "settings.json").write_text(text)
    assert main(["setup", "--config", str(tmp_path / "settings.json")]) == 1


def test_failed_custom_expectation_aborts_strict_load(
    spark, sources, warehouse, caplog
):
    settings = asdict(sources.settings(strict=True))
    settings["air"]["expectations"] = [
        {"table_name": "day_folders", "check_name": "tiny", "measure": "count(*) < 10"}
    ]
    path = sources.write("strict.json", json.dumps(settings, default=str))
    assert main(["air", "--config", str(path), "--run-date", str(RUN_DATE)]) == 1
    assert "check_name=tiny" in caplog.text and warehouse.facts.read().isEmpty()
    with pytest.raises(ConfigurationError, match="tiny must concern"):
        parse_settings(
            path.read_text().replace(
                '"table_name": "day_folders"', '"table_name": "stations"'
            )
        )


def test_example_settings_are_valid():
    settings = parse_settings(
        (Path(__file__).parents[1] / "examples" / "settings.json").read_text(
            encoding="utf-8"
        )
    )
    assert settings.extra_sources[0].mappings[0].source == "buoys"


def test_setup_inserts_missing_mappings_and_preserves_existing_rows(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.001")
    existing = rows_of(Snapshot(spark, snapshot_dir)["kpi_names"])
    existing_keys = {(name, unit, source) for name, unit, _, _, source, _ in existing}
    missing = [
        row
        for row in STANDARD_MAPPINGS
        if (row.orig_kpi_name, row.orig_unit, row.source) not in existing_keys
    ]
    expected = [(*row, False) for row in existing] + [(*row, True) for row in missing]
    assert missing and sorted(
        rows_of(warehouse_setup(spark, snapshot_dir)), key=str
    ) == sorted(expected, key=str)


def test_conflicting_mappings_are_rejected(warehouse):
    with pytest.raises(ConfigurationError):
        setup.add_mappings(
            warehouse,
            [KpiMapping("t", "C", name, "°C", "buoys") for name in ("SST", "TMAX")],
        )
