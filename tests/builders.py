"""Builders for small test DataFrames and source files. All stations and measurements are synthetic."""

from __future__ import annotations

import gzip
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from skyledger.config import AirSource, Settings, WeatherSource
from skyledger.model import FACTS, MICROGRAMS
from skyledger.operators.frames import literal_frame

BERLIN = "GM000000001"
JERSEY = "US000000002"
ALPHA = "18b297b8c9ef30a6ccea14262425a366DE"


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(
    owner: object, name: str, when: Callable[..., bool] = lambda *args, **kwargs: True
) -> Iterator[None]:
    """Inject and expect a crash when the enclosed job calls ``owner.name`` with arguments that satisfy ``when``."""
    original = getattr(owner, name)

    def inject_crash(*args, **kwargs):
        if when(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, inject_crash)
        yield


def make_df(spark: SparkSession, rows: Iterable[Sequence], **columns: str) -> DataFrame:
    return literal_frame(spark, rows, columns)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    rows = (result.selectExpr(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def make_fact(
    day: str,
    value: float | None,
    station_id: str = BERLIN,
    kpi: str = "TMAX",
    source: str = "noaa",
) -> tuple:
    unit = {"TMAX": "°C", "TMIN": "°C", "PM25": MICROGRAMS}.get(kpi, "mm")
    return station_id, source, date.fromisoformat(day), kpi, unit, value, None


def make_facts_df(spark: SparkSession, *facts: tuple) -> DataFrame:
    return literal_frame(spark, facts, FACTS.columns)


def list_data_files(folder: str | Path) -> set[str]:
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def make_station_line(station_id: str, name: str, elevation: float = 51.0) -> str:
    return f"{station_id:<11} {52.45:>8.4f} {13.3:>9.4f} {elevation:>6.1f}    {name:<30} GSN     10381"


def make_inventory_line(
    station_id: str, element: str, start_year: int, end_year: int
) -> str:
    return (
        f"{station_id:<11} {52.45:>8.4f} {13.3:>9.4f} {element} {start_year} {end_year}"
    )


def make_air_line(utc_hour: str, value: object, **overrides: object) -> str:
    defaults = {
        "date": {"utc": f"{utc_hour}:00:00.000Z"},
        "parameter": "o3",
        "value": value,
        "unit": MICROGRAMS,
        "location": "Alpha",
        "city": "Berlin",
        "country": "DE",
        "coordinates": {"latitude": 52.5, "longitude": 13.4},
        "averagingPeriod": {"unit": "hours", "value": 1},
    }
    return json.dumps(defaults | overrides)


class SourceFolders:
    """Test directories of standalone files, in the layout that the two sources publish."""

    def __init__(self, root: Path) -> None:
        self.root = root
        for folder in ("years", "air"):
            (root / folder).mkdir()
        self.write("stations.txt", make_station_line(BERLIN, "BERLIN"))
        self.write("inventory.txt", make_inventory_line(BERLIN, "TMAX", 1876, 2021))
        self.write("countries.txt", "GM Germany")

    def write(self, name: str, *lines: str) -> Path:
        path = self.root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        return path

    def settings(self, **overrides: object) -> Settings:
        weather_paths = (
            str(self.root / name)
            for name in ("years", "stations.txt", "inventory.txt", "countries.txt")
        )
        air_source = AirSource(str(self.root / "air"))
        return Settings(
            str(self.root / "warehouse"),
            WeatherSource(*weather_paths),
            air_source,
            **overrides,
        )
