"""Warehouse and source settings, usually read from a single JSON file."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column

from skyledger.errors import ConfigurationError
from skyledger.model import AIR, WEATHER, KpiMapping
from skyledger.sources.delimited import PIPE_DELIMITED, Dialect

FIRST_DATE = date(2021, 2, 1)
DATAMART_COUNTRY = "GM"

YEAR_FILES = "year_files"
DAY_FOLDERS = "day_folders"


@dataclass(frozen=True)
class Expectation:
    """A data quality check that a table aggregate (SQL string or Column) equals or differs from ``value``."""

    table_name: str
    check_name: str
    measure: str | Column
    value: int = 0
    must_equal: bool = True


@dataclass(frozen=True)
class WeatherSource:
    """Settings for the weather source, which publishes yearly files and three fixed-width files.

    If ``local_copies`` is set, the fixed-width files are cached in that folder and fetched only
    when they change. An empty ``inventory_id_prefix`` makes inventory IDs equal station IDs.
    ``expectations`` must target 'year_files', 'stations', 'inventory' or 'countries'.
    """

    year_files: str
    stations_file: str
    inventory_file: str
    countries_file: str
    first_date: date = FIRST_DATE
    local_copies: str | None = None
    inventory_id_prefix: str = WEATHER
    expectations: tuple[Expectation, ...] = ()

    def __post_init__(self) -> None:
        _validate_expectation_tables(
            self.expectations, [YEAR_FILES, *self.dimension_files]
        )

    @property
    def dimension_files(self) -> dict[str, str]:
        return {
            "stations": self.stations_file,
            "inventory": self.inventory_file,
            "countries": self.countries_file,
        }


@dataclass(frozen=True)
class AirSource:
    """Settings for the air-quality source, which publishes one folder of NDJSON files per day.

    ``expectations`` must target 'day_folders' and are checked for each folder. If ``require_complete``
    is set, a line that cannot be parsed as a record fails the load even outside strict mode.
    """

    day_folders: str
    first_date: date = FIRST_DATE
    file_pattern: str = "*.ndjson*"
    expectations: tuple[Expectation, ...] = ()
    require_complete: bool = False

    def __post_init__(self) -> None:
        _validate_expectation_tables(self.expectations, [DAY_FOLDERS])


@dataclass(frozen=True)
class ExtraSource:
    """An additional feed of readings in any format that Spark supports.

    ``station_id``, ``day``, ``kpi``, ``value`` and ``unit`` are SQL expressions over the feed's
    columns. A feed without ``unit`` is mapped by KPI name alone.
    """

    name: str
    path: str
    station_id: str
    day: str
    kpi: str
    value: str
    mappings: tuple[KpiMapping, ...]
    unit: str | None = None
    format: str = "parquet"
    schema: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class AddedKpi:
    """An additional KPI for a built-in source. Weather values are divided by ``divisor``."""

    mapping: KpiMapping
    divisor: int = 1

    def __post_init__(self) -> None:
        if self.mapping.source not in (WEATHER, AIR):
            raise ConfigurationError(f"{self.mapping.source} is not a built-in source")
        if self.divisor < 1 or (self.divisor != 1 and self.mapping.source != WEATHER):
            raise ConfigurationError(
                "a divisor is a positive whole number, and only weather measures have one"
            )


@dataclass(frozen=True)
class Settings:
    """Job configuration, excluding the run date.

    In ``strict`` mode a failed check aborts the job before it loads anything from the delivery;
    otherwise the failure is logged and the invalid rows are quarantined. ``dialect`` and
    ``delimited_pattern`` describe the delimited files that staging jobs write and bulk-load.
    """

    warehouse: str
    weather: WeatherSource
    air: AirSource
    extra_sources: tuple[ExtraSource, ...] = ()
    datamart_country: str = DATAMART_COUNTRY
    strict: bool = False
    added_kpis: tuple[AddedKpi, ...] = ()
    dialect: Dialect = PIPE_DELIMITED
    delimited_pattern: str = "*.csv*"


def parse_settings(json_text: str) -> Settings:
    """Parse settings from JSON whose keys match the dataclass field names."""
    try:
        config = json.loads(json_text)
        parsed_sections = {
            "weather": WeatherSource(**_parse_source_fields(config["weather"])),
            "air": AirSource(**_parse_source_fields(config["air"])),
            "extra_sources": tuple(
                map(_parse_extra_source, config.get("extra_sources", ()))
            ),
            "added_kpis": tuple(map(_parse_added_kpi, config.get("added_kpis", ()))),
            "dialect": Dialect(**config.get("dialect", {})),
        }
        return Settings(**(config | parsed_sections))
    except KeyError as error:
        raise ConfigurationError(f"the settings lack {error}") from error
    except (TypeError, ValueError) as error:
        raise ConfigurationError(f"invalid settings: {error}") from error


def _validate_expectation_tables(
    expectations: Sequence[Expectation], allowed_tables: Sequence[str]
) -> None:
    for expectation in expectations:
        if expectation.table_name not in allowed_tables:
            raise ConfigurationError(
                f"{expectation.check_name} must concern one of {', '.join(allowed_tables)}"
            )


def _parse_source_fields(source_config: dict[str, Any]) -> dict[str, Any]:
    return source_config | {
        "first_date": date.fromisoformat(
            source_config.get("first_date", str(FIRST_DATE))
        ),
        "expectations": tuple(
            Expectation(**fields) for fields in source_config.get("expectations", ())
        ),
    }


def _parse_extra_source(members: dict[str, Any]) -> ExtraSource:
    mappings = tuple(
        KpiMapping(source=members["name"], **row) for row in members["mappings"]
    )
    return ExtraSource(**(members | {"mappings": mappings}))


def _parse_added_kpi(members: dict[str, Any]) -> AddedKpi:
    return AddedKpi(**(members | {"mapping": KpiMapping(**members["mapping"])}))
