"""The star schema: one fact table, four dimensions, a datamart and the standard KPI mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

WEATHER = "noaa"
AIR = "openaq"

DECIMAL = "decimal(28,10)"

CELSIUS = "°C"
MILLIMETRES = "mm"
MICROGRAMS = "µg/m³"  # Written with the micro sign U+00B5, not the Greek letter.
PPM = "ppm"

# Sentinel values that each source uses for a missing elevation.
UNKNOWN_WEATHER_ELEVATION = "-999.9"
UNKNOWN_AIR_ELEVATION = "-99999.9"

KPI = ("common_kpi_name", "common_unit")
SERIES = ("station_id", *KPI)
FACT_KEY = ("station_id", "date_", *KPI)


class Partitioning(NamedTuple):
    """A table's partition column and the SQL expression that derives it.

    Rows with the same ``cluster_by`` value are written to the same files.
    """

    column: str
    data_type: str
    expression: str
    cluster_by: str


def partition_by_year(date_column: str) -> Partitioning:
    return Partitioning("year", "int", f"year({date_column})", date_column)


def partition_by_month(date_column: str) -> Partitioning:
    return Partitioning("month", "date", f"trunc({date_column}, 'month')", "month")


def partition_by_column(column: str, data_type: str) -> Partitioning:
    return Partitioning(column, data_type, column, column)


@dataclass(frozen=True)
class TableSpec:
    """Schema, constraints and storage layout of a table.

    Key columns are always required; ``also_required`` lists additional non-nullable columns.
    ``widths`` are the maximum string lengths that strict loads accept, and ``sort_by``
    sorts the rows within each file so that filters on those columns can skip row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    also_required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.key, *self.also_required)


FACTS = TableSpec(
    "climate_facts",
    {
        "station_id": "string",
        "source": "string",
        "date_": "date",
        "common_kpi_name": "string",
        "common_unit": "string",
        "data_value": DECIMAL,
        "observ_time": "string",
    },
    key=FACT_KEY,
    also_required=("source",),
    widths={"common_kpi_name": 16, "common_unit": 8, "observ_time": 4},
    partitioning=partition_by_year("date_"),
    sort_by=("date_",),
)

STATIONS = TableSpec(
    "stations",
    {
        "station_id": "string",
        "source": "string",
        "latitude": DECIMAL,
        "longitude": DECIMAL,
        "elevation": DECIMAL,
        "country_id": "string",
        "name": "string",
    },
    key=("station_id",),
    also_required=("source",),
    widths={"country_id": 2, "name": 50},
)

INVENTORY = TableSpec(
    "station_inventory",
    {
        "station_id": "string",
        "source": "string",
        "common_kpi_name": "string",
        "common_unit": "string",
        "from_year": "int",
        "until_year": "int",
    },
    key=SERIES,
    also_required=("source",),
    widths={"common_kpi_name": 16, "common_unit": 8},
)

COUNTRIES = TableSpec(
    "countries",
    {"country_id": "string", "country": "string", "source": "string"},
    key=("country_id", "source"),
    widths={"country_id": 2},
)

MONTHLY_DATAMART = TableSpec(
    "monthly_datamart",
    {
        "station_id": "string",
        "month": "date",
        "max_tmax_c": "double",
        "min_tmin_c": "double",
        "avg_tmax_c": "double",
        "avg_tmin_c": "double",
        "sum_prcp": "double",
    },
    key=("station_id", "month"),
    partitioning=partition_by_year("month"),
)


class KpiMapping(NamedTuple):
    """Lookup row that maps a source's KPI name and unit to those used in the warehouse."""

    orig_kpi_name: str
    orig_unit: str
    common_kpi_name: str
    common_unit: str
    source: str
    description: str | None = None


KPI_NAMES = TableSpec(
    "kpi_names",
    dict.fromkeys(KpiMapping._fields, "string"),
    key=("orig_kpi_name", "orig_unit", "source"),
    also_required=KPI,
    widths={
        "orig_kpi_name": 16,
        "orig_unit": 8,
        "common_kpi_name": 16,
        "common_unit": 8,
    },
)

STAR_SCHEMA = (FACTS, STATIONS, INVENTORY, COUNTRIES, KPI_NAMES)

# KPI and unit mappings for the two built-in sources, included in every warehouse.
STANDARD_MAPPINGS = (
    KpiMapping(
        "PRCP",
        "1/10mm",
        "PRCP",
        MILLIMETRES,
        WEATHER,
        "Rain and melted snow of the day",
    ),
    KpiMapping(
        "SNOW", "mm", "SNOW", MILLIMETRES, WEATHER, "Snow that fell during the day"
    ),
    KpiMapping("SNWD", "mm", "SNWD", MILLIMETRES, WEATHER, "Height of the snow cover"),
    KpiMapping(
        "TMAX", "1/10°C", "TMAX", CELSIUS, WEATHER, "Highest air temperature of the day"
    ),
    KpiMapping(
        "TMIN", "1/10°C", "TMIN", CELSIUS, WEATHER, "Lowest air temperature of the day"
    ),
    KpiMapping("o3", PPM, "O3", PPM, AIR, "Ozone, share by volume"),
    KpiMapping("co", PPM, "CO", PPM, AIR, "Carbon monoxide, share by volume"),
    KpiMapping("no2", PPM, "NO2", PPM, AIR, "Nitrogen dioxide, share by volume"),
    KpiMapping("so2", PPM, "SO2", PPM, AIR, "Sulphur dioxide, share by volume"),
    KpiMapping("o3", MICROGRAMS, "O3", MICROGRAMS, AIR, "Ozone, mass concentration"),
    KpiMapping(
        "co", MICROGRAMS, "CO", MICROGRAMS, AIR, "Carbon monoxide, mass concentration"
    ),
    KpiMapping(
        "no2",
        MICROGRAMS,
        "NO2",
        MICROGRAMS,
        AIR,
        "Nitrogen dioxide, mass concentration",
    ),
    KpiMapping(
        "so2", MICROGRAMS, "SO2", MICROGRAMS, AIR, "Sulphur dioxide, mass concentration"
    ),
    KpiMapping(
        "pm25", MICROGRAMS, "PM25", MICROGRAMS, AIR, "Fine dust up to 2.5 micrometres"
    ),
    KpiMapping(
        "pm10", MICROGRAMS, "PM10", MICROGRAMS, AIR, "Dust up to 10 micrometres"
    ),
)
