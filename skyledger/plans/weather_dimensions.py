"""Load the weather source's station, inventory and country files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from skyledger.config import WeatherSource
from skyledger.feeds import weather_dimensions as feed
from skyledger.feeds.rejects import ValidationRules, rejected
from skyledger.quality.constraints import WEATHER_FIELD_WIDTHS, check_widths
from skyledger.quality.expectations import check_delivery
from skyledger.session import run_concurrently
from skyledger.sources.fixed_width import (
    COUNTRY_LAYOUT,
    INVENTORY_LAYOUT,
    STATION_LAYOUT,
    Layout,
)
from skyledger.sources.releases import LocalMirror, read_releases
from skyledger.storage.warehouse import Warehouse


def _store_stations(
    warehouse: Warehouse, source: WeatherSource, fields: DataFrame
) -> None:
    warehouse.stations.insert_new(feed.stations(fields))


def _store_inventory(
    warehouse: Warehouse, source: WeatherSource, fields: DataFrame
) -> None:
    inventory_df = feed.inventory(
        fields, warehouse.kpi_names.read(), source.inventory_id_prefix
    )
    warehouse.inventory.merge(inventory_df, update=["from_year", "until_year"])


def _store_countries(
    warehouse: Warehouse, source: WeatherSource, fields: DataFrame
) -> None:
    warehouse.countries.insert_new(feed.countries(fields))


class _Dimension(NamedTuple):
    table_name: str
    layout: Layout
    requirements: Callable[[], ValidationRules]
    store: Callable[[Warehouse, WeatherSource, DataFrame], None]


DIMENSIONS = {
    "stations": _Dimension(
        "station_lines", STATION_LAYOUT, feed.station_requirements, _store_stations
    ),
    "inventory": _Dimension(
        "inventory_lines",
        INVENTORY_LAYOUT,
        feed.inventory_requirements,
        _store_inventory,
    ),
    "countries": _Dimension(
        "country_lines", COUNTRY_LAYOUT, feed.country_requirements, _store_countries
    ),
}


def read_dimensions(
    warehouse: Warehouse,
    source: WeatherSource,
    names: Sequence[str] = tuple(DIMENSIONS),
) -> dict[str, DataFrame]:
    """Parse the named fixed-width files and check for blank keys and, in strict mode, field width violations."""
    paths = {name: source.dimension_files[name] for name in names}
    if source.local_copies:
        mirror = LocalMirror(warehouse.spark, source.local_copies)
        mirror.refresh(paths)
        paths = {name: mirror.path(name) for name in names}

    def read_and_validate(name: str) -> DataFrame:
        fields = DIMENSIONS[name].layout.cut(
            read_releases(warehouse.spark, paths[name])
        )
        check_delivery(
            name,
            fields,
            DIMENSIONS[name].requirements(),
            warehouse.strict,
            source.expectations,
        )
        if warehouse.strict:
            check_widths(
                {DIMENSIONS[name].table_name: fields}, WEATHER_FIELD_WIDTHS, strict=True
            )
        return fields

    return dict(
        zip(
            names,
            run_concurrently(
                warehouse.spark, *(partial(read_and_validate, name) for name in names)
            ),
        )
    )


def store_dimensions(
    warehouse: Warehouse, source: WeatherSource, files: dict[str, DataFrame]
) -> None:
    """Insert new stations and countries, upsert the inventory, and quarantine rejected lines."""
    release_id = date_format("modified_at", "yyyyMMdd-HHmmss")
    tasks = []
    for name, fields in files.items():
        dimension = DIMENSIONS[name]
        rejected_lines = rejected(fields, dimension.requirements()).select(
            "line", "modified_at", "reason"
        )
        tasks.append(
            partial(warehouse.quarantine, f"{name}_file", rejected_lines, release_id)
        )
        tasks.append(partial(dimension.store, warehouse, source, fields))
    run_concurrently(warehouse.spark, *tasks)


def load_dimension(warehouse: Warehouse, source: WeatherSource, name: str) -> None:
    """Validate and load one dimension: 'stations', 'inventory' or 'countries'."""
    store_dimensions(warehouse, source, read_dimensions(warehouse, source, [name]))
