"""Build dimension rows from the parsed fields of the weather source's fixed-width files.

Each builder accepts any number of releases and gives the same result as loading them in chronological
order: the earliest version for insert-only tables and the latest version for upserted tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from skyledger.feeds.lookup import map_kpis
from skyledger.feeds.rejects import (
    BAD_VALUE,
    MISSING_KEY,
    ValidationRules,
    filter_valid_rows,
)
from skyledger.functions.text import as_decimal, is_blank, is_number
from skyledger.model import SERIES, WEATHER
from skyledger.operators.keys import first_per_key

POSITION_COLUMNS = ("latitude", "longitude", "elevation")
STATION_DETAIL_COLUMNS = ("name", *POSITION_COLUMNS)

_YEAR_PATTERN = r"^\d{4}\z"


def station_requirements() -> ValidationRules:
    """Return rules requiring an ID and numeric coordinates and elevation. Range checks are left to the audits."""
    return {
        MISSING_KEY: ~is_blank("id"),
        BAD_VALUE: is_number("latitude")
        & is_number("longitude")
        & is_number("elevation"),
    }


def inventory_requirements() -> ValidationRules:
    """Return rules requiring an ID and two four-digit years. The order of the years is not checked."""
    return {
        MISSING_KEY: ~is_blank("id"),
        BAD_VALUE: col("from_year").rlike(_YEAR_PATTERN)
        & col("until_year").rlike(_YEAR_PATTERN),
    }


def country_requirements() -> ValidationRules:
    return {MISSING_KEY: ~is_blank("country_id")}


def parse_station_records(raw: DataFrame) -> DataFrame:
    """Return ``station_id``, ``modified_at`` and the typed station attributes for every valid record."""
    return filter_valid_rows(raw, station_requirements()).select(
        col("id").alias("station_id"),
        "modified_at",
        "name",
        *(as_decimal(name).alias(name) for name in POSITION_COLUMNS),
    )


def stations(raw: DataFrame) -> DataFrame:
    """Return the earliest record per station, using the first two characters of its ID as ``country_id``."""
    earliest = first_per_key(
        parse_station_records(raw),
        ["station_id"],
        ["modified_at", *STATION_DETAIL_COLUMNS],
        STATION_DETAIL_COLUMNS,
    )
    return earliest.withColumns(
        {"source": lit(WEATHER), "country_id": expr("left(station_id, 2)")}
    )


def inventory(
    raw: DataFrame, kpi_names: DataFrame, id_prefix: str = WEATHER
) -> DataFrame:
    """Return the latest record per series, breaking ties within a release by the highest ``until_year``."""
    records = map_kpis(
        filter_valid_rows(raw, inventory_requirements()), kpi_names, WEATHER, "element"
    ).withColumns(
        {
            "station_id": concat(lit(id_prefix), "id"),
            "from_year": col("from_year").try_cast("int"),
            "until_year": col("until_year").try_cast("int"),
        }
    )
    modified_at_desc = "TIMESTAMP_NTZ '1970-01-01' - modified_at"
    latest = first_per_key(
        records,
        SERIES,
        [modified_at_desc, "-until_year", "from_year"],
        ["from_year", "until_year"],
    )
    return latest.withColumn("source", lit(WEATHER))


def countries(raw: DataFrame) -> DataFrame:
    """Return the earliest record per country, breaking ties within a release by ascending name."""
    records = filter_valid_rows(raw, country_requirements())
    earliest = first_per_key(
        records, ["country_id"], ["modified_at", "country"], ["country"]
    )
    return earliest.withColumn("source", lit(WEATHER))
