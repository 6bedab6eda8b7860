"""Point-in-time snapshots of a warehouse and its pending deliveries, stored as a folder of Parquet tables."""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.model import STAR_SCHEMA
from skyledger.operators.frames import to_ddl
from skyledger.sources import day_folders, ndjson, year_files
from skyledger.storage.scans import read_measurements
from skyledger.storage.warehouse import Warehouse

# Default run date for queries against a snapshot.
SNAPSHOT_DATE = date(2024, 1, 10)

_RELEASE_LINES = {"line_id": "bigint", "modified_at": "timestamp_ntz", "line": "string"}

TABLES = {
    **{spec.name: spec.columns for spec in STAR_SCHEMA},
    "weather_raw": {**year_files.COLUMNS, "published_on": "date"},
    "air_raw": ndjson.COLUMNS,
    "air_lines": {"line_id": "bigint", **day_folders.FILE_COLUMNS, "line": "string"},
    "station_lines": _RELEASE_LINES,
    "inventory_lines": _RELEASE_LINES,
    "country_lines": _RELEASE_LINES,
}

_MEASUREMENT_TABLES = ("climate_facts", "weather_raw", "air_raw", "air_lines")


class Snapshot:
    """Reads ``<folder>/<table>.parquet`` with its declared schema, e.g. ``snapshot["stations"]``.

    A live warehouse folder can also be read as a snapshot, but has no raw delivery tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        schema = to_ddl(TABLES[table])
        path = f"{self._folder}/{table}.parquet"
        try:
            if table in _MEASUREMENT_TABLES:
                return read_measurements(self._spark, schema, path)
            return self._spark.read.schema(schema).parquet(path)
        except AnalysisException:
            for warehouse_table in Warehouse(self._spark, self._folder).star_schema:
                if warehouse_table.spec.name == table and warehouse_table.exists():
                    return warehouse_table.read()
            raise
