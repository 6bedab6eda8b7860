"""Run jobs against a snapshot without modifying it or a production warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import AirSource, Settings, WeatherSource
from skyledger.model import FACTS
from skyledger.operators.frames import to_ddl
from skyledger.operators.keys import repartition_if_oversized
from skyledger.session import run_concurrently
from skyledger.sources.day_folders import DayFolders
from skyledger.sources.releases import write_releases
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.year_files import YearFiles
from skyledger.storage.scratch import create_scratch_folder
from skyledger.storage.warehouse import Warehouse

STORED_TABLES = (
    "climate_facts",
    "stations",
    "station_inventory",
    "countries",
    "kpi_names",
)
DIMENSION_FILES = ("station_lines", "inventory_lines", "country_lines")


class Sandbox:
    """A temporary warehouse and source folders that are deleted when the application exits.

    ``restore`` lists the snapshot tables to load. Warehouse tables are copied into the
    warehouse, and raw deliveries are written unchanged in their original source file formats.
    A query that only derives tables and models can pass a persistent warehouse as ``keep_in`` to save its output.
    """

    def __init__(
        self,
        spark: SparkSession,
        snapshot_dir: str,
        *restore: str,
        keep_in: Warehouse | None = None,
    ) -> None:
        if restore and keep_in:
            raise ValueError("a snapshot is never restored into a lasting warehouse")
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_dir)
        self.folder = create_scratch_folder(spark, "sandbox")
        self.settings = Settings(
            warehouse=f"{self.folder}/warehouse",
            weather=WeatherSource(
                year_files=f"{self.folder}/weather/years",
                stations_file=f"{self.folder}/weather/stations",
                inventory_file=f"{self.folder}/weather/inventory",
                countries_file=f"{self.folder}/weather/countries",
            ),
            air=AirSource(day_folders=f"{self.folder}/air", file_pattern="*"),
        )
        self.warehouse = keep_in or Warehouse(spark, self.settings.warehouse)
        self.year_files = YearFiles(spark, self.settings.weather.year_files)
        self.day_folders = DayFolders(spark, self.settings.air.day_folders)
        run_concurrently(spark, *(partial(self._restore, table) for table in restore))
        self._restored_fact_files = (
            self.warehouse.facts.read().inputFiles() if FACTS.name in restore else []
        )

    def added_facts(self) -> DataFrame:
        """Return the fact rows appended since the snapshot was restored."""
        excluded = ", ".join(
            f"'{path.rpartition('/')[2]}'" for path in self._restored_fact_files
        )
        facts_df = self.spark.read.schema(to_ddl(FACTS.columns)).parquet(
            self.warehouse.facts.path
        )
        return facts_df.filter(
            f"_metadata.file_name NOT IN ({excluded})" if excluded else "true"
        ).select(*FACTS.columns)

    def _restore(self, table: str) -> None:
        weather = self.settings.weather
        writers = {
            **{
                dim.spec.name: partial(dim.append, rebalance=False)
                for dim in self.warehouse.dimensions
            },
            FACTS.name: self._import_facts,
            "weather_raw": self.year_files.write,
            "air_lines": self.day_folders.write,
            "station_lines": partial(write_releases, folder=weather.stations_file),
            "inventory_lines": partial(write_releases, folder=weather.inventory_file),
            "country_lines": partial(write_releases, folder=weather.countries_file),
        }
        writers[table](self.snapshot[table])

    def _import_facts(self, facts_df: DataFrame) -> None:
        self.warehouse.facts.append(
            repartition_if_oversized(facts_df, ["station_id"]), rebalance=False
        )
