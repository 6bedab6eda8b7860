"""Execution context for a single job run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import Settings
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RunContext:
    """A job's settings, warehouse and per-run staging folder. Created by ``start_run``."""

    spark: SparkSession
    settings: Settings
    run_date: date
    warehouse: Warehouse
    staging_folder: str

    @property
    def yesterday(self) -> date:
        return self.run_date - timedelta(days=1)

    def stage(self, label: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet so that checks and loads do not decompress and parse it again."""
        return materialize(
            df,
            f"{self.warehouse.files.new_folder(self.staging_folder, label).path}/rows",
        )


@contextmanager
def start_run(
    spark: SparkSession, settings: Settings, run_date: date
) -> Iterator[RunContext]:
    """Create missing tables and a per-run staging folder, and yield the run context.

    The folder is deleted when the run succeeds and kept for inspection when it fails.
    """
    warehouse = Warehouse(spark, settings.warehouse, settings.strict)
    warehouse.create([run_date.year])
    staging = warehouse.files.new_folder(f"{warehouse.root}/_staging", str(run_date))
    yield RunContext(spark, settings, run_date, warehouse, staging.path)
    staging.remove()
