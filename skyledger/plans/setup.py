"""Warehouse initialization."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from skyledger.config import Settings
from skyledger.errors import ConfigurationError
from skyledger.model import KPI_NAMES, STANDARD_MAPPINGS, KpiMapping
from skyledger.operators.frames import literal_frame
from skyledger.plans.run import start_run
from skyledger.storage.warehouse import Warehouse


def set_up(spark: SparkSession, settings: Settings, run_date: date) -> None:
    """Create missing tables and insert the standard KPI mappings. Existing rows are unchanged."""
    with start_run(spark, settings, run_date) as run:
        add_mappings(run.warehouse, STANDARD_MAPPINGS)


def add_mappings(warehouse: Warehouse, mappings: Iterable[KpiMapping]) -> None:
    """Insert the mappings whose key (original name, unit and source) is not yet in the lookup."""
    rows = list(dict.fromkeys(mappings))
    if len({(row.orig_kpi_name, row.orig_unit, row.source) for row in rows}) < len(
        rows
    ):
        raise ConfigurationError("a source maps one name and unit in two ways")
    warehouse.kpi_names.insert_new(
        literal_frame(warehouse.spark, rows, KPI_NAMES.columns)
    )
