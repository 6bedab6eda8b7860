"""Load additional feeds that are defined entirely in configuration."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit, struct

from skyledger.config import ExtraSource
from skyledger.feeds.air import daily_means
from skyledger.feeds.lookup import map_kpis
from skyledger.feeds.rejects import (
    BAD_DATE,
    BAD_VALUE,
    MISSING_KEY,
    filter_valid_rows,
    rejected,
)
from skyledger.functions.text import is_blank
from skyledger.model import DECIMAL
from skyledger.plans.setup import add_mappings
from skyledger.quality.expectations import check_delivery
from skyledger.session import run_concurrently
from skyledger.storage.warehouse import Warehouse


def read_feed(spark: SparkSession, source: ExtraSource) -> DataFrame:
    return spark.read.load(
        source.path, format=source.format, schema=source.schema, **source.options
    )


def load_feed(
    warehouse: Warehouse, source: ExtraSource, records: DataFrame, run_date: date
) -> None:
    """Add the source's KPI mappings, then insert its daily means for fact keys that do not yet exist."""
    add_mappings(warehouse, source.mappings)
    readings = records.select(
        struct("*").alias("original"),
        expr(source.station_id).cast("string").alias("station_id"),
        expr(source.day).try_cast("date").alias("date_"),
        expr(source.value).try_cast(DECIMAL).alias("value"),
        expr(source.kpi).cast("string").alias("kpi"),
        expr(source.unit or "NULL").cast("string").alias("unit"),
    )
    validation_rules = {
        MISSING_KEY: ~is_blank("station_id"),
        BAD_DATE: isnotnull("date_"),
        BAD_VALUE: isnotnull("value"),
    }
    check_delivery(source.name, readings, validation_rules, warehouse.strict)
    rejects = rejected(readings, validation_rules).select("original", "reason")
    unit_col = "unit" if source.unit else None
    mapped = map_kpis(
        filter_valid_rows(readings, validation_rules),
        warehouse.kpi_names.read(),
        source.name,
        "kpi",
        unit_col,
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.quarantine, f"{source.name}_records", rejects, lit(run_date)),
        partial(warehouse.facts.insert_new, daily_means(mapped, source.name)),
    )
