"""Repair jobs that correct existing facts and stations, which the regular loads never modify."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct, when

from skyledger.analytics.neighbours import borrowed_elevations
from skyledger.feeds import air, weather
from skyledger.functions.dates import DateRange
from skyledger.functions.text import is_blank
from skyledger.model import FACT_KEY, FACTS, WEATHER
from skyledger.operators.frames import broadcast_if_few_rows
from skyledger.operators.keys import (
    UNCHANGED,
    aggregate_sorted,
    repartition_by_key,
    anti_join,
)
from skyledger.plans import air_loads
from skyledger.storage.scratch import computed_once
from skyledger.storage.warehouse import Warehouse

WITHDRAWN_FACTS = replace(
    FACTS,
    name="withdrawn_facts",
    columns={**FACTS.columns, "flagged_on": "date", "q_flag": "string"},
)


def merge_weather_corrections(
    warehouse: Warehouse, records: DataFrame, dates: DateRange
) -> DataFrame:
    """Upsert each fact's value and observation time from its latest published record and return the changes."""
    latest = weather.facts(
        records, warehouse.lookup(), dates, weather.LAST_PUBLISHED_FIRST
    )
    merge_result = warehouse.facts.merge(latest, update=["data_value", "observ_time"])
    return merge_result.filter(col("action") != UNCHANGED).selectExpr(
        *FACT_KEY,
        "action",
        "old_data_value AS old_value",
        "data_value AS new_value",
        "observ_time",
    )


def withdraw_flagged_facts(warehouse: Warehouse, records: DataFrame) -> None:
    """Move weather facts to ``withdrawn_facts`` if all their latest published records failed a quality check.

    The audit table is written first, so an interrupted run loses no facts and the next run completes the move.
    """
    unflagged_on = F.max(when(is_blank("q_flag"), col("published_on"))).alias(
        "unflagged_on"
    )
    latest_flag = expr(
        "min_by(q_flag, struct(-unix_date(published_on), q_flag)) AS q_flag"
    )
    mapped = weather.get_mapped_records(records, warehouse.kpi_names.read())
    latest = aggregate_sorted(
        mapped,
        FACT_KEY,
        F.max("published_on").alias("flagged_on"),
        unflagged_on,
        latest_flag,
    )
    with computed_once(
        latest.filter("NOT unflagged_on <=> flagged_on").drop("unflagged_on")
    ) as flagged:
        existing = warehouse.facts.stored_near(flagged).filter(col("source") == WEATHER)
        with computed_once(existing.join(flagged, list(FACT_KEY))) as withdrawn:
            warehouse.daily_table(WITHDRAWN_FACTS).insert_new(withdrawn)
            years = warehouse.facts.partitions_of(withdrawn)
            valid = anti_join(
                warehouse.facts.read(years),
                broadcast_if_few_rows(withdrawn.select(*FACT_KEY)),
                FACT_KEY,
            )
            warehouse.facts.replace(valid, years, rebalance=False)


def recompute_air_means(
    warehouse: Warehouse, records: DataFrame, days: DateRange
) -> DataFrame:
    """Recompute daily means from the latest delivery of each measurement and return the merge result.

    Days before the first staged folder are skipped because staging holds only their late-arriving records.
    """
    first_folder_day = records.agg(F.min("folder_day")).first()[0] or days.first
    staged_days = DateRange(max(days.first, first_folder_day), days.last)
    readings = repartition_by_key(
        air.get_hourly_readings(records, warehouse.kpi_names.read(), staged_days),
        FACT_KEY,
        records.count(),
    )
    latest_value = F.max(struct(*air.DELIVERY_ORDER))["value"].alias("value")
    measurements = aggregate_sorted(readings, (*FACT_KEY, "date_utc"), latest_value)
    return warehouse.facts.merge(air.daily_means(measurements), update=["data_value"])


def repair_air(warehouse: Warehouse, records: DataFrame, days: DateRange) -> None:
    """Recompute the staged days and fill in dimension data that the air feed does not provide."""
    air_loads.load_stations(warehouse, records, days.first)
    recompute_air_means(warehouse, records, days)
    air_loads.load_inventory(warehouse, warehouse.facts.read(), records, days)
    air_loads.load_countries(warehouse, records, days.first)
    fill_air_elevations(warehouse)


def fill_air_elevations(warehouse: Warehouse) -> DataFrame:
    """Impute air station elevations from the nearest weather station and return the source of each value."""
    stations = warehouse.stations.read()
    imputed = warehouse.publish("borrowed_elevations", borrowed_elevations(stations))
    lookup = imputed.selectExpr("station_id", "elevation AS borrowed")
    filled = stations.join(lookup, "station_id", "left").withColumn(
        "elevation", coalesce("borrowed", "elevation")
    )
    warehouse.stations.replace(filled, rebalance=False)
    return imputed
