"""Add KPIs to the warehouse: previously unmapped measures, and daily aggregates other than the mean."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from skyledger.config import Settings
from skyledger.errors import ConfigurationError
from skyledger.feeds import air, weather, weather_dimensions
from skyledger.functions.dates import DateRange
from skyledger.model import AIR, DECIMAL, FACT_KEY, KPI, KPI_NAMES, TableSpec
from skyledger.operators.frames import broadcast_if_small, literal_frame
from skyledger.operators.median import aggregate_with_median
from skyledger.plans import air_loads, weather_loads
from skyledger.plans.setup import add_mappings
from skyledger.storage.scratch import computed_once
from skyledger.storage.warehouse import Warehouse

AGGREGATIONS = ("min", "max", "median")

# The KPI lookup with one row per mapping and daily aggregation. Rows from ``kpi_names`` represent the mean.
EXTENDED_LOOKUP = TableSpec(
    "kpi_aggregations",
    {**KPI_NAMES.columns, "aggregation": "string"},
    key=(*KPI_NAMES.key, "aggregation"),
)


def backfill_added_kpis(
    warehouse: Warehouse,
    settings: Settings,
    run_date: date,
    weather_records: DataFrame,
    inventory_fields: DataFrame,
    air_records: DataFrame,
) -> None:
    """Backfill only the configured ``added_kpis`` that are missing from the lookup.

    The lookup is written last, so retrying an interrupted run picks up the same mappings.
    """
    configured_kpis = list(dict.fromkeys(settings.added_kpis))
    keys = [
        (kpi.mapping.orig_kpi_name, kpi.mapping.orig_unit, kpi.mapping.source)
        for kpi in configured_kpis
    ]
    if len(set(keys)) < len(keys):
        raise ConfigurationError("a source maps one name and unit in two ways")
    mappings = literal_frame(
        warehouse.spark, (kpi.mapping for kpi in configured_kpis), KPI_NAMES.columns
    )
    missing_keys = set(
        map(
            tuple,
            warehouse.kpi_names.missing(mappings).select(*KPI_NAMES.key).collect(),
        )
    )
    new_kpis = [kpi for kpi, key in zip(configured_kpis, keys) if key in missing_keys]
    if not new_kpis:
        return
    rows = ((*kpi.mapping, kpi.divisor) for kpi in new_kpis)
    lookup = literal_frame(
        warehouse.spark, rows, {**KPI_NAMES.columns, "divisor": "int"}
    )

    dates = weather.period(run_date, settings.weather.first_date)
    weather_records = weather_records.filter(
        col("file_year").between(dates.first.year, dates.last.year)
    )
    weather_loads.quarantine_records(
        warehouse, weather_records, dates, col("file_year")
    )
    air_loads.quarantine_records(warehouse, air_records)
    readings = air.get_hourly_readings(
        air_records, lookup, air.period(run_date, settings.air.first_date)
    )
    facts = weather.facts(weather_records, lookup, dates, weather.OLDEST_FILE_FIRST)
    warehouse.facts.insert_new(facts.unionByName(air.daily_means(readings)))
    series = weather_dimensions.inventory(
        inventory_fields, lookup, settings.weather.inventory_id_prefix
    )
    warehouse.inventory.merge(series, update=["from_year", "until_year"])
    for kpi in new_kpis:
        warehouse.set_divisor(kpi.mapping, kpi.divisor)
    add_mappings(warehouse, (kpi.mapping for kpi in new_kpis))


def extend_lookup(
    warehouse: Warehouse, aggregations: Sequence[str] = AGGREGATIONS
) -> None:
    """Add a derived KPI, such as PM25_MAX, for each air KPI and aggregation. Existing rows are unchanged."""
    if not set(aggregations) <= set(AGGREGATIONS):
        raise ConfigurationError(
            f"aggregations must be among {', '.join(AGGREGATIONS)}"
        )
    lookup = warehouse.kpi_names.read()
    derived = lookup.filter(col("source") == AIR).withColumn(
        "aggregation", explode(lit(list(aggregations)))
    )
    derived = derived.withColumn(
        "common_kpi_name", expr("concat(common_kpi_name, '_', upper(aggregation))")
    )
    warehouse.table(EXTENDED_LOOKUP).insert_new(
        lookup.withColumn("aggregation", lit("mean")).unionByName(derived)
    )


def get_aggregated_kpis(warehouse: Warehouse) -> DataFrame:
    """Map each daily-mean KPI to the ``aggregation`` and ``aggregated_name`` of its derived KPIs."""
    lookup = warehouse.table(EXTENDED_LOOKUP).read()
    mean_kpis = lookup.filter("aggregation = 'mean'").select(*KPI_NAMES.key, *KPI)
    derived_kpis = lookup.filter("aggregation != 'mean'")
    derived_kpis = derived_kpis.selectExpr(
        *KPI_NAMES.key, "aggregation", "common_kpi_name AS aggregated_name"
    )
    return (
        mean_kpis.join(derived_kpis, list(KPI_NAMES.key))
        .drop(*KPI_NAMES.key)
        .distinct()
    )


def load_aggregated_facts(
    warehouse: Warehouse, records: DataFrame, days: DateRange
) -> None:
    """Insert the daily aggregates defined in the extended lookup, computed across all staged folders."""
    air_loads.quarantine_records(warehouse, records)
    readings = air.get_hourly_readings(
        records, warehouse.kpi_names.read(), days
    ).select(*FACT_KEY, "value")
    stats = aggregate_with_median(
        readings, FACT_KEY, "value", expr("min(value) low"), expr("max(value) high")
    )
    # A median near the limits of the decimal type can overflow it after being rounded to a double.
    median = f"coalesce(try_cast(median AS {DECIMAL}), if(median > 0, high, low))"
    columns = {
        "common_kpi_name": col("aggregated_name"),
        "data_value": expr(
            f"CASE aggregation WHEN 'min' THEN low WHEN 'max' THEN high ELSE {median} END"
        ),
        "source": lit(AIR),
        "observ_time": lit(None).cast("string"),
    }
    with computed_once(get_aggregated_kpis(warehouse)) as aggregated_kpis:
        facts = stats.join(broadcast_if_small(aggregated_kpis), list(KPI)).withColumns(
            columns
        )
        warehouse.facts.insert_new(facts.select(*warehouse.facts.spec.columns))
