"""Nightly refresh: load every source, validate the warehouse, then build the datamart."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skyledger.config import Settings
from skyledger.functions.dates import DateRange
from skyledger.model import STANDARD_MAPPINGS
from skyledger.operators.frames import literal_frame, union_all
from skyledger.plans import air_loads, extra_sources, weather_loads
from skyledger.plans.datamart import build_datamart
from skyledger.plans.run import start_run
from skyledger.plans.setup import add_mappings
from skyledger.quality.constraints import verify_warehouse
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

_FACT_COUNTS = "fact_counts"


def refresh(
    spark: SparkSession,
    settings: Settings,
    run_date: date,
    folder_days: DateRange | None = None,
) -> DataFrame:
    """Refresh the warehouse and return the before and after row counts by table and source.

    ``folder_days`` limits the air-quality folders, by default to those from the configured first
    date to yesterday. Sources are loaded sequentially because they write to the same tables.
    """
    with start_run(spark, settings, run_date) as run:
        warehouse = run.warehouse
        before = materialize(_count_rows_by_source(warehouse, "rows_before"))
        add_mappings(warehouse, STANDARD_MAPPINGS)
        weather_loads.load_increment(run)
        air_loads.load_folders(
            run, folder_days or DateRange(settings.air.first_date, run.yesterday)
        )
        for source in settings.extra_sources:
            extra_sources.load_feed(
                warehouse, source, extra_sources.read_feed(spark, source), run_date
            )
        verify_warehouse(warehouse, only_written=True)
        build_datamart(
            warehouse.datamart,
            warehouse.facts.read(),
            warehouse.stations.read(),
            settings.datamart_country,
        )
        report = before.join(
            _count_rows_by_source(warehouse, "rows_after"),
            ["table_name", "source"],
            "right",
        ).fillna(0)
        return warehouse.publish("refresh_report", report)


def _count_rows_by_source(warehouse: Warehouse, count_column: str) -> DataFrame:
    counts = {
        table: table.read().groupBy("source").count() for table in warehouse.dimensions
    }
    counts[warehouse.facts] = _count_facts_by_source(warehouse)
    counts[warehouse.datamart] = warehouse.datamart.read().selectExpr(
        "'all' AS source", "count(*) AS count"
    )
    return union_all(
        df.select(
            lit(table.spec.name).alias("table_name"),
            "source",
            col("count").alias(count_column),
        )
        for table, df in counts.items()
    )


def _count_facts_by_source(warehouse: Warehouse) -> DataFrame:
    """Count facts by source, reusing cached counts for year partitions whose version is unchanged."""
    versions, cache = warehouse.facts.versions(), warehouse.journal.get(
        _FACT_COUNTS, {}
    )
    stale_years = [
        year
        for year, version in versions.items()
        if cache.get(year, {}).get("version") != version
    ]
    cache |= {year: {"version": versions[year], "sources": {}} for year in stale_years}
    for year, source, count in (
        warehouse.facts.read(stale_years)
        .groupBy(F.year("date_"), "source")
        .count()
        .collect()
    ):
        cache[str(year)]["sources"][source] = count
    warehouse.journal.put(_FACT_COUNTS, cache)
    totals = sum((Counter(cache[year]["sources"]) for year in versions), Counter())
    return literal_frame(
        warehouse.spark, totals.items(), {"source": "string", "count": "bigint"}
    )
