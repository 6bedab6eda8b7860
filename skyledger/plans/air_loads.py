"""Load air-quality deliveries from daily folders or from previously staged records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from skyledger.config import DAY_FOLDERS, FIRST_DATE, Settings
from skyledger.errors import IncompleteDelivery
from skyledger.feeds import air
from skyledger.feeds.rejects import ValidationRules, rejected
from skyledger.functions.dates import DateRange
from skyledger.model import AIR, SERIES
from skyledger.plans.progress import load_pending_deliveries
from skyledger.plans.run import RunContext, start_run
from skyledger.quality.completeness import compare_counts
from skyledger.quality.expectations import check_delivery, raise_or_warn
from skyledger.session import run_concurrently
from skyledger.sources.day_folders import DayFolders
from skyledger.sources.ndjson import (
    parse_lines,
    select_valid_records,
    select_rejected_lines,
)
from skyledger.storage.warehouse import Warehouse

DAYS_PER_BATCH = 31

# Journal key that stores ``n_lines`` and ``n_staged`` for each completed folder.
COMPLETED_FOLDERS = "finished_air_folders"


def daily_run(spark: SparkSession, settings: Settings, run_date: date) -> None:
    """Load yesterday's folder, the latest one that is complete at the source."""
    with start_run(spark, settings, run_date) as run:
        yesterday = DateRange(run.yesterday, run.yesterday)
        if not _get_day_folders(run).days(yesterday):
            raise_or_warn(
                f"the air-quality folder of {run.yesterday} is missing", settings.strict
            )
        load_folders(run, yesterday)


def catch_up(
    spark: SparkSession,
    settings: Settings,
    run_date: date,
    folder_days: DateRange,
    days_per_batch: int = DAYS_PER_BATCH,
    again: bool = False,
) -> list[date]:
    """Backfill the pending folders in a date range and return the days that needed loading."""
    with start_run(spark, settings, run_date) as run:
        return load_folders(run, folder_days, days_per_batch, again)


def load_folders(
    run: RunContext,
    folder_days: DateRange,
    days_per_batch: int = DAYS_PER_BATCH,
    again: bool = False,
) -> list[date]:
    """Load folders in batches, with the same result as one daily run per folder in date order.

    Each batch is processed in a single pass, and the earliest folder containing a station or fact
    takes precedence. The batch size therefore affects only how much is reprocessed after a restart.
    """
    folders = _get_day_folders(run)
    days = folders.days(folder_days)
    load_batch = partial(_load_batch, run, folders)
    listing = folders.listing(days)
    return load_pending_deliveries(
        run.warehouse.journal,
        COMPLETED_FOLDERS,
        days,
        listing,
        load_batch,
        days_per_batch,
        again,
    )


def load_stations(
    warehouse: Warehouse, records: DataFrame, first_date: date = FIRST_DATE
) -> None:
    """Insert new stations from staged records, and quarantine records missing a station or date."""
    run_concurrently(
        warehouse.spark,
        partial(
            _quarantine,
            warehouse,
            "air_stations",
            records,
            air.station_validation_rules(),
        ),
        partial(warehouse.stations.insert_new, air.stations(records, first_date)),
    )


def load_countries(
    warehouse: Warehouse, records: DataFrame, first_date: date = FIRST_DATE
) -> None:
    """Insert the staged country codes that do not yet exist for the air source."""
    warehouse.countries.insert_new(air.countries(records, first_date))


def load_inventory(
    warehouse: Warehouse, facts: DataFrame, records: DataFrame, days: DateRange
) -> None:
    """Upsert the year range of each air series, based on its stored facts and staged readings."""
    columns = (*SERIES, "date_")
    stored = facts.filter(col("source") == AIR).select(*columns)
    staged = air.get_hourly_readings(records, warehouse.kpi_names.read(), days).select(
        *columns
    )
    warehouse.inventory.merge(
        air.inventory(stored.unionByName(staged)), update=["from_year", "until_year"]
    )


def load_staged_facts(
    warehouse: Warehouse, records: DataFrame, days: DateRange
) -> None:
    """Compute daily means across all staged folders and insert those with new keys."""
    means = air.daily_means(
        air.get_hourly_readings(records, warehouse.kpi_names.read(), days)
    )
    run_concurrently(
        warehouse.spark,
        partial(quarantine_records, warehouse, records),
        partial(warehouse.facts.insert_new, means),
    )


def quarantine_lines(
    warehouse: Warehouse, parsed: DataFrame, days: Sequence[date]
) -> None:
    warehouse.quarantine(
        "air_lines", select_rejected_lines(parsed), col("folder_day"), days
    )


def quarantine_records(
    warehouse: Warehouse, records: DataFrame, days: Sequence[date] | None = None
) -> None:
    _quarantine(warehouse, "air_records", records, air.requirements(), days)


def _get_day_folders(run: RunContext) -> DayFolders:
    return DayFolders(
        run.spark, run.settings.air.day_folders, run.settings.air.file_pattern
    )


def _load_batch(
    run: RunContext, folders: DayFolders, days: Sequence[date]
) -> dict[date, dict]:
    warehouse = run.warehouse
    parsed = run.stage("air", parse_lines(folders.lines_for_parsing(days)))
    records = select_valid_records(parsed)
    _, counts = run_concurrently(
        run.spark,
        partial(_check_records, run, records),
        partial(_check_completeness, run, folders, days, parsed),
    )
    run_concurrently(
        run.spark,
        partial(quarantine_lines, warehouse, parsed, days),
        partial(quarantine_records, warehouse, records, days),
        partial(_store_stations_then_facts, run, records),
    )
    return counts


def _check_completeness(
    run: RunContext, folders: DayFolders, days: Sequence[date], parsed: DataFrame
) -> dict[date, dict]:
    """Check that every line was staged or rejected. With ``strict`` or ``require_complete``, none may be rejected."""
    reject_counts = (
        select_rejected_lines(parsed)
        .groupBy("folder_day")
        .agg(count("*").alias("n_rejected"))
    )
    report = compare_counts(
        folders.lines(days), select_valid_records(parsed), ["folder_day"]
    ).join(reject_counts, "folder_day", "left")
    counts = dict.fromkeys(days, {"n_lines": 0, "n_staged": 0})
    for row in sorted(report.fillna(0).collect()):
        counts[row.folder_day] = {"n_lines": row.n_lines, "n_staged": row.n_staged}
        if row.file_complete:
            continue
        error = IncompleteDelivery(row.folder_day, row.n_lines, row.n_staged)
        if (
            run.settings.strict
            or run.settings.air.require_complete
            or row.n_missing != row.n_rejected
        ):
            if len(days) == 1:
                quarantine_lines(run.warehouse, parsed, days)
            raise error
        raise_or_warn(str(error), strict=False)
    return counts


def _check_records(run: RunContext, records: DataFrame) -> None:
    """Run data quality checks per folder. A blank location or country counts as a missing key."""
    expectations = run.settings.air.expectations
    check_delivery(
        DAY_FOLDERS,
        records,
        air.requirements(),
        run.settings.strict,
        expectations,
        per=["folder_day"],
    )


def _store_stations_then_facts(run: RunContext, records: DataFrame) -> None:
    """Insert stations before facts so that readers never see a fact without its station."""
    warehouse = run.warehouse
    first_date = run.settings.air.first_date
    warehouse.stations.insert_new(air.stations(records, first_date))
    readings = air.get_hourly_readings(
        records, warehouse.kpi_names.read(), air.period(run.run_date, first_date)
    )
    warehouse.facts.insert_new(air.compute_earliest_folder_means(readings))


def _quarantine(
    warehouse: Warehouse,
    feed: str,
    records: DataFrame,
    requirements: ValidationRules,
    days: Sequence[date] | None = None,
) -> None:
    if days is None:
        days = [day for (day,) in records.select("folder_day").distinct().collect()]
    warehouse.quarantine(feed, rejected(records, requirements), col("folder_day"), days)
