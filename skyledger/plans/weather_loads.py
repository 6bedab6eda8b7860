"""Daily incremental loads and historical backfills of the weather source's year files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skyledger.config import YEAR_FILES, Settings
from skyledger.feeds import weather
from skyledger.feeds.rejects import rejected
from skyledger.functions.dates import DateRange
from skyledger.model import WEATHER
from skyledger.plans import watermarks
from skyledger.plans.progress import load_pending_deliveries
from skyledger.plans.run import RunContext, start_run
from skyledger.plans.weather_dimensions import read_dimensions, store_dimensions
from skyledger.quality.completeness import check_counts
from skyledger.quality.constraints import WEATHER_FIELD_WIDTHS, check_widths
from skyledger.quality.expectations import check_delivery, raise_or_warn
from skyledger.session import run_concurrently
from skyledger.sources.year_files import (
    YearFiles,
    select_malformed_lines,
    is_new,
    select_well_formed_records,
    years_since,
)
from skyledger.storage.table import Partitions
from skyledger.storage.warehouse import Warehouse

_DAILY_RUN = "weather_daily_run"
_COMPLETED_YEARS = "finished_weather_years"


def daily_run(spark: SparkSession, settings: Settings, run_date: date) -> None:
    """Refresh the dimensions and load the facts that are new since the last run."""
    with start_run(spark, settings, run_date) as run:
        load_increment(run)


def backfill(
    spark: SparkSession,
    settings: Settings,
    run_date: date,
    first_date: date | None = None,
    years_per_batch: int = 1,
    again: bool = False,
) -> list[int]:
    """Load all year files from the year of ``first_date`` onward and return the years that needed loading.

    Progress is checkpointed after each batch, and a batch's files are decompressed in parallel. The older
    file takes precedence for duplicate facts, so the batch size does not affect the result.
    """
    dates = weather.period(run_date, first_date or settings.weather.first_date)
    files = YearFiles(spark, settings.weather.year_files)
    years = files.years(dates.years)
    with start_run(spark, settings, run_date) as run:
        load_batch = partial(_load_years, run, files, dates)
        listing = files.listing(years)
        return load_pending_deliveries(
            run.warehouse.journal,
            _COMPLETED_YEARS,
            years,
            listing,
            load_batch,
            years_per_batch,
            again,
        )


def load_increment(run: RunContext) -> None:
    """Run the daily incremental load, validating all four deliveries before loading any of them."""
    warehouse = run.warehouse
    source = run.settings.weather
    dimensions, records = run_concurrently(
        run.spark,
        partial(read_dimensions, warehouse, source),
        partial(_stage_increment, run),
    )
    dates = weather.period(run.run_date, source.first_date)
    run_concurrently(
        run.spark,
        partial(store_dimensions, warehouse, source, dimensions),
        partial(
            load_records,
            warehouse,
            records,
            dates,
            lit(run.run_date),
            loaded=[run.run_date],
        ),
    )
    warehouse.journal.put(_DAILY_RUN, {"run_date": run.run_date, "finished": True})


def load_records(
    warehouse: Warehouse,
    records: DataFrame,
    dates: DateRange,
    delivery: Column,
    precedence: Sequence[str] = (),
    loaded: Partitions = (),
) -> None:
    """Insert facts with new keys, and quarantine malformed and out-of-range records."""
    facts = weather.facts(records, warehouse.lookup(), dates, precedence)
    run_concurrently(
        warehouse.spark,
        partial(quarantine_records, warehouse, records, dates, delivery, loaded),
        partial(warehouse.facts.insert_new, facts),
    )


def quarantine_records(
    warehouse: Warehouse,
    records: DataFrame,
    dates: DateRange,
    delivery: Column,
    loaded: Partitions = (),
) -> None:
    warehouse.quarantine(
        "weather_records",
        rejected(records, weather.requirements(dates)),
        delivery,
        loaded,
    )


def quarantine_lines(
    warehouse: Warehouse, parsed_df: DataFrame, years: Sequence[int]
) -> None:
    warehouse.quarantine(
        "weather_lines", select_malformed_lines(parsed_df), col("file_year"), years
    )


def _stage_increment(run: RunContext) -> DataFrame:
    files = YearFiles(run.spark, run.settings.weather.year_files)
    watermark = _pin_watermark(run)
    required_years = years_since(watermark, run.run_date)
    years = files.years(required_years)
    for year in sorted(set(required_years) - set(years)):
        raise_or_warn(f"the weather file of {year} is missing", run.settings.strict)
    return _stage(run, files, years, is_new(watermark, run.run_date), per=[])


def _stage(
    run: RunContext,
    files: YearFiles,
    years: Sequence[int],
    predicate: Column,
    per: Sequence[str],
) -> DataFrame:
    """Parse the files once, validate the staged data, and return well-formed records matching ``predicate``."""
    strict = run.settings.strict
    expectations = run.settings.weather.expectations
    parsed_df = run.stage("weather", files.parsed(years))
    records = select_well_formed_records(parsed_df).filter(predicate)
    run_concurrently(
        run.spark,
        partial(
            check_counts,
            files.lines(years),
            select_well_formed_records(parsed_df),
            ["file_year"],
            strict,
        ),
        partial(
            check_delivery,
            YEAR_FILES,
            records,
            weather.requirements(),
            strict,
            expectations,
            per,
        ),
    )
    if strict:
        check_widths({"weather_raw": records}, WEATHER_FIELD_WIDTHS, strict)
    quarantine_lines(run.warehouse, parsed_df, years)
    return records


def _pin_watermark(run: RunContext) -> date:
    """Pin the watermark before loading, and reuse it until a run succeeds and the run date changes.

    Otherwise, facts from a partial load would advance it past records that have not been loaded yet.
    """
    journal = run.warehouse.journal
    previous_run = journal.get(_DAILY_RUN)
    if previous_run is None or (
        previous_run["finished"] and previous_run["run_date"] != str(run.run_date)
    ):
        watermark = watermarks.find_fact_watermark(
            run.warehouse.facts, WEATHER, run.settings.weather.first_date
        )
        watermarks.store_watermark(journal, watermark)
    journal.put(_DAILY_RUN, {"run_date": run.run_date, "finished": False})
    return watermarks.read_watermark(journal, WEATHER).watermark


def _load_years(
    run: RunContext, files: YearFiles, dates: DateRange, years: Sequence[int]
) -> None:
    records = _stage(run, files, years, lit(True), per=["file_year"])
    load_records(
        run.warehouse,
        records,
        dates,
        col("file_year"),
        weather.OLDEST_FILE_FIRST,
        years,
    )
