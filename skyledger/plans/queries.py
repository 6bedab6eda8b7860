"""Batch job entry points, each run in a sandbox restored from a snapshot folder.

Each query returns its job's output, read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from skyledger.config import DATAMART_COUNTRY, FIRST_DATE, AddedKpi
from skyledger.feeds import air, weather
from skyledger.functions.dates import DateRange
from skyledger.functions.text import is_number
from skyledger.model import (
    AIR,
    CELSIUS,
    FACT_KEY,
    FACTS,
    KPI,
    KPI_NAMES,
    MICROGRAMS,
    WEATHER,
    KpiMapping,
    TableSpec,
)
from skyledger.operators.frames import (
    broadcast_if_small,
    to_ddl,
    empty_frame,
    literal_frame,
    union_all,
)
from skyledger.operators.keys import INSERTED
from skyledger.plans import (
    air_loads,
    compaction,
    exports,
    layouts,
    new_kpis,
    nightly,
    repairs,
    setup,
    staging,
    watermarks,
    weather_loads,
    weather_staging,
)
from skyledger.plans.datamart import build_datamart
from skyledger.plans.weather_dimensions import load_dimension
from skyledger.quality.completeness import compare_counts
from skyledger.sandbox import DIMENSION_FILES, STORED_TABLES, Sandbox
from skyledger.session import run_concurrently
from skyledger.sources.delimited import GZIP_DELIMITED, Dialect, write_delimited
from skyledger.sources.fixed_width import INVENTORY_LAYOUT, STATION_LAYOUT
from skyledger.sources.releases import LocalMirror, read_releases
from skyledger.sources.snapshot import SNAPSHOT_DATE
from skyledger.sources.year_files import YearFiles
from skyledger.storage.warehouse import Warehouse

# Measures from the two sources that the standard mappings do not cover.
ADDITIONAL_KPIS = (
    AddedKpi(
        KpiMapping(
            "TAVG",
            "1/10°C",
            "TAVG",
            CELSIUS,
            WEATHER,
            "Mean air temperature of the day",
        ),
        10,
    ),
    AddedKpi(
        KpiMapping(
            "TOBS", "1/10°C", "TOBS", CELSIUS, WEATHER, "Air temperature when observed"
        ),
        10,
    ),
    AddedKpi(
        KpiMapping(
            "AWND", "1/10m/s", "AWND", "m/s", WEATHER, "Mean wind speed of the day"
        ),
        10,
    ),
    AddedKpi(KpiMapping("bc", MICROGRAMS, "BC", MICROGRAMS, AIR, "Black carbon")),
)


def warehouse_setup(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Initialize the warehouse and return its KPI lookup; ``added`` flags the rows inserted by setup."""
    sandbox = Sandbox(spark, snapshot_dir, "kpi_names")
    setup.set_up(spark, sandbox.settings, run_date)
    before = sandbox.snapshot["kpi_names"].select(
        *KPI_NAMES.key, lit(False).alias("added")
    )
    after = sandbox.warehouse.kpi_names.read().join(before, list(KPI_NAMES.key), "left")
    return after.fillna({"added": True}).select(*KPI_NAMES.columns, "added")


def warehouse_nightly_refresh(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return row counts by table and source before and after loading all pending data."""
    sandbox = Sandbox(
        spark,
        snapshot_dir,
        *STORED_TABLES,
        *DIMENSION_FILES,
        "weather_raw",
        "air_lines",
    )
    return nightly.refresh(spark, sandbox.settings, run_date, folder_days=DateRange())


def weather_daily_run(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the daily weather job and return all weather facts."""
    sandbox = Sandbox(
        spark, snapshot_dir, *STORED_TABLES, *DIMENSION_FILES, "weather_raw"
    )
    weather_loads.daily_run(spark, sandbox.settings, run_date)
    return sandbox.warehouse.facts.read().filter(col("source") == WEATHER)


def weather_history_backfill(
    spark: SparkSession,
    snapshot_dir: str,
    run_date: date = SNAPSHOT_DATE,
    first_date: date = FIRST_DATE,
) -> DataFrame:
    """Backfill an empty fact table from the year files and return it."""
    sandbox = Sandbox(spark, snapshot_dir, "kpi_names", "weather_raw")
    weather_loads.backfill(spark, sandbox.settings, run_date, first_date)
    return sandbox.warehouse.facts.read()


def weather_stations_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Insert new stations from the station file and return the station table."""
    sandbox = Sandbox(spark, snapshot_dir, "stations", "station_lines")
    load_dimension(sandbox.warehouse, sandbox.settings.weather, "stations")
    return sandbox.warehouse.stations.read()


def weather_inventory_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert series and their year ranges from the inventory file and return the inventory."""
    sandbox = Sandbox(
        spark, snapshot_dir, "station_inventory", "kpi_names", "inventory_lines"
    )
    load_dimension(sandbox.warehouse, sandbox.settings.weather, "inventory")
    return sandbox.warehouse.inventory.read()


def weather_countries_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Insert new countries from the country file and return the country table."""
    sandbox = Sandbox(spark, snapshot_dir, "countries", "country_lines")
    load_dimension(sandbox.warehouse, sandbox.settings.weather, "countries")
    return sandbox.warehouse.countries.read()


def weather_corrections_merge(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Upsert the latest published version of each weather record and return the changed facts."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts", "kpi_names")
    records = sandbox.snapshot["weather_raw"]
    return repairs.merge_weather_corrections(
        sandbox.warehouse, records, weather.period(run_date)
    )


def weather_flagged_facts_withdrawal(
    spark: SparkSession, snapshot_dir: str
) -> DataFrame:
    """Remove and return the facts that their source has since flagged as invalid."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts", "kpi_names")
    repairs.withdraw_flagged_facts(sandbox.warehouse, sandbox.snapshot["weather_raw"])
    return sandbox.warehouse.table(repairs.WITHDRAWN_FACTS).read()


def kpi_mapping_backfill(
    spark: SparkSession,
    snapshot_dir: str,
    run_date: date = SNAPSHOT_DATE,
    kpis: Sequence[AddedKpi] = ADDITIONAL_KPIS,
) -> DataFrame:
    """Backfill newly mapped KPIs from historical deliveries and return the inserted facts."""
    sandbox = Sandbox(
        spark, snapshot_dir, "climate_facts", "station_inventory", "kpi_names"
    )
    snapshot = sandbox.snapshot
    settings = replace(sandbox.settings, added_kpis=tuple(kpis))
    inputs = (
        snapshot["weather_raw"],
        INVENTORY_LAYOUT.cut(snapshot["inventory_lines"]),
        snapshot["air_raw"],
    )
    new_kpis.backfill_added_kpis(sandbox.warehouse, settings, run_date, *inputs)
    return sandbox.added_facts().withColumn(
        "data_value", col("data_value").cast("double")
    )


def air_daily_extreme_facts(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load daily min, max and median facts from the staged air records and return those inserted."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts", "kpi_names")
    new_kpis.extend_lookup(sandbox.warehouse)
    new_kpis.load_aggregated_facts(
        sandbox.warehouse, sandbox.snapshot["air_raw"], air.period(run_date)
    )
    lookup = (
        sandbox.warehouse.table(new_kpis.EXTENDED_LOOKUP)
        .read()
        .filter("aggregation != 'mean'")
    )
    derived_kpis = broadcast_if_small(lookup.select(*KPI, "aggregation").distinct())
    return (
        _select_air_facts(sandbox.added_facts())
        .join(derived_kpis, list(KPI))
        .select(*FACTS.columns, "aggregation")
    )


def air_daily_run(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load yesterday's folder and return all air-quality facts."""
    sandbox = Sandbox(
        spark, snapshot_dir, "climate_facts", "stations", "kpi_names", "air_lines"
    )
    air_loads.daily_run(spark, sandbox.settings, run_date)
    return _select_air_facts(sandbox.warehouse.facts.read())


def air_catchup_run(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load every pending folder, oldest first, and return all air-quality facts."""
    sandbox = Sandbox(
        spark, snapshot_dir, "climate_facts", "stations", "kpi_names", "air_lines"
    )
    air_loads.catch_up(spark, sandbox.settings, run_date, DateRange())
    return _select_air_facts(sandbox.warehouse.facts.read())


def air_staged_facts_load(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load all staged records as one batch and return the inserted daily means."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts", "kpi_names")
    air_loads.load_staged_facts(
        sandbox.warehouse, sandbox.snapshot["air_raw"], air.period(run_date)
    )
    return _select_air_facts(sandbox.added_facts())


def air_stations_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Insert new stations from the staged air records and return the station table."""
    sandbox = Sandbox(spark, snapshot_dir, "stations")
    air_loads.load_stations(sandbox.warehouse, sandbox.snapshot["air_raw"])
    return sandbox.warehouse.stations.read()


def air_countries_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Insert new country codes from the staged air records and return the country table."""
    sandbox = Sandbox(spark, snapshot_dir, "countries")
    air_loads.load_countries(sandbox.warehouse, sandbox.snapshot["air_raw"])
    return sandbox.warehouse.countries.read()


def air_inventory_load(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Derive the year range of each air series, which the source does not publish, and return the inventory."""
    sandbox = Sandbox(spark, snapshot_dir, "station_inventory", "kpi_names")
    snapshot = sandbox.snapshot
    air_loads.load_inventory(
        sandbox.warehouse,
        snapshot["climate_facts"],
        snapshot["air_raw"],
        air.period(run_date),
    )
    return sandbox.warehouse.inventory.read()


def monthly_datamart_build(
    spark: SparkSession, snapshot_dir: str, country: str = DATAMART_COUNTRY
) -> DataFrame:
    """Build the datamart of monthly temperatures and precipitation for each station in a country."""
    sandbox = Sandbox(spark, snapshot_dir)
    snapshot = sandbox.snapshot
    return build_datamart(
        sandbox.warehouse.datamart,
        snapshot["climate_facts"],
        snapshot["stations"],
        country,
    )


def source_watermarks(
    spark: SparkSession,
    snapshot_dir: str,
    sources: Sequence[str] = (WEATHER, AIR, "events"),
) -> DataFrame:
    """Return each source's latest stored date and the start date of its next load."""
    sandbox = Sandbox(spark, snapshot_dir)
    journal = sandbox.warehouse.journal
    conditions = {source: col("source") == source for source in sources}
    for entry in watermarks.find_watermarks(
        sandbox.snapshot["climate_facts"], "date_", conditions, FIRST_DATE
    ):
        watermarks.store_watermark(journal, entry)
    stored_watermarks = (
        watermarks.read_watermark(journal, source) for source in sources
    )
    return literal_frame(spark, stored_watermarks, watermarks.COLUMNS)


def newer_dimension_files(
    spark: SparkSession,
    snapshot_dir: str,
    synced_files: Sequence[str] = ("stations", "countries"),
    last_synced_at: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Return the lines fetched by a mirror whose ``synced_files`` were last copied at ``last_synced_at``."""
    sandbox = Sandbox(spark, snapshot_dir, *DIMENSION_FILES)
    mirror = LocalMirror(spark, f"{sandbox.folder}/copies")
    for name in synced_files:
        mirror.set_time(name, last_synced_at)
    fetched = (
        read_releases(spark, mirror.path(name)).withColumn("file_name", lit(name))
        for name in mirror.refresh(sandbox.settings.weather.dimension_files)
    )
    empty_df = empty_frame(
        spark, {"file_name": "string", "modified_at": "timestamp_ntz", "line": "string"}
    )
    return union_all([empty_df, *fetched])


def station_file_reformat(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Convert the station file to fully quoted delimited text and return every row."""
    sandbox = Sandbox(spark, snapshot_dir, "station_lines")
    lines = read_releases(spark, sandbox.settings.weather.stations_file)
    return staging.reformat_fixed_width(
        sandbox.warehouse, "stations", lines, STATION_LAYOUT
    )


def air_json_flatten(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Flatten the NDJSON files to delimited text and return the records with numeric fields cast to double."""
    sandbox = Sandbox(spark, snapshot_dir, "air_lines")
    records = staging.flatten_air_files(
        sandbox.warehouse, sandbox.day_folders, sandbox.day_folders.days()
    )
    return records.withColumns(
        {
            name: when(is_number(name), col(name).try_cast("double"))
            for name in ("value", "latitude", "longitude")
        }
    )


def air_completeness_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile each air file's line count with its staged record count."""
    sandbox = Sandbox(spark, snapshot_dir, "air_lines")
    return staging.stage_air_files(
        sandbox.warehouse, sandbox.day_folders, sandbox.day_folders.days()
    )


def air_staging_bulk_load(
    spark: SparkSession, snapshot_dir: str, dialect: Dialect = GZIP_DELIMITED
) -> DataFrame:
    """Bulk load the same delimited day folders in append and truncate mode and return both tables' rows."""
    sandbox = Sandbox(spark, snapshot_dir)
    root = f"{sandbox.folder}/delimited"
    records = sandbox.snapshot["air_raw"].drop("file_name")
    write_delimited(records, root, dialect, folder_columns=["folder_day"])
    names = (
        name
        for name in sandbox.warehouse.files.names(root)
        if name.startswith("folder_day=")
    )
    folders = [
        (date.fromisoformat(name.removeprefix("folder_day=")), f"{root}/{name}")
        for name in names
    ]

    def load_staging_table(mode: str) -> DataFrame:
        table = sandbox.warehouse.table(
            TableSpec(f"staging/air_{mode}", dict(records.dtypes))
        )
        for day, folder in folders:
            staging.bulk_load(
                table, {day: folder}, mode, dialect, file_pattern="*.csv*"
            )
        return table.read().select(lit(mode).alias("load_mode"), "*")

    return union_all(
        run_concurrently(
            spark,
            partial(load_staging_table, staging.APPEND),
            partial(load_staging_table, staging.TRUNCATE),
        )
    )


def weather_year_files_landing(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Stage the records of all year files and return the staging table."""
    sandbox = Sandbox(spark, snapshot_dir)
    sandbox.year_files.write(sandbox.snapshot["weather_raw"], single_files=True)
    return staging.land_year_files(
        sandbox.warehouse, sandbox.year_files, sandbox.year_files.years()
    ).read()


def weather_staging_load(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each row of the four weather inputs as staged, or as rejected for a missing or oversized field."""
    sandbox = Sandbox(spark, snapshot_dir, *DIMENSION_FILES, "weather_raw")
    weather_staging.load_staging(
        sandbox.warehouse, sandbox.settings.weather, sandbox.settings.dialect
    )
    return weather_staging.outcomes(sandbox.warehouse)


def weather_completeness_check(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reconcile each year file's line count with its parsed record count. Malformed lines cause a mismatch."""
    files = Sandbox(spark, snapshot_dir, "weather_raw").year_files
    return compare_counts(
        files.lines(files.years()), files.records(files.years()), ["file_year"]
    )


def weather_incremental_select(
    spark: SparkSession,
    snapshot_dir: str,
    run_dates: Sequence[date] = (date(2023, 12, 28), SNAPSHOT_DATE),
) -> DataFrame:
    """Return the records a daily run would stage on each date, using the year files as of that date."""
    sandbox = Sandbox(spark, snapshot_dir)
    conditions = {WEATHER: col("source") == WEATHER}
    (entry,) = watermarks.find_watermarks(
        sandbox.snapshot["climate_facts"], "date_", conditions, FIRST_DATE
    )

    def stage_increment(run_date: date) -> DataFrame:
        files = YearFiles(spark, f"{sandbox.folder}/published/{run_date}")
        files.write(
            sandbox.snapshot["weather_raw"].filter(col("published_on") <= run_date)
        )
        staged = staging.stage_weather_increment(
            sandbox.warehouse, files, entry.watermark, run_date
        )
        return staged.select(lit(run_date).alias("run_date"), "*")

    return union_all(
        run_concurrently(
            spark, *(partial(stage_increment, run_date) for run_date in run_dates)
        )
    )


def fact_year_partitions(
    spark: SparkSession, snapshot_dir: str, run_date: date = SNAPSHOT_DATE
) -> DataFrame:
    """Import the facts, then summarize each year partition and the rows that no partition covers."""
    sandbox = Sandbox(spark, snapshot_dir)
    dates = DateRange(FIRST_DATE, run_date)
    layouts.store_by_year(
        sandbox.warehouse,
        sandbox.snapshot["climate_facts"],
        dates,
        delivery=str(run_date),
    )
    return layouts.describe_years(sandbox.warehouse, dates.years)


def fact_compaction(
    spark: SparkSession, snapshot_dir: str, target_bytes: int = compaction.TARGET_BYTES
) -> DataFrame:
    """Compact facts written as one file per day and return them with each year's file counts before and after."""
    sandbox = Sandbox(spark, snapshot_dir)
    warehouse = sandbox.warehouse
    facts = sandbox.snapshot["climate_facts"]
    days = [day for (day,) in facts.select("date_").distinct().collect()]
    indexed = facts.join(
        broadcast(
            literal_frame(spark, enumerate(days), {"file": "int", "date_": "date"})
        ),
        "date_",
    )
    warehouse.facts.append(
        indexed.repartitionById(max(len(days), 1), "file"), rebalance=False
    )

    years = sorted({day.year for day in days})
    partition_paths = [warehouse.facts.partition_path(year) for year in years]
    files_before = [
        compaction.count_data_files(warehouse, path) for path in partition_paths
    ]
    compaction.compact_small_files(warehouse, years, target_bytes)
    files_after = [
        compaction.count_data_files(warehouse, path) for path in partition_paths
    ]
    schema = {
        "partition_year": "int",
        "files_before": "bigint",
        "files_after": "bigint",
    }
    file_counts = broadcast(
        literal_frame(spark, zip(years, files_before, files_after), schema)
    )
    compacted = spark.read.schema(to_ddl({**FACTS.columns, "year": "int"})).parquet(
        warehouse.facts.path
    )
    return compacted.join(file_counts, col("year") == col("partition_year")).drop(
        "year"
    )


def fact_surrogate_keys(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Return totals per series from the compact fact table, with surrogate keys resolved to natural keys."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    compact_facts = layouts.CompactFacts(sandbox.warehouse)
    compact_facts.store(sandbox.snapshot["climate_facts"])
    return compact_facts.series_totals()


def country_keyed_facts(
    spark: SparkSession, snapshot_dir: str, keep_in: Warehouse | None = None
) -> DataFrame:
    """Group the facts into one row per date, KPI and country, splitting very large countries across rows."""
    sandbox = Sandbox(spark, snapshot_dir, keep_in=keep_in)
    country_facts = layouts.CountryFacts(sandbox.warehouse)
    country_facts.store(sandbox.snapshot["climate_facts"], sandbox.snapshot["stations"])
    return country_facts.table.read().drop("part")


def fact_slice_export(
    spark: SparkSession,
    snapshot_dir: str,
    slice_filter: exports.SliceFilter = exports.SliceFilter(
        countries=(DATAMART_COUNTRY,),
        dates=DateRange(date(2022, 7, 1), date(2023, 6, 30)),
        kpis=("TMAX", "TMIN", "PRCP"),
        sources=(WEATHER,),
    ),
) -> DataFrame:
    """Export a slice of the facts to delimited files for a researcher and return their contents."""
    sandbox = Sandbox(spark, snapshot_dir)
    tables = (
        sandbox.snapshot[name] for name in ("climate_facts", "stations", "countries")
    )
    return exports.export_slice(*tables, slice_filter, f"{sandbox.folder}/export")


def fact_incremental_export(
    spark: SparkSession,
    snapshot_dir: str,
    fetch_dates: Sequence[date] = (
        date(2022, 12, 31),
        date(2023, 11, 30),
        SNAPSHOT_DATE,
    ),
) -> DataFrame:
    """Run an incremental export on each fetch date and return all rows delivered to the subscriber."""
    sandbox = Sandbox(spark, snapshot_dir, "climate_facts")
    subscription = exports.Subscription(sandbox.warehouse, "researcher")
    for fetch_date in fetch_dates:
        subscription.fetch_stored(sandbox.warehouse.facts, fetch_date)
    return subscription.delivered()


def _select_air_facts(facts: DataFrame) -> DataFrame:
    return facts.filter(col("source") == AIR).withColumn(
        "data_value", col("data_value").cast("double")
    )
