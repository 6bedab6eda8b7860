"""Load, validate and query a warehouse of weather and air-quality measurements."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from skyledger.catalog import discover_queries
from skyledger.config import Settings, parse_settings
from skyledger.errors import ConfigurationError, DataQualityError
from skyledger.feeds import air, weather
from skyledger.functions.dates import DateRange
from skyledger.operators.frames import to_ddl
from skyledger.plans import (
    air_loads,
    compaction,
    exports,
    new_kpis,
    nightly,
    repairs,
    setup,
    staging,
    weather_loads,
    weather_staging,
)
from skyledger.plans.air_imports import AirImports
from skyledger.plans.datamart import build_datamart
from skyledger.quality.constraints import verify_warehouse
from skyledger.session import build_session
from skyledger.sources.day_folders import DayFolders
from skyledger.sources.delimited import Dialect
from skyledger.sources.fixed_width import INVENTORY_LAYOUT
from skyledger.sources.releases import read_releases
from skyledger.sources.snapshot import TABLES
from skyledger.sources.year_files import YearFiles
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import air_streams, episodes, weather_streams
from skyledger.streaming.runner import LandingZone, run_available_now

_log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_AIR_STREAMS = {
    "daily-means": air_streams.keep_daily_means,
    "first-deliveries": air_streams.pass_first_deliveries,
    "latest-readings": air_streams.keep_latest_readings,
    "episodes": episodes.keep_episodes,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command; return 1 on a configuration or data quality error."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        result = args.command(build_session(args.master), args)
    except (ConfigurationError, DataQualityError) as error:
        _log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=False)
    return 0


def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create missing tables and add the standard KPI mappings."""
    setup.set_up(spark, _load_settings(args), args.run_date)


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every source, verify the tables and rebuild the datamart."""
    return nightly.refresh(spark, _load_settings(args), args.run_date)


def _weather(spark: SparkSession, args: Namespace) -> None:
    """Load the weather dimensions and the new weather records."""
    _setup(spark, args)
    weather_loads.daily_run(spark, _load_settings(args), args.run_date)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill all yearly files not yet marked as complete."""
    _setup(spark, args)
    loaded_years = weather_loads.backfill(
        spark,
        _load_settings(args),
        args.run_date,
        args.first,
        args.per_batch,
        args.again,
    )
    _log.info("loaded years: %s", ", ".join(map(str, loaded_years)))


def _air(spark: SparkSession, args: Namespace) -> None:
    """Load yesterday's air-quality folder."""
    _setup(spark, args)
    air_loads.daily_run(spark, _load_settings(args), args.run_date)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Load all pending air-quality folders, by default up to yesterday's."""
    _setup(spark, args)
    loaded_days = air_loads.catch_up(
        spark,
        _load_settings(args),
        args.run_date,
        _get_folder_date_range(args),
        again=args.again,
    )
    _log.info("loaded folders: %s", ", ".join(map(str, loaded_days)))


def _repair_air(spark: SparkSession, args: Namespace) -> None:
    """Recompute air-quality means from the folders up to yesterday's and backfill the air dimensions."""
    date_range = air.period(args.run_date, _load_settings(args).air.first_date)
    repairs.repair_air(
        _warehouse(spark, args), _read_staged_air(spark, args), date_range
    )


def _stream_air(spark: SparkSession, args: Namespace) -> None:
    """Stage the air-quality files that have arrived since the last run."""
    lines = _get_day_folders(spark, args).line_stream(args.max_files_per_batch)
    run_available_now(air_streams.stage_files(lines, _warehouse(spark, args)))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table from the Parquet records that have arrived in a landing zone since the last run."""
    settings = _load_settings(args)
    warehouse = _warehouse(spark, args)
    records = LandingZone(
        spark,
        args.inbox,
        to_ddl(TABLES["air_raw" if args.name in _AIR_STREAMS else "weather_raw"]),
    ).stream()
    date_range = weather.period(args.run_date, settings.weather.first_date)
    if args.name in _AIR_STREAMS:
        readings = air.get_hourly_readings(
            records,
            warehouse.kpi_names.read(),
            air.period(args.run_date, settings.air.first_date),
        )
        run_available_now(_AIR_STREAMS[args.name](readings, warehouse))
    elif args.name == "weather-facts":
        run_available_now(weather_streams.load_facts(records, warehouse, date_range))
    else:
        run_available_now(
            weather_streams.load_facts_and_datamart(
                records, warehouse, date_range, settings.datamart_country
            )
        )


def _reformat(spark: SparkSession, args: Namespace) -> None:
    """Convert the three fixed-width weather files to quoted delimited text."""
    weather_staging.reformat_dimensions(
        _warehouse(spark, args),
        _load_settings(args).weather,
        _load_settings(args).dialect,
    )


def _stage_weather(spark: SparkSession, args: Namespace) -> None:
    """Load the four weather inputs into staging tables that enforce required fields and widths."""
    weather_staging.load_staging(
        _warehouse(spark, args),
        _load_settings(args).weather,
        _load_settings(args).dialect,
    )


def _flatten(spark: SparkSession, args: Namespace) -> None:
    """Convert air-quality folders to delimited text, by default up to yesterday's."""
    folders = _get_day_folders(spark, args)
    days = folders.days(_get_folder_date_range(args))
    staging.flatten_air_files(
        _warehouse(spark, args), folders, days, _load_settings(args).dialect
    )


def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Load flattened air-quality folders into a staging table."""
    settings = _load_settings(args)
    warehouse = _warehouse(spark, args)
    table = warehouse.table(staging.BULK_STAGING)
    folders = staging.flattened_folders(warehouse, _get_folder_date_range(args))
    n_records = staging.bulk_load(
        table, folders, args.mode, settings.dialect, settings.delimited_pattern
    )
    _log.info("loaded records: %s", n_records)


def _import_air(spark: SparkSession, args: Namespace) -> None:
    """Flatten and bulk-load every air-quality file not yet imported, regardless of folder date."""
    settings = _load_settings(args)
    importer = AirImports(_warehouse(spark, args))
    run_no = importer.run(
        _get_day_folders(spark, args), settings.dialect, settings.delimited_pattern
    )
    _log.info("import: %s", run_no or "nothing new")


def _add_kpis(spark: SparkSession, args: Namespace) -> None:
    """Register the additional KPIs in the settings and backfill them from all source files."""
    settings = _load_settings(args)
    warehouse = _warehouse(spark, args)
    files = YearFiles(spark, settings.weather.year_files)
    years = files.years(
        weather.period(args.run_date, settings.weather.first_date).years
    )
    records = staging.land_year_files(warehouse, files, years).read(years)
    inventory = INVENTORY_LAYOUT.cut(
        read_releases(spark, settings.weather.inventory_file)
    )
    new_kpis.backfill_added_kpis(
        warehouse,
        settings,
        args.run_date,
        records,
        inventory,
        _read_staged_air(spark, args),
    )


def _air_extremes(spark: SparkSession, args: Namespace) -> None:
    """Store the daily minimum, maximum and median of the air-quality folders up to yesterday's."""
    warehouse = _warehouse(spark, args)
    date_range = air.period(args.run_date, _load_settings(args).air.first_date)
    new_kpis.extend_lookup(warehouse, args.aggregations)
    new_kpis.load_aggregated_facts(warehouse, _read_staged_air(spark, args), date_range)


def _withdraw(spark: SparkSession, args: Namespace) -> None:
    """Move facts that the yearly files now flag as invalid to an audit table."""
    warehouse = _warehouse(spark, args)
    files = YearFiles(spark, _load_settings(args).weather.year_files)
    years = files.years(
        weather.period(
            args.run_date, args.first or _load_settings(args).weather.first_date
        ).years
    )
    records = staging.land_year_files(warehouse, files, years).read(years)
    repairs.withdraw_flagged_facts(
        warehouse, records.withColumn("published_on", lit(args.run_date))
    )


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on the warehouse and persist its output tables and models there."""
    warehouse = _warehouse(spark, args)
    return discover_queries()[args.name](spark, warehouse.root, keep_in=warehouse)


def _datamart(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the monthly datamart for one country."""
    warehouse = _warehouse(spark, args)
    facts = warehouse.facts.read()
    stations = warehouse.stations.read()
    country = args.country or _load_settings(args).datamart_country
    return build_datamart(
        warehouse.datamart, facts, stations, country, args.keep_existing
    )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Validate the warehouse table constraints."""
    verify_warehouse(_warehouse(spark, args))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files written by daily loads."""
    compacted_folders = compaction.compact_small_files(
        _warehouse(spark, args), args.years, args.target_mib << 20
    )
    _log.info("rewritten folders: %s", ", ".join(compacted_folders))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export a filtered subset of the facts as delimited files."""
    warehouse = _warehouse(spark, args)
    date_range = DateRange(args.first or date.min, args.last or date.max)
    tables = (
        warehouse.facts.between(date_range),
        warehouse.stations.read(),
        warehouse.countries.read(),
    )
    slice_filter = exports.SliceFilter(
        args.countries, date_range, args.kpis, args.sources
    )
    exports.export_slice(
        *tables, slice_filter, args.folder, Dialect(args.delimiter, args.quote)
    )


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Export the facts that a subscriber has not yet received."""
    warehouse = _warehouse(spark, args)
    folder = exports.Subscription(warehouse, args.subscriber).fetch_stored(
        warehouse.facts, args.run_date
    )
    _log.info("delivery: %s", folder or "nothing new")


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query on the warehouse tables."""
    _warehouse(spark, args).register_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query on a snapshot or warehouse folder without modifying it."""
    return discover_queries()[args.name](spark, args.folder)


def _load_settings(args: Namespace) -> Settings:
    return parse_settings(args.config.read_text(encoding="utf-8"))


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    settings = _load_settings(args)
    return Warehouse(spark, settings.warehouse, settings.strict)


def _get_day_folders(spark: SparkSession, args: Namespace) -> DayFolders:
    source = _load_settings(args).air
    return DayFolders(spark, source.day_folders, source.file_pattern)


def _read_staged_air(spark: SparkSession, args: Namespace) -> DataFrame:
    warehouse = _warehouse(spark, args)
    folders = _get_day_folders(spark, args)
    days = folders.days(_get_folder_date_range(args))
    staging.stage_air_files(warehouse, folders, days)
    return warehouse.table(staging.AIR_STAGING).read(days)


def _get_folder_date_range(args: Namespace) -> DateRange:
    return DateRange(
        args.first or _load_settings(args).air.first_date,
        args.last or args.run_date - timedelta(days=1),
    )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    session, config, run_date, from_date, to_date, reload, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    session.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    config.add_argument(
        "--config", type=Path, required=True, help="JSON file with the settings"
    )
    run_date.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    from_date.add_argument(
        "--from", dest="first", type=date.fromisoformat, help="first day, yyyy-MM-dd"
    )
    to_date.add_argument(
        "--to", dest="last", type=date.fromisoformat, help="last day, yyyy-MM-dd"
    )
    reload.add_argument(
        "--again",
        action="store_true",
        help="also load deliveries that are noted as finished",
    )
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[session, *parents], help=_get_docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("setup", _setup, config, run_date)
    add_command("refresh", _refresh, config, run_date, output)
    add_command("weather", _weather, config, run_date)
    backfill = add_command("backfill", _backfill, config, run_date, from_date, reload)
    backfill.add_argument(
        "--per-batch", type=int, default=8, help="years to unzip side by side"
    )
    add_command("air", _air, config, run_date)
    add_command("catch-up", _catch_up, config, run_date, from_date, to_date, reload)
    add_command("repair-air", _repair_air, config, run_date, from_date).set_defaults(
        last=None
    )
    add_command("stream-air", _stream_air, config).add_argument(
        "--max-files-per-batch", type=int, default=10_000
    )
    stream = add_command("stream", _stream, config, run_date)
    stream.add_argument(
        "name", choices=[*_AIR_STREAMS, "weather-facts", "weather-datamart"]
    )
    stream.add_argument(
        "inbox", help="folder in which staged records arrive as Parquet"
    )
    add_command("reformat", _reformat, config)
    add_command("stage-weather", _stage_weather, config)
    add_command("flatten", _flatten, config, run_date, from_date, to_date)
    bulk_load = add_command(
        "bulk-load", _bulk_load, config, run_date, from_date, to_date
    )
    bulk_load.add_argument(
        "--mode", choices=[staging.TRUNCATE, staging.APPEND], default=staging.TRUNCATE
    )
    add_command("import-air", _import_air, config)
    add_command("add-kpis", _add_kpis, config, run_date).set_defaults(
        first=None, last=None
    )
    extremes = add_command(
        "air-extremes", _air_extremes, config, run_date, from_date, to_date
    )
    extremes.add_argument(
        "--aggregations",
        nargs="+",
        choices=new_kpis.AGGREGATIONS,
        default=new_kpis.AGGREGATIONS,
    )
    add_command("withdraw", _withdraw, config, run_date, from_date)
    persistable_queries = [
        name
        for name, query in discover_queries().items()
        if "keep_in" in inspect.signature(query).parameters
    ]
    add_command("build", _build, config, output).add_argument(
        "name", choices=persistable_queries
    )
    datamart = add_command("datamart", _datamart, config, output)
    datamart.add_argument("--country", help="default: the configured country")
    datamart.add_argument(
        "--keep-existing", action="store_true", help="build it only if it is missing"
    )
    add_command("verify", _verify, config)
    compact = add_command("compact", _compact, config)
    compact.add_argument(
        "--years", nargs="+", type=int, help="default: all years and the dimensions"
    )
    compact.add_argument(
        "--target-mib",
        type=int,
        default=compaction.TARGET_BYTES >> 20,
        help="size of a file",
    )
    export = add_command("export", _export, config, from_date, to_date)
    export.add_argument("folder", help="new folder for the files")
    export.add_argument("--delimiter", default=Dialect.delimiter)
    export.add_argument("--quote", default=Dialect.quote)
    for option in ("--countries", "--kpis", "--sources"):
        export.add_argument(option, nargs="+", default=(), help="default: all")
    add_command("fetch", _fetch, config, run_date).add_argument("subscriber")
    add_command("sql", _sql, config, output).add_argument("statement")
    query = add_command("query", _query, output)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("folder")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        command=None
    )
    return parser
