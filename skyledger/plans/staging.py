"""Convert source files and load them into persistent staging tables, keeping all fields as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from skyledger.errors import DataQualityError
from skyledger.functions.dates import DateRange
from skyledger.model import TableSpec, partition_by_column
from skyledger.operators.frames import empty_frame, text_columns, union_all
from skyledger.plans import air_loads, weather_loads
from skyledger.quality.completeness import (
    check_counts,
    compare_counts,
    aggregate_counts_by_folder,
)
from skyledger.quality.expectations import enforce
from skyledger.sources import ndjson, year_files
from skyledger.sources.day_folders import FILE_COLUMNS, DayFolders
from skyledger.sources.delimited import (
    FULLY_QUOTED,
    PIPE_DELIMITED,
    Dialect,
    audit_delimited,
    read_delimited,
    write_delimited,
)
from skyledger.sources.fixed_width import Layout
from skyledger.sources.ndjson import parse_lines, select_valid_records
from skyledger.sources.year_files import YearFiles, select_well_formed_records
from skyledger.storage.files import resolve_child_path
from skyledger.storage.scratch import computed_once
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse

APPEND = "append"
TRUNCATE = "truncate"

WEATHER_STAGING = TableSpec(
    "staging/weather",
    year_files.COLUMNS,
    partitioning=partition_by_column("file_year", "int"),
)
AIR_STAGING = TableSpec(
    "staging/air",
    ndjson.COLUMNS,
    partitioning=partition_by_column("folder_day", "date"),
)
BULK_STAGING = TableSpec(
    "staging/air_bulk", {"folder_day": "date", **text_columns(ndjson.FIELDS)}
)


def reformat_fixed_width(
    warehouse: Warehouse,
    name: str,
    lines: DataFrame,
    layout: Layout,
    dialect: Dialect = FULLY_QUOTED,
) -> DataFrame:
    """Convert each release of a fixed-width file to delimited text and read back the result.

    Output is written to ``delimited/<name>`` in the warehouse, overwriting any previous conversion.
    """
    output_path = resolve_child_path(warehouse.root, f"delimited/{name}")
    schema = {"modified_at": "timestamp_ntz", **text_columns(layout.fields)}
    write_delimited(
        layout.cut(lines).select(*schema),
        output_path,
        dialect,
        ["modified_at"],
        mode="overwrite",
    )
    return read_delimited(warehouse.spark, output_path, schema, dialect).select(*schema)


def flatten_air_files(
    warehouse: Warehouse,
    folders: DayFolders,
    days: Sequence[date],
    dialect: Dialect = PIPE_DELIMITED,
) -> DataFrame:
    """Flatten each NDJSON file to delimited text with fifteen fields and read back the result.

    Output is written to ``delimited/air`` in the warehouse, overwriting only previous conversions of
    the same files. Lines that are not JSON objects are quarantined.
    """
    path = resolve_child_path(warehouse.root, "delimited/air")
    with computed_once(parse_lines(folders.lines_for_parsing(days))) as parsed:
        write_delimited(
            select_valid_records(parsed),
            path,
            dialect,
            list(FILE_COLUMNS),
            mode="overwrite",
            keep_other_folders=True,
        )
        air_loads.quarantine_lines(warehouse, parsed, days)
    records = read_delimited(warehouse.spark, path, ndjson.COLUMNS, dialect).filter(
        col("folder_day").isin(*days)
    )
    return records.fillna({"file_name": ""}).select(*ndjson.COLUMNS)


def flattened_folders(warehouse: Warehouse, days: DateRange) -> dict[date, str]:
    """Map each day to its ``flatten_air_files`` output path, in the format ``bulk_load`` expects."""
    root = resolve_child_path(warehouse.root, "delimited/air")
    names = (
        name for name in warehouse.files.names(root) if name.startswith("folder_day=")
    )
    folders = {
        date.fromisoformat(name.partition("=")[2]): f"{root}/{name}/*" for name in names
    }
    return {day: folder for day, folder in folders.items() if days.includes(day)}


def stage_air_files(
    warehouse: Warehouse,
    folders: DayFolders,
    days: Sequence[date],
    header: bool = False,
) -> DataFrame:
    """Stage records from day folders and return each file's line count and staged record count.

    If ``header`` is set, the first line of each file is not expected to be a record. In strict mode,
    an incomplete folder raises an error.
    """
    table = warehouse.table(AIR_STAGING)
    table.overwrite(
        select_valid_records(parse_lines(folders.lines_for_parsing(days))),
        days,
        rebalance=False,
    )
    counts = compare_counts(
        folders.lines(days), table.read(days), list(FILE_COLUMNS), header
    )
    counts = warehouse.publish("completeness_report", counts)
    totals = aggregate_counts_by_folder(counts, "folder_day")
    enforce(totals, "completeness check", warehouse.strict, passed="folder_complete")
    return counts.join(totals.select("folder_day", "folder_complete"), "folder_day")


def land_year_files(
    warehouse: Warehouse, files: YearFiles, years: Sequence[int]
) -> Table:
    """Decompress year files once into a splittable table, overwriting only those year partitions.

    Empty fields become null. A malformed line is quarantined and makes its year incomplete; in strict
    mode, nothing is then staged. Each year's staged and quarantined row counts must sum to its line count.
    """
    table = warehouse.table(WEATHER_STAGING)
    with computed_once(files.parsed(years)) as parsed, computed_once(
        files.lines(years).drop("line")
    ) as lines:
        records = select_well_formed_records(parsed)
        check_counts(lines, records, ["file_year"], warehouse.strict)
        table.overwrite(records.replace("", None), years, rebalance=False)
        weather_loads.quarantine_lines(warehouse, parsed, years)
        rejected = warehouse.quarantined("weather_lines", {"file_year": "int"}).filter(
            col("file_year").isin(*years)
        )
        processed = (
            table.read(years).select("file_year").union(rejected.select("file_year"))
        )
        check_counts(lines, processed, ["file_year"], strict=True)
    return table


def stage_weather_increment(
    warehouse: Warehouse, files: YearFiles, watermark: date, run_date: date
) -> DataFrame:
    """Write the incremental records for ``run_date`` to a dedicated staging folder and return them."""
    table = warehouse.table(
        TableSpec(f"staging/weather_increments/{run_date}", year_files.COLUMNS)
    )
    table.overwrite(files.records_since(watermark, run_date), rebalance=False)
    return table.read()


def bulk_load(
    table: Table,
    folders: Mapping[date, str],
    mode: str = TRUNCATE,
    dialect: Dialect = PIPE_DELIMITED,
    file_pattern: str = "*",
    partition: int | None = None,
) -> int:
    """Load the matching delimited files from each day's folder and return the number of records loaded.

    The table schema must consist of ``folder_day`` and the files' fields, as strings in file order.
    ``mode`` selects append or overwrite; if ``partition`` is given, only that partition is loaded.
    A file with a wrong field count, an unclosed quote or an unparsed line fails the load before anything
    is written. The number of rows loaded must match the files' record count.
    """
    if mode not in (APPEND, TRUNCATE):
        raise ValueError(f"mode must be '{APPEND}' or '{TRUNCATE}', not {mode!r}")
    partition_values = (
        {} if partition is None else {table.spec.partitioning.column: lit(partition)}
    )
    partitions = None if partition is None else [partition]
    fields = [
        name
        for name in table.spec.columns
        if name not in ("folder_day", *partition_values)
    ]
    n_records = (
        _count_valid_records(
            table, list(folders.values()), fields, dialect, file_pattern
        )
        if folders
        else 0
    )

    def read_folder(day: date, folder: str) -> DataFrame:
        df = read_delimited(
            table.spark, folder, text_columns(fields), dialect, file_pattern
        )
        return df.select(*fields).withColumns(
            {"folder_day": lit(day), **partition_values}
        )

    records = union_all(
        [
            empty_frame(table.spark, table.spec.columns),
            *map(read_folder, folders, folders.values()),
        ]
    )
    n_existing = 0
    if mode == APPEND:
        n_existing = table.read(partitions).count()
        table.append(records, rebalance=False)
    else:
        table.overwrite(records, partitions, rebalance=False)
    n_loaded = table.read(partitions).count() - n_existing
    if n_loaded != n_records:
        raise DataQualityError(
            f"{table.spec.name} gained {n_loaded} rows from {n_records} records"
        )
    return n_loaded


def _count_valid_records(
    table: Table,
    paths: list[str],
    fields: list[str],
    dialect: Dialect,
    file_pattern: str,
) -> int:
    audit = union_all(
        audit_delimited(table.spark, path, fields, dialect, file_pattern)
        for path in paths
    )
    n_records, n_invalid = audit.agg(
        F.sum("n_records"), count_if(~col("sound"))
    ).first()
    if n_invalid:
        enforce(audit, f"bulk load of {table.spec.name}", strict=True, passed="sound")
    return n_records or 0
