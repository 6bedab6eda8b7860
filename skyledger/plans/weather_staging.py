"""Staging tables for the four weather inputs, with required-field and field width validation."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_join, coalesce, length, lit, when

from skyledger.config import WeatherSource
from skyledger.functions.text import is_blank
from skyledger.model import TableSpec
from skyledger.operators.frames import text_columns, union_all
from skyledger.plans.staging import reformat_fixed_width
from skyledger.plans.weather_dimensions import DIMENSIONS
from skyledger.plans.weather_loads import quarantine_lines
from skyledger.quality.completeness import check_counts
from skyledger.quality.constraints import WEATHER_FIELD_WIDTHS
from skyledger.quality.expectations import enforce
from skyledger.session import run_concurrently
from skyledger.sources.delimited import Dialect
from skyledger.sources.releases import read_releases
from skyledger.sources.year_files import YearFiles, select_well_formed_records
from skyledger.storage.scratch import computed_once
from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse

MISSING = "missing"
TOO_LONG = "too_long"

# Each load overwrites the tables, so the quarantine retains only the latest delivery.
_LATEST = "latest"


def reformat_dimensions(
    warehouse: Warehouse, source: WeatherSource, dialect: Dialect
) -> dict[str, DataFrame]:
    """Convert the three fixed-width files to fully quoted delimited text and read them back, keyed by table name."""

    def reformat(name: str) -> tuple[str, DataFrame]:
        lines = read_releases(warehouse.spark, source.dimension_files[name])
        dimension = DIMENSIONS[name]
        quoted_dialect = replace(dialect, quote_all=True)
        return dimension.table_name, reformat_fixed_width(
            warehouse, name, lines, dimension.layout, quoted_dialect
        )

    return dict(
        run_concurrently(
            warehouse.spark, *(partial(reformat, name) for name in DIMENSIONS)
        )
    )


def load_staging(warehouse: Warehouse, source: WeatherSource, dialect: Dialect) -> None:
    """Overwrite the four staging tables, and quarantine each rejected row with its first invalid field.

    In strict mode, raise instead and leave the affected table unchanged.
    """
    files = YearFiles(warehouse.spark, source.year_files)
    years = files.years()
    with computed_once(files.parsed(years)) as parsed_df:
        check_counts(
            files.lines(years),
            select_well_formed_records(parsed_df),
            ["file_year"],
            warehouse.strict,
        )
        quarantine_lines(warehouse, parsed_df, years)
        inputs = {
            "weather_raw": select_well_formed_records(parsed_df),
            **reformat_dimensions(warehouse, source, dialect),
        }
        run_concurrently(
            warehouse.spark,
            *(
                partial(_load_staging_table, warehouse, name, rows)
                for name, rows in inputs.items()
            ),
        )


def outcomes(warehouse: Warehouse) -> DataFrame:
    """Return all staged and rejected rows, with their values pipe-delimited in ``fields``."""

    def read_table_outcomes(name: str) -> DataFrame:
        fields = text_columns(WEATHER_FIELD_WIDTHS[name])
        rejected_df = warehouse.quarantined(name, {**fields, "field_name": "string"})
        return (
            staging_table(warehouse, name)
            .read()
            .unionByName(rejected_df, allowMissingColumns=True)
            .select(
                lit(name).alias("table_name"),
                coalesce("reason", lit("staged")).alias("outcome"),
                "field_name",
                array_join(array(*fields), "|", null_replacement="").alias("fields"),
            )
        )

    return union_all(map(read_table_outcomes, WEATHER_FIELD_WIDTHS))


def staging_table(warehouse: Warehouse, name: str) -> Table:
    lineage_columns = (
        {"file_year": "int"}
        if name == "weather_raw"
        else {"modified_at": "timestamp_ntz"}
    )
    return warehouse.table(
        TableSpec(
            f"staging/{name}",
            {**lineage_columns, **text_columns(WEATHER_FIELD_WIDTHS[name])},
        )
    )


def _load_staging_table(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    violations = []
    for index, (field, width) in enumerate(WEATHER_FIELD_WIDTHS[name].items()):
        if index == 0 or field == "date_":
            violations.append(when(is_blank(field), lit([field, MISSING])))
        violations.append(when(length(field) > width, lit([field, TOO_LONG])))
    violation = coalesce(*violations)
    rejected_df = rows.filter(violation.isNotNull()).withColumns(
        {"field_name": violation[0], "reason": violation[1]}
    )
    if warehouse.strict:
        report = (
            rejected_df.groupBy("field_name", "reason")
            .count()
            .withColumn("passed", lit(False))
        )
        enforce(report, f"staging {name}", strict=True)
    staging_table(warehouse, name).overwrite(
        rows.filter(violation.isNull()), rebalance=False
    )
    warehouse.quarantine(name, rejected_df, lit(_LATEST), [_LATEST])
