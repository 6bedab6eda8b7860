"""Constraints that Parquet cannot enforce: field widths, required columns and unique keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from skyledger.functions.text import is_blank
from skyledger.model import TableSpec
from skyledger.operators.frames import union_all
from skyledger.quality.expectations import Expectation, enforce, evaluate
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

# Maximum field widths in characters, as defined by the weather source's file formats.
WEATHER_FIELD_WIDTHS = {
    "weather_raw": {
        "id": 11,
        "date_": 8,
        "element": 4,
        "data_value": 5,
        "m_flag": 1,
        "q_flag": 1,
        "s_flag": 1,
        "observ_time": 4,
    },
    "station_lines": {
        "id": 11,
        "latitude": 9,
        "longitude": 9,
        "elevation": 6,
        "state": 2,
        "name": 30,
        "gsn_flag": 3,
        "hcn_crn_flag": 3,
        "wmo_id": 5,
    },
    "inventory_lines": {
        "id": 11,
        "latitude": 9,
        "longitude": 9,
        "element": 4,
        "from_year": 4,
        "until_year": 4,
    },
    "country_lines": {"country_id": 2, "country": 64},
}

_WIDTH_CHECK = "text_widths"
_VERIFIED_YEARS = "verified_fact_years"


def check_widths(
    tables: Mapping[str, DataFrame],
    widths: Mapping[str, Mapping[str, int]],
    strict: bool = False,
) -> DataFrame:
    """Count blank values and width violations per table and field, scanning each table once."""
    report = union_all(
        _width_report(name, df, widths[name]) for name, df in tables.items()
    )
    if strict:
        report = materialize(report)
        enforce(report, "length check", strict)
    return report


def constraint_report(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Evaluate a table's not-null, unique key and field width constraints."""
    null_predicate = " OR ".join(f"{name} IS NULL" for name in spec.required)
    too_wide_predicate = (
        " OR ".join(f"length({name}) > {width}" for name, width in spec.widths.items())
        or "false"
    )
    counts_by_key = df.groupBy(*spec.key).agg(
        count("*").alias("n_rows"),
        expr(f"count_if({null_predicate}) AS n_incomplete"),
        expr(f"count_if({too_wide_predicate}) AS n_too_wide"),
    )
    expectations = [
        Expectation(spec.name, "required_columns", "coalesce(sum(n_incomplete), 0)"),
        Expectation(spec.name, "unique_key", "count_if(n_rows > 1)"),
        Expectation(spec.name, _WIDTH_CHECK, "coalesce(sum(n_too_wide), 0)"),
    ]
    return evaluate({spec.name: counts_by_key}, expectations)


def verify_warehouse(warehouse: Warehouse, only_written: bool = False) -> None:
    """Raise if a star schema table violates its constraints. Widths are enforced only in strict mode.

    The date is part of the fact key, so year partitions can be verified independently. With
    ``only_written``, skip years that have not been written to since they passed the same checks.
    """
    facts = warehouse.facts
    journal_key = f"{_VERIFIED_YEARS}/{'strict' if warehouse.strict else 'lenient'}"
    versions = facts.versions()
    verified_versions = warehouse.journal.get(journal_key, {}) if only_written else {}
    years = [
        year
        for year, version in versions.items()
        if verified_versions.get(year) != version
    ]
    dimension_reports = (
        constraint_report(table.spec, table.read()) for table in warehouse.dimensions
    )
    report = union_all(
        [constraint_report(facts.spec, facts.read(years)), *dimension_reports]
    )
    if not warehouse.strict:
        report = report.filter(col("check_name") != _WIDTH_CHECK)
    enforce(report, "warehouse verification", strict=True)
    warehouse.journal.put(journal_key, versions)


def _width_report(
    table_name: str, df: DataFrame, widths: Mapping[str, int]
) -> DataFrame:
    field_metrics = (
        struct(
            lit(name).alias("field_name"),
            lit(width).alias("max_allowed"),
            count_if(is_blank(name)).alias("n_blank"),
            expr(f"count_if(length({name}) > {width}) AS n_too_long"),
            expr(f"coalesce(max(length({name})), 0) AS max_length"),
        )
        for name, width in widths.items()
    )
    metrics_df = df.agg(array(*field_metrics).alias("fields"))
    return metrics_df.select(
        lit(table_name).alias("table_name"), inline("fields")
    ).withColumn("passed", col("n_too_long") == 0)
