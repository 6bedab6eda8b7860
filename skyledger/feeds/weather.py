"""Transform records from the yearly weather files into daily facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from skyledger.config import FIRST_DATE
from skyledger.feeds.lookup import map_kpis
from skyledger.feeds.rejects import (
    BAD_DATE,
    BAD_VALUE,
    MISSING_KEY,
    OUT_OF_RANGE,
    ValidationRules,
    filter_valid_rows,
)
from skyledger.functions.dates import (
    DateRange,
    as_compact_date,
    compact_text,
    is_compact_date,
)
from skyledger.functions.text import as_decimal, is_blank, is_number
from skyledger.model import DECIMAL, FACT_KEY, FACTS, WEATHER
from skyledger.operators.keys import first_per_key, repartition_by_key, nulls_last

# The KPIs that the source reports in tenths of their common unit.
KPIS_IN_TENTHS = ("TMAX", "TMIN", "PRCP")

# Sort orders for deduplicating versions of a record; _TIE_BREAK resolves any remaining ties.
OLDEST_FILE_FIRST = ("file_year",)
FIRST_PUBLISHED_FIRST = ("published_on",)
LAST_PUBLISHED_FIRST = ("-unix_date(published_on)",)
_TIE_BREAK = (
    nulls_last("observ_time"),
    "m_flag",
    "q_flag",
    "s_flag",
    nulls_last("data_value"),
)


def period(run_date: date, first_date: date = FIRST_DATE) -> DateRange:
    """Return the date range that the warehouse accepts, in whole years to match the source files."""
    return DateRange(date(first_date.year, 1, 1), date(run_date.year, 12, 31))


def requirements(date_range: DateRange | None = None) -> ValidationRules:
    """Return the validation rules: a station ID, a valid date (in range, if given) and a numeric or null value."""
    base_rules = {
        MISSING_KEY: ~is_blank("id"),
        BAD_DATE: is_compact_date("date_"),
        BAD_VALUE: col("data_value").isNull() | is_number("data_value"),
    }
    return (
        base_rules
        if date_range is None
        else base_rules
        | {OUT_OF_RANGE: col("date_").between(*map(compact_text, date_range))}
    )


def well_formed(raw: DataFrame, date_range: DateRange | None = None) -> DataFrame:
    """Return the valid records with ``date_`` cast to date and ``data_value`` to decimal."""
    return filter_valid_rows(raw, requirements(date_range)).withColumns(
        {"date_": as_compact_date("date_"), "data_value": as_decimal("data_value")}
    )


def get_mapped_records(
    raw: DataFrame, kpi_names: DataFrame, date_range: DateRange | None = None
) -> DataFrame:
    """Return the valid, mapped records with their fact key columns. Values remain in the source's unit."""
    return map_kpis(
        well_formed(raw, date_range), kpi_names, WEATHER, "element"
    ).withColumnRenamed("id", "station_id")


def facts(
    raw: DataFrame,
    kpi_names: DataFrame,
    date_range: DateRange,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate records to one fact per key, keeping the top-ranked one. Flagged records are not excluded.

    A mapping's ``divisor`` in the lookup table, if present, overrides the default.
    Records are counted and repartitioned before ranking to bound task size, regardless of a stream's split size.
    """
    default_divisor = when(col("common_kpi_name").isin(*KPIS_IN_TENTHS), 10).otherwise(
        1
    )
    divisor = (
        coalesce("divisor", default_divisor)
        if "divisor" in kpi_names.columns
        else default_divisor
    )
    records = get_mapped_records(
        raw, kpi_names.withColumn("divisor", divisor), date_range
    )
    records = repartition_by_key(records, ["station_id", "date_"], raw.count())
    value_cols = ("data_value", "divisor", "observ_time")
    deduplicated = first_per_key(
        records, FACT_KEY, (*order_by, *_TIE_BREAK), value_cols
    )
    converted_value = expr(
        f"if(divisor = 1, data_value, CAST(data_value / divisor AS {DECIMAL}))"
    )
    return deduplicated.withColumns(
        {"source": lit(WEATHER), "data_value": converted_value}
    ).selectExpr(*FACTS.columns)
