"""Transform staged air-quality records into stations, hourly readings and daily facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, min_by, substring, unix_date

from skyledger.config import FIRST_DATE
from skyledger.feeds.lookup import map_kpis
from skyledger.feeds.rejects import (
    BAD_DATE,
    BAD_VALUE,
    MISSING_KEY,
    ValidationRules,
    filter_valid_rows,
)
from skyledger.functions.dates import DateRange, as_iso_day, has_iso_day, iso_hour
from skyledger.functions.measures import decimal_mean
from skyledger.functions.text import as_decimal, is_blank, is_number, number_or_null
from skyledger.model import AIR, DECIMAL, FACT_KEY, FACTS, SERIES, UNKNOWN_AIR_ELEVATION
from skyledger.operators.keys import first_per_key, nulls_last

LOCATION_COLUMNS = ("location", "city", "country")

# Sort order for repeated deliveries of the same measurement.
DELIVERY_ORDER = ("folder_day", "file_name", "value")

# Placeholder for a null city in the station ID hash, and the maximum station name length.
MISSING_CITY = "None"
NAME_LENGTH = 50


def period(run_date: date, first_date: date = FIRST_DATE) -> DateRange:
    """Return the date range that the warehouse accepts; the feed also redelivers much older records."""
    return DateRange(first_date, date(run_date.year, 12, 31))


def has_station() -> Column:
    return ~(is_blank("location") | is_blank("country"))


def station_id() -> Column:
    """Build a surrogate key by hashing location, city and country, since the feed has no station IDs."""
    return expr(
        f"concat(md5(concat(location, coalesce(city, '{MISSING_CITY}'), country)), country)"
    )


def is_hourly() -> Column:
    """Check for a one-hour averaging period. This is a string comparison, so '1.0' does not match."""
    return expr("averaging_unit <=> 'hours' AND averaging_value <=> '1'")


def station_validation_rules() -> ValidationRules:
    """Return the station validation rules: a non-blank location and country, and a valid date."""
    return {MISSING_KEY: has_station(), BAD_DATE: has_iso_day("date_utc")}


def requirements() -> ValidationRules:
    """Return the measurement validation rules: the station rules plus a numeric value."""
    return {**station_validation_rules(), BAD_VALUE: is_number("value")}


def parse_valid_records(raw: DataFrame) -> DataFrame:
    """Return the valid records with ``station_id``, UTC ``date_`` and a decimal ``value``."""
    return filter_valid_rows(raw, requirements()).withColumns(
        {
            "station_id": station_id(),
            "date_": as_iso_day("date_utc"),
            "value": as_decimal("value"),
        }
    )


def is_dated_within(date_range: DateRange) -> Column:
    """Check that ``date_utc`` is within the date range.

    Valid ISO dates sort lexicographically, and comparing strings allows Parquet predicate pushdown.
    """
    return expr(
        f"date_utc >= '{date_range.first}' AND left(date_utc, 10) <= '{date_range.last}'"
    )


def get_hourly_readings(
    raw: DataFrame, kpi_names: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the valid hourly records in the date range, mapped to common KPIs."""
    return map_kpis(
        parse_valid_records(raw.filter(is_hourly() & is_dated_within(date_range))),
        kpi_names,
        AIR,
        "parameter",
        "unit",
    )


def with_epoch_hour(readings: DataFrame) -> DataFrame:
    """Add ``epoch_hour`` (hours since the Unix epoch, UTC) and drop readings without a valid hour."""
    hour = iso_hour("date_utc")
    return readings.filter(hour.isNotNull()).withColumn(
        "epoch_hour", unix_date("date_") * 24 + hour
    )


def daily_means(readings: DataFrame, source: str = AIR) -> DataFrame:
    """Return one fact per key with the mean ``value`` of all its readings."""
    return _to_facts(
        readings.groupBy(*FACT_KEY).agg(decimal_mean("value").alias("data_value")),
        source,
    )


def compute_earliest_folder_means(readings: DataFrame) -> DataFrame:
    """Return one fact per key with the mean from its earliest folder, matching daily incremental loads."""
    folder_means = readings.groupBy(*FACT_KEY, "folder_day").agg(
        decimal_mean("value").alias("mean")
    )
    return _to_facts(
        folder_means.groupBy(*FACT_KEY).agg(
            min_by("mean", "folder_day").alias("data_value")
        ),
        AIR,
    )


def stations(raw: DataFrame, first_date: date = FIRST_DATE) -> DataFrame:
    """Return one row per station that has reported since ``first_date``, using its earliest delivery."""
    # Station attributes repeat in every record; deduplicate first to reduce hashing and parsing.
    distinct_records = (
        _filter_valid_station_records(raw, first_date)
        .select(*LOCATION_COLUMNS, "latitude", "longitude", "folder_day")
        .distinct()
    )
    station_versions = distinct_records.select(
        station_id().alias("station_id"),
        number_or_null("latitude").alias("latitude"),
        number_or_null("longitude").alias("longitude"),
        col("country").alias("country_id"),
        substring("location", 1, NAME_LENGTH).alias("name"),
        "folder_day",
    )
    order_by = ["folder_day", "name", nulls_last("latitude"), nulls_last("longitude")]
    constants = {
        "source": lit(AIR),
        "elevation": lit(UNKNOWN_AIR_ELEVATION).cast(DECIMAL),
    }
    return (
        first_per_key(station_versions, ["station_id"], order_by)
        .drop("folder_day")
        .withColumns(constants)
    )


def countries(raw: DataFrame, first_date: date = FIRST_DATE) -> DataFrame:
    """Return one row per country code, with a null country name.

    The feed has no country names, and the weather source may use the same code for a different country.
    """
    codes = (
        _filter_valid_station_records(raw, first_date)
        .selectExpr("country AS country_id")
        .distinct()
    )
    return codes.withColumns({"country": lit(None).cast("string"), "source": lit(AIR)})


def inventory(series_dates: DataFrame) -> DataFrame:
    """Return the first and last year of each series, from rows with the series key and ``date_``."""
    year_ranges = series_dates.groupBy(*SERIES).agg(
        expr("year(min(date_)) AS from_year"), expr("year(max(date_)) AS until_year")
    )
    return year_ranges.withColumn("source", lit(AIR))


def _filter_valid_station_records(raw: DataFrame, first_date: date) -> DataFrame:
    return filter_valid_rows(
        raw.filter(is_dated_within(DateRange(first_date))), station_validation_rules()
    )


def _to_facts(means: DataFrame, source: str) -> DataFrame:
    constants = {"source": lit(source), "observ_time": lit(None).cast("string")}
    return means.withColumns(constants).selectExpr(*FACTS.columns)
