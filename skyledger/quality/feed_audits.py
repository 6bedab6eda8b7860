"""Audits of staged deliveries for rejected, unmapped, duplicate and late-arriving records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    first,
    lit,
    row_number,
    struct,
    when,
)

from skyledger.config import FIRST_DATE
from skyledger.feeds import air, weather
from skyledger.feeds.lookup import with_is_mapped
from skyledger.feeds.rejects import OUT_OF_RANGE, ValidationRules, first_failure_reason
from skyledger.functions.dates import DateRange
from skyledger.functions.text import as_decimal, is_number
from skyledger.model import AIR, FACT_KEY, WEATHER
from skyledger.operators.keys import repartition_by_key, anti_join
from skyledger.storage.scratch import materialize
from skyledger.storage.table import is_one_of, rows_near

LATE_AFTER_DAYS = 2

_SERIES_DAY_KEY = ("station_id", "date_", "parameter", "unit")
_MEASUREMENT_KEY = (*_SERIES_DAY_KEY, "time_utc", "averaging_unit", "averaging_value")


def count_weather_outcomes(
    raw_df: DataFrame, kpi_names: DataFrame, dates: DateRange
) -> DataFrame:
    """Count rows by publication date and outcome: the first rejection reason, or 'usable'."""
    df = with_is_mapped(raw_df, kpi_names, WEATHER, "element")
    return _count_outcomes(
        df,
        WEATHER,
        "published_on",
        {**weather.requirements(dates), "unmapped": col("is_mapped")},
    )


def count_air_outcomes(
    raw_df: DataFrame, kpi_names: DataFrame, dates: DateRange
) -> DataFrame:
    """Count rows by day folder and outcome: the first rejection reason, or 'usable'."""
    df = with_is_mapped(raw_df, kpi_names, AIR, "parameter", "unit")
    filters = {
        OUT_OF_RANGE: air.is_dated_within(dates),
        "unmapped": col("is_mapped"),
        "not_hourly": air.is_hourly(),
    }
    return _count_outcomes(df, AIR, "folder_day", {**air.requirements(), **filters})


def find_unmapped_kpis(
    weather_raw: DataFrame, air_raw: DataFrame, kpi_names: DataFrame
) -> DataFrame:
    """Return unmapped measures and units in well-formed rows, with row counts, station counts and date ranges."""

    def select_unmapped(
        df: DataFrame,
        source: str,
        station_col: str,
        name_col: str,
        unit_col: str | None,
    ) -> DataFrame:
        return (
            with_is_mapped(df, kpi_names, source, name_col, unit_col)
            .filter("NOT is_mapped")
            .selectExpr(
                f"'{source}' AS source",
                f"coalesce({name_col}, '') AS orig_kpi_name",
                f"coalesce({unit_col or 'NULL'}, '') AS orig_unit",
                f"{station_col} AS station_id",
                "date_",
            )
        )

    return (
        select_unmapped(
            weather.well_formed(weather_raw), WEATHER, "id", "element", None
        )
        .unionByName(
            select_unmapped(
                air.parse_valid_records(air_raw), AIR, "station_id", "parameter", "unit"
            )
        )
        .groupBy("source", "orig_kpi_name", "orig_unit")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("station_id").alias("n_stations"),
            F.min("date_").alias("first_date"),
            F.max("date_").alias("last_date"),
        )
    )


def find_duplicate_weather_keys(raw_df: DataFrame) -> DataFrame:
    """Return duplicate record keys, flagged as conflicting if their values differ numerically."""
    return (
        weather.well_formed(raw_df.filter("element IS NOT NULL"))
        .groupBy("id", "date_", "element")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("data_value").alias("n_values"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
            F.min("published_on").alias("first_published"),
            F.max("published_on").alias("last_published"),
        )
        .filter("n_rows > 1")
        .withColumn("conflicting", col("n_values") > 1)
    )


def find_records_behind_watermark(
    raw_df: DataFrame,
    kpi_names: DataFrame,
    facts: DataFrame,
    first_date: date = FIRST_DATE,
) -> DataFrame:
    """Return unloaded weather facts first published after the daily watermark had passed their date.

    Each day's watermark is the day after the latest date already stored or published before that day.
    """
    date_range = DateRange(date(first_date.year, 1, 1))
    records = weather.get_mapped_records(raw_df, kpi_names, date_range).filter(
        "date_ <= published_on"
    )
    arrivals = materialize(
        records.groupBy(*FACT_KEY).agg(F.min("published_on").alias("first_published"))
    )

    stored_dates = facts.filter(col("source") == WEATHER).select(
        lit(None).cast("date").alias("first_published"), "date_"
    )
    all_dates = stored_dates.unionByName(arrivals.select(*stored_dates.columns))
    latest_per_day = all_dates.groupBy("first_published").agg(
        F.max("date_").alias("latest")
    )
    # The window and broadcast handle only one row per calendar day. Stored facts have a null key and sort first.
    prior_days_window = Window.orderBy("first_published").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = coalesce(
        date_add(F.max("latest").over(prior_days_window), 1), lit(first_date)
    )
    watermarks = latest_per_day.select("first_published", watermark.alias("watermark"))

    late_arrivals = materialize(
        arrivals.join(broadcast(watermarks), "first_published").filter(
            "date_ < watermark"
        )
    )
    candidate_facts = rows_near(
        late_arrivals, lambda dates: facts.filter(is_one_of(dates)), FACT_KEY
    )
    return anti_join(late_arrivals, candidate_facts, FACT_KEY).selectExpr(
        *FACT_KEY,
        "first_published",
        "watermark",
        "datediff(first_published, date_) AS days_late",
    )


def count_air_redeliveries(raw_df: DataFrame) -> DataFrame:
    """Count first deliveries, duplicates, corrections and late arrivals per folder and country.

    The rows are read once and shuffled once, by series and date.
    """
    df = air.parse_valid_records(raw_df).withColumn(
        "time_utc", expr("substr(date_utc, 11)")
    )
    df = repartition_by_key(
        df.select(*_MEASUREMENT_KEY, "country", *air.DELIVERY_ORDER),
        _SERIES_DAY_KEY,
        raw_df.count(),
    )
    window = (
        Window.partitionBy(*_MEASUREMENT_KEY)
        .orderBy(*air.DELIVERY_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns(
            {
                "delivery": row_number().over(window),
                "first_value": first("value").over(window),
            }
        )
        .groupBy("folder_day", "country")
        .agg(
            expr("count_if(delivery = 1) AS n_first"),
            expr("count_if(delivery > 1 AND value = first_value) AS n_repeats"),
            expr("count_if(value != first_value) AS n_corrections"),
            expr(
                f"count_if(datediff(folder_day, date_) >= {LATE_AFTER_DAYS}) AS n_late"
            ),
        )
    )


def find_air_id_collisions(raw_df: DataFrame) -> DataFrame:
    """Return station IDs that map to multiple location spellings or coordinate pairs."""
    location_counts = (
        raw_df.filter(air.has_station())
        .groupBy(*air.LOCATION_COLUMNS, "latitude", "longitude", "mobile")
        .count()
    )
    coordinates = when(
        is_number("latitude") & is_number("longitude"),
        struct(as_decimal("latitude"), as_decimal("longitude")),
    )
    return (
        location_counts.groupBy(air.station_id().alias("station_id"))
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct(struct(*air.LOCATION_COLUMNS)).alias("n_spellings"),
            count_distinct(coordinates).alias("n_positions"),
            expr("bool_or(mobile <=> 'true') AS any_mobile"),
        )
        .filter("n_spellings > 1 OR n_positions > 1")
    )


def _count_outcomes(
    df: DataFrame, source: str, delivery_day_col: str, rules: ValidationRules
) -> DataFrame:
    outcome = coalesce(first_failure_reason(rules), lit("usable"))
    return df.groupBy(
        lit(source).alias("source"),
        col(delivery_day_col).alias("delivery_day"),
        outcome.alias("outcome"),
    ).agg(count("*").alias("n_rows"))
