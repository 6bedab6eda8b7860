"""Analytics on hourly air-quality readings.

Readings are pre-aggregated to one row per series and hour before windowing, so high-volume
stations do not skew the window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lead, try_divide

from skyledger.feeds.air import with_epoch_hour
from skyledger.functions.dates import hour_start, iso_hour
from skyledger.functions.measures import double_mean
from skyledger.functions.text import number_or_null
from skyledger.model import FACT_KEY, SERIES
from skyledger.operators.keys import repartition_by_key
from skyledger.operators.median import aggregate_with_median
from skyledger.operators.runs import label_runs


def compute_daily_statistics(readings: DataFrame) -> DataFrame:
    """Compute count, min, max, exact median and mean per series and day, including duplicates and error codes."""
    daily_stats = aggregate_with_median(
        readings.select(*FACT_KEY, "value"),
        FACT_KEY,
        "value",
        count("*").alias("n_readings"),
        expr("min(double(value)) AS min_value"),
        expr("max(double(value)) AS max_value"),
        double_mean("value").alias("mean_value"),
    )
    return daily_stats.selectExpr(
        *FACT_KEY,
        "n_readings",
        "min_value",
        "max_value",
        "median AS median_value",
        "mean_value",
    )


def compute_diurnal_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean per series and local hour of day, excluding negative values (sensor error codes)."""
    return (
        readings.withColumn("local_hour", iso_hour("date_local"))
        .filter("value >= 0 AND local_hour IS NOT NULL")
        .groupBy(*SERIES, "local_hour")
        .agg(count("*").alias("n_readings"), double_mean("value").alias("mean_value"))
    )


def compute_daily_peaks(
    readings: DataFrame, window_hours: int = 8, min_hours: int = 6
) -> DataFrame:
    """Compute each day's maximum trailing average over windows with at least ``min_hours`` hours of data."""
    hourly_means = (
        with_epoch_hour(readings.filter("value >= 0"))
        .groupBy(*FACT_KEY, "epoch_hour")
        .agg(double_mean("value").alias("hourly_value"))
    )
    window = (
        Window.partitionBy(*SERIES)
        .orderBy("epoch_hour")
        .rangeBetween(1 - window_hours, 0)
    )
    return (
        hourly_means.withColumns(
            {
                "n_hours": count("*").over(window),
                "average": avg("hourly_value").over(window),
            }
        )
        .filter(col("n_hours") >= min_hours)
        .groupBy(*FACT_KEY)
        .agg(count("*").alias("n_spans"), F.max("average").alias("peak_value"))
    )


def detect_stuck_sensors(readings: DataFrame, min_hours: int = 12) -> DataFrame:
    """Find runs of at least ``min_hours`` consecutive hours in which all readings of a series are equal."""
    constant_hours = (
        with_epoch_hour(readings)
        .groupBy(*SERIES, "epoch_hour")
        .agg(F.min("value").alias("stuck_value"), F.max("value").alias("highest"))
        .filter("stuck_value = highest")
    )
    return (
        label_runs(constant_hours, SERIES, "epoch_hour", constant=["stuck_value"])
        .groupBy(*SERIES, "run", "stuck_value")
        .agg(F.max("epoch_hour").alias("run_end"), count("*").alias("n_hours"))
        .filter(col("n_hours") >= min_hours)
        .select(
            *SERIES,
            hour_start("run").alias("first_hour"),
            hour_start("run_end").alias("last_hour"),
            "n_hours",
            "stuck_value",
        )
    )


def compute_time_weighted_daily_means(records: DataFrame) -> DataFrame:
    """Compute daily means of KPI-mapped records with any averaging period, weighting each covered minute equally.

    Uses a sweep line: each reading emits deltas to a running sum and count at its start and end minutes,
    so each series-day window has at most one row per minute. Readings are split at midnight first, so
    the remaining steps share a single shuffle by series and day.
    """
    unit_sql = "translate(averaging_unit, 'EHIMNORSTU', 'ehimnorstu')"
    minutes = number_or_null("averaging_value") * expr(
        f"CASE {unit_sql} WHEN 'minutes' THEN 1 WHEN 'hours' THEN 60 END"
    )
    with_duration = with_epoch_hour(records.filter("value >= 0")).withColumn(
        "minutes", minutes
    )
    intervals = with_duration.filter(
        "minutes BETWEEN 1 AND 1440 AND minutes = floor(minutes)"
    ).selectExpr(
        *FACT_KEY,
        "value",
        "pmod(epoch_hour, 24) * 60 AS start",
        "int(minutes) AS minutes",
    )
    daily_intervals = intervals.selectExpr(
        "*", "explode(sequence(0, int(start + minutes > 1440))) AS day"
    ).selectExpr(
        *SERIES,
        "date_add(date_, day) AS date_",
        "greatest(start - 1440 * day, 0) AS begins",
        "least(start + minutes - 1440 * day, 1440) AS ends",
        "value",
    )
    deltas = (
        repartition_by_key(daily_intervals, FACT_KEY, records.count())
        .selectExpr(
            *FACT_KEY, "value", "stack(2, 1, begins, -1, ends) AS (sign, minute)"
        )
        .groupBy(*FACT_KEY, "minute")
        .agg(
            expr("sum(if(sign > 0, value, -value)) AS total"), F.sum("sign").alias("n")
        )
    )
    day_window = Window.partitionBy(*FACT_KEY).orderBy("minute")
    segment_mean = try_divide(
        F.sum("total").over(day_window).cast("double"), F.sum("n").over(day_window)
    )
    duration = lead("minute").over(day_window) - col("minute")
    segments = deltas.select(
        *FACT_KEY, segment_mean.alias("level"), duration.alias("length")
    ).filter("level IS NOT NULL")
    return segments.groupBy(*FACT_KEY).agg(
        expr("int(sum(length)) AS covered_minutes"),
        expr("sum(level * length) / sum(length) AS mean_value"),
    )
