"""Per-station time series metrics computed from daily facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    month,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions.dates import month_start
from skyledger.functions.measures import double_mean, has_value, is_kpi
from skyledger.model import AIR, CELSIUS, FACT_KEY, MICROGRAMS, MILLIMETRES, PPM, SERIES

# Conversion factors from ppm to micrograms per cubic metre for each gas, at 25 degrees Celsius and sea level.
MICROGRAMS_PER_PPM = {"O3": 1960, "NO2": 1880, "SO2": 2620, "CO": 1150}

WIDE_COLUMNS = {
    f"{name.lower()}_{suffix}": (name, unit)
    for unit, suffix, names in (
        (CELSIUS, "c", ("TMAX", "TMIN")),
        (MILLIMETRES, "mm", ("PRCP", "SNOW", "SNWD")),
        (MICROGRAMS, "ugm3", ("PM25", "PM10", *MICROGRAMS_PER_PPM)),
        (PPM, "ppm", MICROGRAMS_PER_PPM),
    )
    for name in names
}


def monthly_summary(facts: DataFrame) -> DataFrame:
    """Compute the row count, non-null count, mean, min, max and sum per series and month."""
    return facts.groupBy(*SERIES, month_start("date_").alias("month")).agg(
        count("*").alias("n_facts"),
        count("data_value").alias("n_values"),
        double_mean("data_value").alias("avg_value"),
        expr("min(double(data_value)) AS min_value"),
        expr("max(double(data_value)) AS max_value"),
        expr("double(sum(data_value)) AS sum_value"),
    )


def compute_monthly_anomalies(
    facts: DataFrame, min_values: int = 20, min_years: int = 2
) -> DataFrame:
    """Compute each monthly mean's deviation from the series' mean for that calendar month.

    Months with fewer than ``min_values`` values are excluded.
    """
    monthly_means = (
        facts.filter(has_value())
        .groupBy(*SERIES, month_start("date_").alias("month"))
        .agg(
            double_mean("data_value").alias("monthly_mean"),
            count("*").alias("n_values"),
        )
        .filter(col("n_values") >= min_values)
        .drop("n_values")
    )
    month_window = Window.partitionBy(*SERIES, month("month"))
    return (
        monthly_means.withColumns(
            {
                "normal": avg("monthly_mean").over(month_window),
                "n_years": count("*").over(month_window),
            }
        )
        .filter(col("n_years") >= min_years)
        .withColumn("anomaly", expr("monthly_mean - normal"))
    )


def compute_moving_averages(
    facts: DataFrame, window_sizes: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute trailing moving averages for each window size, in calendar days.

    Each window sum is the difference of two exact cumulative sums, so the cost per row is
    independent of the window size.
    """
    series_window = Window.partitionBy(*SERIES).orderBy("day")

    def get_running_totals(lag_days: int) -> tuple[Column, Column]:
        frame = series_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        return count("data_value").over(frame), F.sum("data_value").over(frame).cast(
            "decimal(37,10)"
        )

    running_count, running_sum = get_running_totals(0)
    metric_columns = []
    for days in window_sizes:
        lagged_count, lagged_sum = get_running_totals(days)
        n_values = running_count - lagged_count
        window_sum = (running_sum - coalesce(lagged_sum, lit(0))).cast("double")
        metric_columns += [
            n_values.alias(f"n_{days}d"),
            try_divide(window_sum, n_values).alias(f"mean_{days}d"),
        ]
    return facts.withColumn("day", unix_date("date_")).select(
        *FACT_KEY, "data_value", *metric_columns
    )


def compute_climate_indices(facts: DataFrame) -> DataFrame:
    """Compute frost days, summer days, wet days and the longest dry spell per station and year.

    An index is null if its underlying KPI has no values.
    """
    daily_flags = facts.filter(has_value() & is_kpi("TMAX", "TMIN", "PRCP")).selectExpr(
        "station_id",
        "year(date_) AS year",
        "unix_date(date_) AS day",
        "if(common_kpi_name = 'TMIN', int(data_value < 0), NULL) AS frost",
        "if(common_kpi_name = 'TMAX', int(data_value > 25), NULL) AS summer",
        "if(common_kpi_name = 'PRCP', int(data_value < 1), NULL) AS dry",
    )
    # Gaps and islands: the day number minus the running count of dry days is constant within a dry spell.
    running_dry_days = F.sum("dry").over(
        Window.partitionBy("station_id", "year").orderBy("day")
    )
    spells = (
        daily_flags.withColumn(
            "spell", when(col("dry") == 1, col("day") - running_dry_days)
        )
        .groupBy("station_id", "year", "spell")
        .agg(
            *(F.sum(name).alias(name) for name in ("frost", "summer", "dry")),
            expr("sum(1 - dry) AS wet"),
        )
    )
    return spells.groupBy("station_id", "year").agg(
        F.sum("frost").alias("frost_days"),
        F.sum("summer").alias("summer_days"),
        F.sum("wet").alias("wet_days"),
        F.max("dry").alias("longest_dry_spell"),
    )


def pivot_daily_kpis(facts: DataFrame) -> DataFrame:
    """Pivot facts to one row per station and day, with a column for each standard KPI and unit."""
    return facts.groupBy("station_id", "date_").agg(
        *(
            expr(
                f"max(data_value) FILTER (WHERE common_kpi_name = '{name}' AND common_unit = '{unit}') AS {column}"
            )
            for column, (name, unit) in WIDE_COLUMNS.items()
        )
    )


def convert_to_micrograms(facts: DataFrame) -> DataFrame:
    """Convert air-quality values to micrograms per cubic metre, preferring measured values over ppm conversions."""
    gas_cases = " ".join(
        f"WHEN '{gas}' THEN {factor}" for gas, factor in MICROGRAMS_PER_PPM.items()
    )
    factor_sql = f"CASE common_unit WHEN '{MICROGRAMS}' THEN 1 WHEN '{PPM}' THEN CASE common_kpi_name {gas_cases} END END"
    return (
        facts.withColumns(
            {"factor": expr(factor_sql), "converted": col("common_unit") == PPM}
        )
        .filter(has_value() & (col("source") == AIR) & isnotnull("factor"))
        .groupBy("station_id", "date_", "common_kpi_name")
        .agg(
            expr(
                "min_by(double(data_value * smallint(factor)), converted) AS value_ugm3"
            ),
            F.min("converted").alias("converted"),
        )
    )
