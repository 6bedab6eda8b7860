"""Gap imputation for daily maximum temperatures.

Temperatures at nearby stations are correlated. A regional reference series is built as the cumulative
sum of the stations' mean day-to-day change (the first-difference method of Peterson et al., 1998), so
stations can join or leave without causing a discontinuity. Gaps are filled from that series, with a
linear correction to match the station's observations at both ends. There is no pairwise station join,
so the cost does not depend on station density.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, datediff, expr, lead

from skyledger.functions.geo import is_located
from skyledger.functions.measures import (
    MIN_PLAUSIBLE_TEMP_C,
    MAX_PLAUSIBLE_TEMP_C,
    is_kpi,
    is_plausible_temperature,
)

# A larger day-to-day change is more likely an outlier than real weather.
_MAX_DAILY_CHANGE_C = 15


def is_held_out() -> Column:
    """Flag one holdout day per month, chosen by the station id's last character so that neighbours differ."""
    return expr("day(date_) = 1 + ascii(right(station_id, 1)) % 28")


def daily_maxima(facts: DataFrame) -> DataFrame:
    return facts.filter(is_kpi("TMAX") & is_plausible_temperature()).selectExpr(
        "station_id", "date_", "double(data_value) AS value"
    )


def impute_gaps(
    observations: DataFrame, stations: DataFrame, region_degrees: int = 3
) -> DataFrame:
    """Return an ``estimate`` and the preceding ``last_value`` for each missing day between a station's observations."""
    regions = stations.filter(is_located()).selectExpr(
        "station_id",
        f"floor(latitude / {region_degrees}) * 1000 + floor(longitude / {region_degrees}) AS region",
    )
    station_window = Window.partitionBy("station_id").orderBy("date_")
    diff_columns = {
        "n_days": datediff(lead("date_").over(station_window), "date_"),
        "change": lead("value").over(station_window) - col("value"),
    }
    differences = observations.withColumns(diff_columns).join(
        regions, "station_id", "left"
    )
    regional_changes = (
        differences.filter(f"n_days = 1 AND abs(change) <= {_MAX_DAILY_CHANGE_C}")
        .groupBy("region", date_add("date_", 1).alias("date_"))
        .agg(avg("change").alias("regional_change"))
    )
    # Explode each gap into one row per day, up to and including the day of the next observation.
    gap_days = (
        differences.filter("n_days > 1")
        .withColumn("day", expr("explode(sequence(1, n_days))"))
        .withColumns({"gap": col("date_"), "date_": date_add("date_", "day")})
        .join(regional_changes, ["region", "date_"], "left")
        .fillna({"regional_change": 0.0})
    )
    cumulative_window = Window.partitionBy("station_id", "gap").orderBy("day")
    full_gap_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    regional_sums = {
        "course": F.sum("regional_change").over(cumulative_window),
        "course_end": F.sum("regional_change").over(full_gap_window),
    }
    estimate_expr = "value + course + (change - course_end) * day / n_days"
    return (
        gap_days.withColumns(regional_sums)
        .filter("day < n_days")
        .selectExpr(
            "station_id",
            "date_",
            f"least(greatest({estimate_expr}, {MIN_PLAUSIBLE_TEMP_C}), {MAX_PLAUSIBLE_TEMP_C}) AS estimate",
            "value AS last_value",
        )
    )


def impute_with_holdout(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Mask the holdout observations, impute all gaps, and join the ``actual`` value onto each holdout day."""
    holdout = observations.filter(is_held_out()).withColumnRenamed("value", "actual")
    estimates = impute_gaps(observations.filter(~is_held_out()), stations)
    return estimates.join(holdout, ["station_id", "date_"], "left").selectExpr(
        "station_id",
        "date_",
        "actual IS NOT NULL AS hidden",
        "actual",
        "estimate",
        "last_value",
    )


def evaluate_holdout(imputed_df: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a forward-fill baseline."""
    return imputed_df.filter("hidden").selectExpr(
        "count(*) AS n_hidden",
        "avg(abs(estimate - actual)) AS model_error",
        "avg(abs(last_value - actual)) AS last_value_error",
    )
