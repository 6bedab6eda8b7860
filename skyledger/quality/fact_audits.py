"""Fact table audits: implausible values, time series gaps and inventory reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    lead,
    lit,
    when,
)

from skyledger.functions.measures import has_value, is_kpi, is_plausible_temperature
from skyledger.model import CELSIUS, FACT_KEY, KPI, SERIES, WEATHER
from skyledger.operators.keys import repartition_by_key

SPIKE_THRESHOLD_C = 25


def find_implausible_facts(facts: DataFrame) -> DataFrame:
    """Return one row per fact and violated rule. A rule is skipped if its comparison values are missing."""
    value = col("data_value")
    temperatures = facts.filter(has_value() & is_kpi("TMAX", "TMIN"))
    temperatures = repartition_by_key(
        temperatures, ["station_id"], temperatures.count()
    )
    series_window = Window.partitionBy("station_id", "common_kpi_name").orderBy("date_")
    station_day_window = Window.partitionBy("station_id", "date_")

    def exceeds_spike_threshold(offset: int) -> Column:
        is_adjacent = lead("date_", offset).over(series_window) == date_add(
            "date_", offset
        )
        return is_adjacent & (
            F.abs(value - lead(value, offset).over(series_window)) > SPIKE_THRESHOLD_C
        )

    tmax = F.max(when(is_kpi("TMAX"), value)).over(station_day_window)
    rules = {
        "temperature_range": ~is_plausible_temperature(),
        "tmin_above_tmax": is_kpi("TMIN") & (value > tmax),
        "temperature_spike": exceeds_spike_threshold(-1) & exceeds_spike_threshold(1),
    }
    violated_rules = array_compact(array(*(when(col(rule), rule) for rule in rules)))
    invalid_temperatures = temperatures.withColumns(rules).filter(" OR ".join(rules))
    negative_amounts = facts.filter((col("common_unit") != CELSIUS) & (value < 0))
    return invalid_temperatures.select(
        *FACT_KEY, explode(violated_rules).alias("rule"), value
    ).unionByName(
        negative_amounts.select(*FACT_KEY, lit("negative_amount").alias("rule"), value)
    )


def find_series_gaps(facts: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive values of each series."""
    next_date = lead("date_").over(Window.partitionBy(*SERIES).orderBy("date_"))
    return (
        facts.filter(has_value())
        .withColumn("next_value_on", next_date)
        .selectExpr(
            *SERIES,
            "date_add(date_, 1) AS gap_start",
            "date_sub(next_value_on, 1) AS gap_end",
            "datediff(next_value_on, date_) - 1 AS n_days",
        )
        .filter("n_days > 0")
    )


def reconcile_inventory(
    inventory: DataFrame, facts: DataFrame, id_prefix: str = WEATHER
) -> DataFrame:
    """Compare the inventory's year range for each weather series with that of its stored facts."""
    is_weather = col("source") == WEATHER
    expected_df = inventory.filter(is_weather).selectExpr(
        "station_id AS inventory_id",
        *KPI,
        "from_year",
        "until_year",
        "true AS is_listed",
    )
    actual_df = (
        facts.filter(is_weather)
        .groupBy(concat(lit(id_prefix), "station_id").alias("inventory_id"), *KPI)
        .agg(
            expr("year(min(date_)) AS first_year"),
            expr("year(max(date_)) AS last_year"),
            count("*").alias("n_facts"),
        )
    )
    status_expr = """
        CASE WHEN is_listed IS NULL THEN 'not_listed'
             WHEN n_facts IS NULL THEN 'no_facts'
             WHEN from_year IS NULL OR until_year IS NULL THEN 'unknown_years'
             WHEN first_year < from_year OR last_year > until_year THEN 'outside'
             ELSE 'covered' END AS status
    """
    return expected_df.join(actual_df, ["inventory_id", *KPI], "full").selectExpr(
        "inventory_id",
        *KPI,
        "from_year",
        "until_year",
        "first_year",
        "last_year",
        "coalesce(n_facts, 0) AS n_facts",
        status_expr,
    )
