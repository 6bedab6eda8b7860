"""Build the monthly temperature and precipitation datamart for one country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from skyledger.functions.dates import month_start
from skyledger.functions.measures import double_mean
from skyledger.operators.frames import is_broadcastable
from skyledger.storage.table import Table

# Fill values for months with no temperature or no precipitation readings.
NO_TEMPERATURE = -9999.0
NO_PRECIPITATION = 0.0


def station_ids_in(stations: DataFrame, country: str) -> DataFrame:
    return stations.filter(col("country_id") == country).select("station_id")


def aggregate_monthly_metrics(facts: DataFrame) -> DataFrame:
    """Return one row per station and month that has facts, using a single conditional aggregation."""
    tmax, tmin, prcp = (
        f"if(common_kpi_name = '{name}', data_value, NULL)"
        for name in ("TMAX", "TMIN", "PRCP")
    )
    temperature_metrics = {
        "max_tmax_c": expr(f"max(double({tmax}))"),
        "min_tmin_c": expr(f"min(double({tmin}))"),
        "avg_tmax_c": double_mean(tmax),
        "avg_tmin_c": double_mean(tmin),
    }
    return facts.groupBy("station_id", month_start("date_").alias("month")).agg(
        *(
            coalesce(metric, lit(NO_TEMPERATURE)).alias(name)
            for name, metric in temperature_metrics.items()
        ),
        coalesce(expr(f"double(sum({prcp}))"), lit(NO_PRECIPITATION)).alias("sum_prcp"),
    )


def aggregate_country_metrics(
    facts: DataFrame, stations: DataFrame, country: str
) -> DataFrame:
    """Compute monthly metrics for one country without shuffling unaggregated facts.

    If the country's station IDs can be broadcast, filter before aggregating. Otherwise aggregate first.
    """
    station_ids = station_ids_in(stations, country)
    if is_broadcastable(station_ids):
        return aggregate_monthly_metrics(
            facts.join(broadcast(station_ids), "station_id", "left_semi")
        )
    return aggregate_monthly_metrics(facts).join(station_ids, "station_id", "left_semi")


def build_datamart(
    target: Table,
    facts: DataFrame,
    stations: DataFrame,
    country: str,
    keep_existing: bool = False,
) -> DataFrame:
    """Rebuild the datamart, unless it exists and ``keep_existing`` is set, and return the stored table."""
    if not (keep_existing and target.exists()):
        target.replace(aggregate_country_metrics(facts, stations, country))
    return target.read()
