"""Country-level reports. Facts are pre-aggregated by station before joining to the station table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, row_number, year

from skyledger.functions.dates import month_start
from skyledger.functions.measures import has_value
from skyledger.model import AIR, KPI, SERIES

UNKNOWN_COUNTRY = "??"
ALL = "ALL"

# Month, year and all-time period labels for the ``month`` column.
ROLLUP_PERIODS_SQL = (
    f"array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), '{ALL}')"
)


def with_country(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the ``country_id`` of each row's station, defaulting to ``UNKNOWN_COUNTRY``."""
    joined = df.join(stations.select("station_id", "country_id"), "station_id", "left")
    return joined.fillna({"country_id": UNKNOWN_COUNTRY})


def rollup_kpis(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate each KPI by country and month, with yearly, all-time and all-country subtotals.

    Each station belongs to one country, so after aggregating to one row per station and period, the
    row count equals the distinct station count, both per country and across all countries.
    """
    monthly_stats = (
        facts.filter(has_value())
        .groupBy("source", *SERIES, month_start("date_").alias("month"))
        .agg(
            count("*").alias("n_values"),
            F.sum("data_value").alias("total"),
            expr("min(double(data_value)) AS min_value"),
            expr("max(double(data_value)) AS max_value"),
        )
    )
    min_max_aggs = (
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
    period_stats = (
        monthly_stats.withColumn("period", expr(f"explode({ROLLUP_PERIODS_SQL})"))
        .groupBy("source", *SERIES, "period")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("total").alias("total"),
            *min_max_aggs,
        )
    )
    return (
        with_country(period_stats, stations)
        .withColumn(
            "country_id", expr(f"explode(array_distinct(array(country_id, '{ALL}')))")
        )
        .groupBy("source", *KPI, "country_id", "period")
        .agg(
            F.sum("n_values").alias("n_values"),
            count("*").alias("n_stations"),
            expr("double(sum(total)) / sum(n_values) AS avg_value"),
            *min_max_aggs,
        )
    )


def rank_most_polluted_stations(
    facts: DataFrame, stations: DataFrame, top_n: int = 10, min_days: int = 20
) -> DataFrame:
    """Return the ``top_n`` stations by mean per country, KPI and year, requiring ``min_days`` days of data."""
    yearly_means = (
        facts.filter((col("source") == AIR) & (col("data_value") >= 0))
        .groupBy(*SERIES, year("date_").alias("year"))
        .agg(count("*").alias("n_days"), avg("data_value").alias("mean"))
        .filter(col("n_days") >= min_days)
    )
    station_lookup = stations.filter("country_id IS NOT NULL").select(
        "station_id", "country_id", "name"
    )
    # Spark applies the rank limit within each task before the shuffle.
    rank_window = Window.partitionBy("country_id", *KPI, "year").orderBy(
        desc("mean"), "station_id"
    )
    return (
        yearly_means.join(station_lookup, "station_id")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .selectExpr(
            "country_id",
            *KPI,
            "year",
            "rank",
            "station_id",
            "name",
            "n_days",
            "double(mean) AS mean_value",
        )
    )
