"""Sketch-based approximations of aggregates that would need a large shuffle to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from skyledger.analytics.countries import ROLLUP_PERIODS_SQL
from skyledger.feeds import air
from skyledger.functions.dates import month_start
from skyledger.functions.measures import has_value
from skyledger.model import KPI

# 2^13 HyperLogLog buckets give a standard error of about 1.2%.
_LOG2_BUCKETS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Counters per top-k item; bounds the frequent-items sketch error to a tenth of the threshold.
_COUNTERS_PER_ITEM = 32
_MERGE_TASKS = 1024


def monthly_station_sketches(facts: DataFrame) -> DataFrame:
    """Return the value count and a mergeable HyperLogLog sketch of station IDs per source, KPI and month."""
    return (
        facts.filter(has_value())
        .groupBy("source", *KPI, month_start("date_").alias("month"))
        .agg(
            count("*").alias("n_values"),
            hll_sketch_agg(xxhash64("station_id"), _LOG2_BUCKETS).alias("stations"),
        )
    )


def estimate_reporting_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct station counts per month, per year and overall by merging the monthly sketches."""
    return (
        sketches.withColumn("period", expr(f"explode({ROLLUP_PERIODS_SQL})"))
        .groupBy("source", *KPI, "period")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        )
    )


def estimate_pollution_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (50, 90, 98)
) -> DataFrame:
    """Estimate percentiles of the non-negative readings per country and KPI."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        col("value").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        readings.filter("value >= 0")
        .groupBy("country", *KPI)
        .agg(
            count("*").alias("n_readings"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_busiest_stations(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the stations that account for at least ``min_share`` of the air-quality feed in a single pass.

    Sketches are merged in two stages so that no single task receives all the partial sketches. The
    threshold is set 25% below ``min_share``, a margin larger than the sketch's maximum error.
    """
    threshold = 0.75 * min_share
    top_k = int(1 / threshold) + 1
    n_counters = _COUNTERS_PER_ITEM * top_k
    partial_sketches = (
        raw.filter(air.has_station())
        .select(
            air.station_id().alias("station_id"),
            (spark_partition_id() % _MERGE_TASKS).alias("branch"),
        )
        .groupBy("branch")
        .agg(
            expr(f"approx_top_k_accumulate(station_id, {n_counters}) AS sketch"),
            count("*").alias("n_rows"),
        )
    )
    # Spark fails when combining zero sketches; grouping by a constant avoids this on empty input.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    estimates_sql = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (station_id, approx_rows)"
    )
    return merged_sketch.selectExpr(estimates_sql, "total_rows").filter(
        col("approx_rows") >= threshold * col("total_rows")
    )
