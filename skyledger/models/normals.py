"""Temperature normals that are robust to outliers and error codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    element_at,
    expr,
    greatest,
    lit,
    month,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from skyledger.functions.measures import has_value, is_kpi

# A value that differs from nine equal values is exactly three standard deviations from the mean;
# rounding error must not cause it to be clipped.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def compute_clipped_normals(facts: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Compute the mean and standard deviation per station, KPI and calendar month after iterative sigma clipping.

    A group has at most 31 values per year of record, so it can be collected into one array and clipped
    until convergence. This needs a single shuffle, whereas looping over the table needs one per iteration.
    """
    groups = (
        facts.filter(has_value() & is_kpi("TMAX", "TMIN"))
        .groupBy("station_id", "common_kpi_name", month("date_").alias("month_of_year"))
        .agg(sort_array(collect_list("data_value")).alias("members"))
        .withColumn("centre", expr("members[int(size(members) / 2)]"))
    )
    # Exact offsets from the median keep the moments numerically stable and are exactly zero for constant groups.
    offsets = transform("members", lambda value: (value - col("centre")).cast("double"))
    clipped = groups.withColumn("offsets", offsets).withColumn(
        "state", _sigma_clip(col("offsets"), max_deviations)
    )
    return clipped.selectExpr(
        "station_id",
        "common_kpi_name",
        "month_of_year",
        "bigint(size(offsets)) AS n_values",
        "bigint(size(state.kept)) AS n_kept",
        "state.n_rounds AS n_rounds",
        "double(centre) + state.mean AS mean_value",
        "state.deviation AS std_value",
    )


def _sigma_clip(sorted_values: Column, max_deviations: float) -> Column:
    """Sigma-clip a sorted array until convergence.

    Each iteration before convergence removes at least one value, so one iteration per element is enough.
    """

    def clip_once(state: Column, _: Column) -> Column:
        values, mean = state["kept"], state["mean"]
        threshold = state["deviation"] * (max_deviations * _ROUNDING_TOLERANCE_FACTOR)
        max_distance = greatest(mean - values[0], element_at(values, -1) - mean)
        inliers = F.filter(values, lambda value: F.abs(value - mean) <= threshold)
        return when(
            max_distance > threshold, _summary_stats(inliers, state["n_rounds"] + 1)
        ).otherwise(state)

    return aggregate(sorted_values, _summary_stats(sorted_values, lit(0)), clip_once)


def _summary_stats(values: Column, n_rounds: Column) -> Column:
    def accumulate(acc: Column, value: Column) -> Column:
        return array(acc[0] + 1, acc[1] + value, acc[2] + value * value)

    def finish(acc: Column) -> Column:
        mean = acc[1] / acc[0]
        stddev = sqrt(greatest(acc[2] / acc[0] - mean * mean, lit(0.0)))
        return struct(
            values.alias("kept"),
            mean.alias("mean"),
            stddev.alias("deviation"),
            n_rounds.alias("n_rounds"),
        )

    return aggregate(values, expr("array(0D, 0D, 0D)"), accumulate, finish)
