"""Exact medians for groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, median, percentile_approx

from skyledger.operators.groups import join_skewed_groups
from skyledger.operators.keys import aggregate_sorted
from skyledger.storage.scratch import materialize

_QUANTILE_BUCKETS = 256
_SKETCH_ACCURACY = 8 * _QUANTILE_BUCKETS
_SHRINK_FACTOR = _QUANTILE_BUCKETS // 4
_MIN_GROUP_LIMIT = 4 * _QUANTILE_BUCKETS


def aggregate_with_median(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    *aggregates: Column,
    group_limit: int = 500_000,
) -> DataFrame:
    """Group by a non-null key and return ``aggregates`` plus the exact ``median`` as a double.

    Spark's median holds all distinct values of a group in one task. Clamping values to an
    interval that contains the middle values preserves the median, so groups with more than
    ``group_limit`` values are clamped until few enough distinct values remain. The input is scanned
    more than once.
    """
    if group_limit < _MIN_GROUP_LIMIT:
        raise ValueError(f"group_limit must be at least {_MIN_GROUP_LIMIT}")
    df = df.withColumn("ranked", col(value_col).cast("double"))
    large_groups = materialize(
        df.groupBy(*key).count().filter(col("count") > group_limit)
    )
    max_group_size = large_groups.agg(F.max("count")).first()[0]
    if max_group_size is None:
        return aggregate_sorted(df, key, *aggregates, median("ranked").alias("median"))

    bounds = large_groups.select(
        *key, lit(-math.inf).alias("low"), lit(math.inf).alias("high")
    )
    salt_by = ", ".join(df.columns)
    while max_group_size > group_limit:
        bounds = materialize(
            _narrow_median_bounds(
                join_skewed_groups(df, bounds, key, salt_by, "inner"), key, group_limit
            )
        )
        max_group_size //= _SHRINK_FACTOR
    clamped = expr(
        "CASE WHEN ranked < low THEN low WHEN ranked > high THEN high ELSE ranked END"
    )
    with_bounds = join_skewed_groups(df, bounds, key, salt_by, "left")
    return aggregate_sorted(
        with_bounds, key, *aggregates, median(clamped).alias("median")
    )


def _narrow_median_bounds(
    df: DataFrame, key: Sequence[str], group_limit: int
) -> DataFrame:
    """Narrow ``low`` and ``high`` around each group's median.

    A quantile sketch splits the values between the bounds into equal-frequency buckets. A margin of one
    bucket on each side of the median exceeds the sketch's maximum rank error.
    """
    value_in_bounds = expr("if(ranked > low AND ranked < high, ranked, NULL)")
    probabilities = [i / _QUANTILE_BUCKETS for i in range(_QUANTILE_BUCKETS + 1)]
    summary = df.groupBy(*key, "low", "high").agg(
        expr("count(ranked) / 2 - count_if(ranked <= low) AS rank_inside"),
        count(value_in_bounds).alias("n_inside"),
        percentile_approx(value_in_bounds, probabilities, _SKETCH_ACCURACY).alias(
            "cuts"
        ),
    )
    median_position = f"if(n_inside > {group_limit}, rank_inside / n_inside * {_QUANTILE_BUCKETS}, NULL)"
    return summary.selectExpr(
        *key, "low", "high", "cuts", f"{median_position} AS middle"
    ).selectExpr(
        *key,
        f"if(middle >= 1, cuts[int(least(floor(middle) - 1, {_QUANTILE_BUCKETS}))], low) AS low",
        f"if(middle <= {_QUANTILE_BUCKETS - 1}, cuts[int(greatest(ceil(middle) + 1, 0))], high) AS high",
    )
