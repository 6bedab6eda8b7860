"""Detect consecutive runs in ordered series (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when


def label_runs(
    df: DataFrame,
    series_key: Sequence[str],
    order_col: str,
    constant: Sequence[str] = (),
    max_step: int = 1,
) -> DataFrame:
    """Add a ``run`` column that identifies each consecutive run by its first ``order_col`` value.

    A run continues while the integer ``order_col`` increases by at most ``max_step`` and the
    ``constant`` columns are unchanged. Aggregate to one row per series and ``order_col`` value
    first, so that the date range bounds the size of each window partition.
    """
    window = Window.partitionBy(*series_key).orderBy(order_col)
    continues_run = col(order_col) - lag(order_col).over(window) <= max_step
    for name in constant:
        continues_run &= col(name).eqNullSafe(lag(name).over(window))
    with_run_starts = df.withColumn(
        "run", when(continues_run, None).otherwise(col(order_col))
    )
    return with_run_starts.withColumn(
        "run", F.max("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
