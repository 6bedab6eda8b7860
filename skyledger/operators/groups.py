"""Salted aggregations and joins for skewed groups that are too large for a window partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    collect_set,
    count,
    expr,
    flatten,
    size,
)

from skyledger.operators.frames import is_small

_SALT_BUCKETS = 512


class SaltedAggregate(NamedTuple):
    """A partial aggregate over one salt bucket, and the function that combines the partial results."""

    of_slice: Column
    combine: Callable[[str, WindowSpec], Column]


def group_min(column: str) -> SaltedAggregate:
    return SaltedAggregate(F.min(column), lambda name, window: F.min(name).over(window))


def group_count() -> SaltedAggregate:
    return SaltedAggregate(count("*"), lambda name, window: F.sum(name).over(window))


def group_distinct_count(column: str) -> SaltedAggregate:
    """Count the distinct values of a low-cardinality column, such as the source."""
    return SaltedAggregate(
        collect_set(column),
        lambda name, window: size(
            array_distinct(flatten(collect_set(name).over(window)))
        ).cast("bigint"),
    )


def with_group_aggregates(
    rows: DataFrame, key: Sequence[str], salt_by: str, **aggs: SaltedAggregate
) -> DataFrame:
    """Add each group aggregate as a column. Rows must be distinct and have a non-null group key.

    Each group is salted by hashing ``salt_by``. The window processes one row per salt bucket and the
    result is joined back on key and salt, so no task receives an entire group.
    """
    salted = _with_salt(rows, salt_by)
    group_window = Window.partitionBy(*key)
    partial_aggs = salted.groupBy(*key, "slice").agg(
        *(agg.of_slice.alias(name) for name, agg in aggs.items())
    )
    combined = partial_aggs.select(
        *key,
        "slice",
        *(agg.combine(name, group_window).alias(name) for name, agg in aggs.items()),
    )
    return salted.join(combined, [*key, "slice"]).drop("slice")


def join_skewed_groups(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], salt_by: str, how: str
) -> DataFrame:
    """Join a materialized lookup table, with one row per group, to rows whose join key is skewed.

    The lookup table is broadcast if it is small, and otherwise replicated across all salt buckets.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    replicated = lookup.withColumn(
        "slice", expr(f"explode(sequence(0L, {_SALT_BUCKETS - 1}))")
    )
    return (
        _with_salt(rows, salt_by).join(replicated, [*key, "slice"], how).drop("slice")
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("slice", expr(f"pmod(xxhash64({salt_by}), {_SALT_BUCKETS})"))
