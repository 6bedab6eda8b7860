"""Key-based operators: deduplication, repartitioning, anti joins, upserts and surrogate keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_NUMBERING_BUCKETS = 1024
_ROWS_PER_TASK = 500_000

# Up to this multiple of _ROWS_PER_TASK, an input split is cheaper to sort in place than to shuffle.
_OVERSIZE_TOLERANCE = 6


def nulls_last(column: str) -> str:
    """Return a nulls-last sort expression for ``first_per_key``, which sorts nulls first by default."""
    return f"{column} IS NULL, {column}"


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate by key, returning the key and ``columns`` (all by default) of the first row in sort order.

    ``order_by`` lists SQL expressions, sorted ascending. Because this is an aggregation, a hot key is
    reduced to one row per task before the shuffle.
    """
    value_cols = [
        name for name in (df.columns if columns is None else columns) if name not in key
    ]
    first_row = expr(
        f"min_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS least"
    )
    return aggregate_sorted(df, key, first_row).selectExpr(*key, "least.*")


def aggregate_sorted(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by key for string, struct or array aggregates, where Spark uses sort-based aggregation.

    The sort compares a fixed-width prefix of the first column before comparing full rows. Putting a
    hash of the key first lets that prefix resolve nearly every comparison.
    """
    return (
        df.groupBy(xxhash64(*key).alias("key_hash"), *key)
        .agg(*aggregates)
        .drop("key_hash")
    )


def repartition_by_key(df: DataFrame, key: Sequence[str], n_rows: int) -> DataFrame:
    """Shuffle by key into enough partitions for ``n_rows``, so partition size does not grow with the table.

    Aggregations and windows on this key or a superset of it then need no further shuffle. A coarse key,
    such as series and day, also co-locates similar rows, which greatly improves compression.
    All rows with the same key go to one partition.
    """
    n_partitions = max(
        math.ceil(n_rows / _ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *key)


def repartition_if_oversized(scan: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition a scan by key if any partition has too many rows to sort. The check reads no columns.

    Small input splits can still be oversized: a row group is never split, and even a small one can hold any number of rows.
    """
    partition_counts = scan.groupBy(spark_partition_id()).count()
    max_rows, n_rows = partition_counts.agg(F.max("count"), F.sum("count")).first()
    return (
        repartition_by_key(scan, key, n_rows)
        if (max_rows or 0) > _OVERSIZE_TOLERANCE * _ROWS_PER_TASK
        else scan
    )


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    return left.join(right, list(key), "left_anti")


def anti_join_large(
    left: DataFrame, right: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Anti join with enough partitions for ``n_rows``, the total of both sides. Keys in ``right`` must be non-null.

    A regular join is limited to the session's shuffle partition count, and gets fewer if its keys compress well.
    """
    right_keys = right.select(*key, lit(True).alias("is_taken"))
    combined = repartition_by_key(
        left.unionByName(right_keys, allowMissingColumns=True), key, n_rows
    )
    window = Window.partitionBy(xxhash64(*key), *key)
    return (
        combined.withColumn("is_taken", F.max("is_taken").over(window))
        .filter("is_taken IS NULL")
        .drop("is_taken")
    )


def classify_upserts(
    batch: DataFrame, target: DataFrame, key: Sequence[str], update_cols: Sequence[str]
) -> DataFrame:
    """Classify each batch row by its upsert action. Keys must be unique on both sides.

    Rows are returned as they would be stored: an existing key takes only ``update_cols`` from the
    batch. ``old_<column>`` holds their previous values, and ``action`` is inserted, updated or
    unchanged.
    """
    value_cols = [name for name in target.columns if name not in key]
    existing = target.selectExpr(*key, f"struct({', '.join(value_cols)}) AS before")
    is_unchanged = " AND ".join(f"{name} <=> before.{name}" for name in update_cols)
    return batch.join(existing, list(key), "left").selectExpr(
        *key,
        *(
            (
                name
                if name in update_cols
                else f"if(before IS NULL, {name}, before.{name}) AS {name}"
            )
            for name in value_cols
        ),
        *(f"before.{name} AS old_{name}" for name in update_cols),
        f"CASE WHEN before IS NULL THEN '{INSERTED}' WHEN {is_unchanged} THEN '{UNCHANGED}' ELSE '{UPDATED}' END AS action",
    )


def assign_surrogate_keys(
    distinct_rows: DataFrame, key_col: str, above: int = 0
) -> DataFrame:
    """Assign each row a unique surrogate key greater than ``above``, without a global sort.

    Rows are hashed into buckets that are numbered independently and then interleaved. The keys
    are nearly contiguous, and deterministic across task retries.
    """
    columns = distinct_rows.columns
    row_index = (
        row_number().over(Window.partitionBy("lane").orderBy(*columns)).cast("bigint")
        - 1
    )
    return distinct_rows.withColumn(
        "lane", pmod(xxhash64(*columns), lit(_NUMBERING_BUCKETS))
    ).select(
        *columns,
        (row_index * _NUMBERING_BUCKETS + col("lane") + above + 1).alias(key_col),
    )
