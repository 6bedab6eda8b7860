"""Helpers for creating, combining and repartitioning DataFrames, and for choosing broadcast joins."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    floor,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

# Broadcast thresholds: one for compressed file size, one for estimated in-memory size.
_FILE_BYTES_LIMIT = 2 << 20
_ROW_BYTES_LIMIT = 64 << 20
_BYTES_PER_FIELD = 16

_LINES_PER_BLOCK = 2_000
_LARGE_GZIP_BYTES = 4 << 20


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def text_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def empty_frame(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_columns} WHERE false")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame as a literal in the query plan, so reading it needs no Python worker."""
    records_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    parsed = from_json(
        lit(records_json), f"array<struct<{to_ddl(columns)}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def repartition_lines(lines: DataFrame) -> DataFrame:
    """Redistribute lines from unsplittable gzip files across many tasks, in blocks of consecutive lines.

    A file is always read in the same order, so a retried task produces the same blocks.
    """
    blocks = lines.withColumn(
        "block", floor(monotonically_increasing_id() / _LINES_PER_BLOCK)
    )
    return blocks.hint("rebalance", "block").drop("block")


def repartition_large_files(
    text: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to a text scan and repartition the lines that come from large gzip files.

    Spark pushes file size filters down to the file listing, so each file is still opened only once.
    """
    is_large_gzip = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > _LARGE_GZIP_BYTES
    )
    return transform(text.filter(~is_large_gzip)).union(
        repartition_lines(transform(text.filter(is_large_gzip)))
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the underlying files are small enough to broadcast. Does not trigger a Spark job."""
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= _FILE_BYTES_LIMIT
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast the lookup table if it is small; otherwise fall back to an adaptive shuffle join."""
    return broadcast(lookup) if is_small(lookup) else lookup


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a subset of a large table is small enough to broadcast. Triggers a Spark job.

    Adaptive query execution would detect this too, but only after shuffling the other side of the join.
    """
    text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    size_bytes = rows.agg(
        F.sum(octet_length(text) + _BYTES_PER_FIELD * len(rows.columns))
    ).first()[0]
    return (size_bytes or 0) <= _ROW_BYTES_LIMIT


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    return broadcast(rows) if is_broadcastable(rows) else rows


def never_broadcast(measurements: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Measurements compress to a byte or two per row, so Spark underestimates their size."""
    return measurements.hint("merge")
