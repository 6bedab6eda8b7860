"""Shared helpers for building the operators' query plans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from skyledger.storage.scratch import materialize

# At eight bytes per cell, this caps a numeric broadcast at 8 MB, excluding Spark's overhead.
_BROADCAST_CELLS = 1_000_000

_ROWS_PER_TASK = 100_000


class IntermediateResults:
    """Coalesces and materializes intermediate results of up to roughly ``rows`` rows each.

    The session's shuffle partition count is sized for the corpus. Edge and candidate tables are much smaller,
    so their partitions are coalesced to keep task and file overhead from dominating the actual work.
    """

    def __init__(self, spark: SparkSession, rows: int) -> None:
        self._tasks = max(spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK)

    def fit(self, rows: DataFrame) -> DataFrame:
        return rows.coalesce(self._tasks)

    def store(self, rows: DataFrame) -> DataFrame:
        return materialize(self.fit(rows))

    def lookup(self, rows: DataFrame) -> DataFrame:
        return materialize_numeric_lookup(self.fit(rows))


def materialize_numeric_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a numeric lookup table for a join, adding a broadcast hint if it is small enough.

    Larger tables use a shuffle join. Both sides are then plain scans, the plan shape that adaptive
    query execution needs to split a skewed key across tasks.
    """
    lookup_df = materialize(rows)
    return (
        broadcast(lookup_df)
        if lookup_df.count() * len(lookup_df.columns) <= _BROADCAST_CELLS
        else lookup_df
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate a task's batches into batches of at least ``rows`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)
