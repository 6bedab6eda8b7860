"""Find the few LSH band buckets with collisions among billions of singleton buckets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from skyledger.llm.ragged import duplicate_mask, run_start_mask
from skyledger.llm.steps import IntermediateResults, coalesce_batches

_ENTRIES_PER_BLOCK = 1 << 20
_ENTRIES_PER_RANGE = 1 << 18
_MIN_RANGES = 1024
_ENTRY_BYTES = 16


def find_bucket_collisions(
    sketches: DataFrame, row_count: int, bands: int
) -> DataFrame:
    """Return ``(bucket, id)`` for every bucket with two or more ids, given ``row_count`` rows of ``(id, buckets)``.

    Entries are shuffled as packed arrays, one per bucket range, because one Spark row per entry
    would cost more than the sketching. Each block sends at most two entries per bucket to that bucket's range.
    The rest are known collisions and are distributed round-robin, so hot buckets do not cause skew.
    Duplicate input rows may produce duplicate output rows.
    """
    num_ranges = max(_MIN_RANGES, row_count * bands // _ENTRIES_PER_RANGE)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _ENTRIES_PER_BLOCK // bands):
            entries = _sorted_entries(batch)
            is_overflow = np.zeros(len(entries), bool)
            is_overflow[2:] = entries[2:, 0] == entries[:-2, 0]
            candidates = entries[~is_overflow]
            overflow = entries[is_overflow]
            yield _pack_entries(
                candidates,
                ((candidates[:, 0] >> 32) + (1 << 31)) * num_ranges >> 32,
                shared=False,
            )
            round_robin_ids = (
                np.arange(len(overflow)) // 64 + TaskContext.get().partitionId()
            )
            yield _pack_entries(overflow, round_robin_ids % num_ranges, shared=True)

    packed = sketches.select("id", "buckets").mapInArrow(
        pack_batches, "range long, shared boolean, entries binary"
    )
    per_range = packed.groupBy("range", "shared").agg(
        collect_list("entries").alias("entries")
    )
    return (
        IntermediateResults(sketches.sparkSession, row_count)
        .fit(per_range)
        .mapInArrow(_unpack_collisions, "bucket long, id long")
    )


def _sorted_entries(batch: pa.RecordBatch) -> np.ndarray:
    ids, first_indices = np.unique(batch["id"].to_numpy(), return_index=True)
    bucket_lists = batch["buckets"].take(first_indices)
    buckets = bucket_lists.flatten().to_numpy()
    order = np.argsort(buckets)
    return np.column_stack(
        (buckets[order], np.repeat(ids, bucket_lists.value_lengths().to_numpy())[order])
    )


def _pack_entries(
    entries: np.ndarray, range_ids: np.ndarray, shared: bool
) -> pa.RecordBatch:
    starts = np.flatnonzero(run_start_mask(range_ids))
    offsets = (np.append(starts, len(entries)) * _ENTRY_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(entries.ravel())]
    blobs = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        [range_ids[starts], np.full(len(starts), shared), blobs],
        ["range", "shared", "entries"],
    )


def _unpack_collisions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shared, blobs in zip(batch["shared"].to_pylist(), batch["entries"]):
            entries = np.frombuffer(b"".join(blobs.as_py()), np.int64).reshape(-1, 2)
            if not shared:
                entries = entries[np.argsort(entries[:, 0])]
                entries = entries[duplicate_mask(entries[:, 0])]
                entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
                entries = entries[
                    run_start_mask(entries[:, 0]) | run_start_mask(entries[:, 1])
                ]
                entries = entries[duplicate_mask(entries[:, 0])]
            yield pa.record_batch([entries[:, 0], entries[:, 1]], ["bucket", "id"])
