"""Sharding with fixed virtual slots: records are hashed to slots, and a versioned map assigns slots to shards.

The hash key is the record's text, so identical texts are colocated in one shard. Rebalancing updates the
map, and only the records in reassigned slots move to another shard.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from skyledger.llm.steps import materialize_numeric_lookup, unique_column_name
from skyledger.storage.files import FileSystemClient

_VERSION_FILE_PATTERN = re.compile(r"version-(\d+)\.json")


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard assignment, where ``owners[slot]`` is the slot's shard.

    ``scattered`` holds the hashes of hot texts, whose duplicates exceeded the mean shard size when a version
    was created. Their records are hashed by ``doc_id`` instead. Each version adds fewer than ``shards`` hashes.
    """

    version: int
    shards: int
    owners: tuple[int, ...]
    scattered: tuple[int, ...] = ()

    def moved_since(self, previous: SlotMap) -> list[int]:
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(previous.owners, self.owners, strict=True)
            )
            if old != new
        ]


class SlotMapStore:
    """Stores each slot map version as a small JSON file on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystemClient(spark)
        self._folder = folder

    def versions(self) -> list[int]:
        names = (
            self._files.names(self._folder) if self._files.exists(self._folder) else []
        )
        return sorted(
            int(match[1])
            for match in map(_VERSION_FILE_PATTERN.fullmatch, names)
            if match
        )

    def save(self, slot_map: SlotMap) -> None:
        """Save a new version. Versions are immutable so that existing shard assignments stay traceable."""
        if slot_map.version in self.versions():
            raise FileExistsError(self._path(slot_map.version))
        self._files.write_text(
            self._path(slot_map.version), json.dumps(asdict(slot_map))
        )

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given version, defaulting to the latest."""
        path = self._path(
            max(self.versions(), default=1) if version is None else version
        )
        if not self._files.exists(path):
            raise FileNotFoundError(path)
        stored = json.loads(self._files.read_text(path))
        return SlotMap(
            stored["version"],
            stored["shards"],
            tuple(stored["owners"]),
            tuple(stored["scattered"]),
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/version-{version:06d}.json"


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus one byte for the separator."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def plan_shards(docs: DataFrame, num_shards: int, num_slots: int = 4096) -> SlotMap:
    """Build version 1 of a slot map by greedily assigning slots, largest first, to the least-loaded shard.

    Ties go to the lower index. Empty slots, such as those of an empty table, are assigned round-robin.
    """
    if not 1 <= num_shards <= num_slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    initial_map, sizes = _salt_and_measure_slots(
        docs,
        SlotMap(1, num_shards, tuple(slot % num_shards for slot in range(num_slots))),
        num_shards,
    )
    owners = list(initial_map.owners)
    loads = [(0, shard) for shard in range(num_shards)]
    for slot in _sort_slots_by_size_desc(sizes):
        load, owners[slot] = loads[0]
        heapq.heapreplace(loads, (load + sizes[slot], owners[slot]))
    return replace(initial_map, owners=tuple(owners))


def compute_slot_bytes(docs: DataFrame, slot_map: SlotMap) -> list[int]:
    """Return the total bytes per slot. Each task shuffles at most one row per slot, regardless of table size."""
    sizes = dict(docs.groupBy(_slot(slot_map)).agg(F.sum(record_size())).collect())
    return [sizes.get(slot, 0) for slot in range(len(slot_map.owners))]


def rebalance(
    slot_map: SlotMap,
    sizes: Sequence[int],
    num_shards: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next slot map version, given new sizes from ``compute_slot_bytes`` or a new shard count.

    Slots of removed shards move to the least-loaded shard. If it reduces skew, so do slots of a shard that is
    more than ``tolerance`` above the mean, or above the mean while another is more than ``tolerance`` below it.
    """
    num_shards = slot_map.shards if num_shards is None else num_shards
    if not 1 <= num_shards <= len(sizes) == len(slot_map.owners):
        raise ValueError(
            "there must be a size for each slot, and between one shard and as many as slots"
        )
    owners, mean = list(slot_map.owners), sum(sizes) / num_shards
    loads = [0] * max(num_shards, slot_map.shards)
    for owner, size in zip(owners, sizes):
        loads[owner] += size
    low = mean * (1 - tolerance)
    high = mean * (1 + tolerance)
    for slot in _sort_slots_by_size_desc(sizes):
        owner, size, target = (
            owners[slot],
            sizes[slot],
            min(range(num_shards), key=loads.__getitem__),
        )
        is_skewed = loads[owner] > high or (loads[owner] > mean and loads[target] < low)
        if owner >= num_shards or (
            is_skewed
            and loads[owner] - size >= low
            and loads[target] + size < loads[owner]
        ):
            owners[slot] = target
            loads[owner] -= size
            loads[target] += size
    owners = tuple(
        owner if owner < num_shards else slot % num_shards
        for slot, owner in enumerate(owners)
    )
    return replace(
        slot_map, version=slot_map.version + 1, shards=num_shards, owners=owners
    )


def update_slot_map(store: SlotMapStore, docs: DataFrame, num_shards: int) -> SlotMap:
    """Return the latest stored slot map, first creating or rebalancing it for ``docs`` if needed."""
    if not store.versions():
        store.save(plan_shards(docs, num_shards))
        return store.load()
    latest_map = store.load()
    rebalanced_map = rebalance(
        *_salt_and_measure_slots(docs, latest_map, num_shards), num_shards
    )
    if replace(rebalanced_map, version=latest_map.version) != latest_map:
        store.save(rebalanced_map)
    return store.load()


def with_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot`` and ``shard`` columns without a shuffle.

    Null text is treated as empty, and duplicate rows are assigned to the same shard.
    """
    owners = from_json(lit(json.dumps(slot_map.owners)), "array<int>")
    return docs.withColumn("virtual_slot", _slot(slot_map)).withColumn(
        "shard", get(owners, "virtual_slot")
    )


def with_positions(sharded_df: DataFrame, num_stripes: int = 2048) -> DataFrame:
    """Add ``position``, a contiguous zero-based row index per shard, in deterministic pseudo-random order.

    Each shard is split into ``num_stripes`` stripes by ``doc_id``, so no task receives a whole shard or
    duplicate group. Rows with the same ``doc_id`` and ``text`` get adjacent positions in arbitrary order.
    The input is read twice and must be deterministic.
    """
    stripe_col = unique_column_name(sharded_df, "stripe")
    offset_col = unique_column_name(sharded_df, "start")
    row_key = coalesce(col("doc_id").cast("long"), _text_hash())
    striped_df = sharded_df.withColumn(
        stripe_col,
        col("shard").cast("long") * num_stripes + pmod(xxhash64(row_key), num_stripes),
    )
    counts_df = striped_df.groupBy(col(stripe_col).alias("stripe"), "shard").count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe")) - col(
        "count"
    )
    offsets_df = materialize_numeric_lookup(
        counts_df.select(col("stripe").alias(stripe_col), offset.alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(stripe_col).orderBy(xxhash64(row_key), _text_hash())
    )
    return (
        striped_df.join(offsets_df, stripe_col)
        .withColumn("position", col(offset_col) + row_number - 1)
        .drop(stripe_col, offset_col)
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> DataFrame:
    """Assign shards and positions, write Parquet partitioned by ``shard`` to a new folder, and read it back."""
    sharded_df = with_positions(with_shards(docs, slot_map))
    sharded_df.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _text_hash() -> Column:
    return xxhash64(coalesce("text", lit("")))


def _slot(slot_map: SlotMap) -> Column:
    key = _text_hash()
    if slot_map.scattered:
        key = when(
            key.isin(*slot_map.scattered), xxhash64(col("doc_id").cast("long"))
        ).otherwise(key)
    return pmod(key, len(slot_map.owners)).cast("int")


def _salt_and_measure_slots(
    docs: DataFrame, slot_map: SlotMap, num_shards: int
) -> tuple[SlotMap, list[int]]:
    """Salt texts whose duplicates exceed the mean shard size, and return the updated map and bytes per slot."""
    sizes = compute_slot_bytes(docs, slot_map)
    if hot_hashes := _find_hot_text_hashes(
        docs, slot_map, sizes, sum(sizes) / num_shards
    ):
        slot_map = replace(
            slot_map, scattered=tuple(sorted({*slot_map.scattered, *hot_hashes}))
        )
        sizes = compute_slot_bytes(docs, slot_map)
    return slot_map, sizes


def _find_hot_text_hashes(
    docs: DataFrame, slot_map: SlotMap, sizes: Sequence[int], max_bytes: float
) -> tuple[int, ...]:
    hot_slots = [slot for slot, size in enumerate(sizes) if size > max_bytes]
    if not hot_slots:
        return ()
    text_groups = docs.filter(_slot(slot_map).isin(hot_slots)).groupBy(
        _text_hash().alias("hash")
    )
    hot_texts_df = text_groups.agg(F.sum(record_size()).alias("size")).filter(
        col("size") > max_bytes
    )
    return tuple(sorted(row.hash for row in hot_texts_df.collect()))


def _sort_slots_by_size_desc(sizes: Sequence[int]) -> list[int]:
    return sorted(
        (slot for slot, size in enumerate(sizes) if size), key=lambda slot: -sizes[slot]
    )
