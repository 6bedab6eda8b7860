from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyledger.llm.sharding import (
    SlotMap,
    SlotMapStore,
    plan_shards,
    rebalance,
    compute_slot_bytes,
    update_slot_map,
    with_shards,
    write_shards,
)
from tests.llm import corpus
from tests.llm.corpus import documents, make_df, generate_text


def compute_shard_sizes(slot_map: SlotMap, slot_sizes: list[int]) -> list[int]:
    return np.bincount(slot_map.owners, slot_sizes, slot_map.shards).tolist()


def assert_contiguous_positions(rows) -> None:
    positions_by_shard = defaultdict(list)
    for row in rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(14)
    return [generate_text(rng, rng.randint(1, 80)) for _ in range(3000)]


def test_shards_are_balanced_and_colocate_identical_texts(spark, texts, tmp_path):
    docs_df = documents(spark, texts + texts[:50] * 4)
    rows = write_shards(
        docs_df, plan_shards(docs_df, 8), str(tmp_path / "shards")
    ).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += len(row.text) + 1
    assert sorted(row.doc_id for row in rows) == list(range(3200))
    assert max(shard_sizes.values()) < 1.002 * min(
        shard_sizes[shard] for shard in range(8)
    )
    assert len({(row.text, row.shard) for row in rows}) == len(set(texts))
    assert_contiguous_positions(rows)


def test_hot_key_exceeding_shard_size_is_spread_across_shards(spark, texts):
    docs_df = documents(spark, texts + ["hot " * 70] * 1500)
    slot_map = plan_shards(docs_df, 8)
    shard_sizes = compute_shard_sizes(slot_map, compute_slot_bytes(docs_df, slot_map))
    assert len(slot_map.scattered) == 1
    assert max(shard_sizes) < 1.01 * min(shard_sizes)


@pytest.mark.parametrize(("shards", "most_moved"), [(8, 0), (9, 0.13), (6, 0.27)])
def test_rebalance_limits_data_movement_and_moves_only_whole_slots(
    spark, texts, shards, most_moved
):
    docs_df = documents(spark, texts)
    old_map = plan_shards(docs_df, 8)
    slot_sizes = compute_slot_bytes(docs_df, old_map)
    new_map = rebalance(old_map, slot_sizes, shards)
    moved_slots = new_map.moved_since(old_map)
    assert new_map.version == 2
    assert set(new_map.owners) == set(range(shards))
    assert max(compute_shard_sizes(new_map, slot_sizes)) < 1.03 * min(
        compute_shard_sizes(new_map, slot_sizes)
    )
    assert sum(slot_sizes[slot] for slot in moved_slots) <= most_moved * sum(slot_sizes)
    changed_df = with_shards(docs_df, new_map).exceptAll(with_shards(docs_df, old_map))
    assert {row.virtual_slot for row in changed_df.collect()} == {
        slot for slot in moved_slots if slot_sizes[slot]
    }


def test_store_retains_all_versions_and_rejects_overwrites(spark, tmp_path):
    store = SlotMapStore(spark, str(tmp_path / "maps"))
    with pytest.raises(FileNotFoundError):
        store.load()
    old_map = SlotMap(1, 2, (0, 0, 0, 1), scattered=(-(2**63),))
    new_map = rebalance(old_map, [5, 5, 5, 5])
    store.save(old_map)
    store.save(new_map)
    assert compute_shard_sizes(new_map, [5, 5, 5, 5]) == [10, 10]
    assert (store.load(1), store.load()) == (old_map, new_map)
    with pytest.raises(FileExistsError):
        store.save(old_map)


def test_update_creates_new_version_only_when_rebalancing_is_needed(
    spark, texts, tmp_path
):
    store = SlotMapStore(spark, str(tmp_path))
    initial_df = documents(spark, texts[:2000])
    expanded_df = documents(spark, texts)
    old_map = update_slot_map(store, initial_df, 8)
    assert (
        update_slot_map(store, initial_df, 8) == old_map == plan_shards(initial_df, 8)
    )
    new_map = update_slot_map(store, expanded_df, 8)
    shard_sizes = compute_shard_sizes(new_map, compute_slot_bytes(expanded_df, new_map))
    assert store.versions() == [1, 2]
    assert max(shard_sizes) < 1.03 * min(shard_sizes)
    assert len(new_map.moved_since(old_map)) < 100


def test_new_hot_key_is_spread_across_shards_in_next_version(spark, texts, tmp_path):
    store = SlotMapStore(spark, str(tmp_path))
    skewed_df = documents(spark, texts + ["hot " * 70] * 1500)
    assert update_slot_map(store, documents(spark, texts), 8).scattered == ()
    slot_map = update_slot_map(store, skewed_df, 8)
    shard_sizes = compute_shard_sizes(slot_map, compute_slot_bytes(skewed_df, slot_map))
    assert (slot_map.version, len(slot_map.scattered)) == (2, 1)
    assert max(shard_sizes) < 1.03 * min(shard_sizes)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "x"), (None, None)] * 3
    docs_df = corpus.with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string").selectExpr("*", "'' AS shard")
    )
    written_df = write_shards(
        docs_df, plan_shards(docs_df, 4), str(tmp_path / "shards")
    )
    assert Counter((row.doc_id, row.text) for row in written_df.collect()) == Counter(
        rows
    )
    assert {row.shard for row in written_df.collect()} == {0, 1, 2, 3}
    assert_contiguous_positions(written_df.collect())
    corpus.assert_clashing_columns_preserved(written_df)
