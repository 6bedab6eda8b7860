from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.buckets import find_bucket_collisions
from skyledger.llm.linking import compute_intersection_sizes
from skyledger.llm.near_duplicates import DOCUMENT_SIMILARITY
from skyledger.llm.ragged import GOLDEN_GAMMA, RaggedArray, mix64, lengths_to_offsets
from skyledger.llm.sketches import compute_sketches
from skyledger.llm.steps import IntermediateResults
from skyledger.llm.union_find import find_connected_components, find_roots
from tests.llm.corpus import make_df, least_reachable, get_shingles


def make_ragged_array(rows) -> RaggedArray:
    return RaggedArray(
        np.array([value for row in rows for value in row], np.uint64),
        lengths_to_offsets([len(row) for row in rows]),
    )


def compute_reference_sketch(members: list[int], num_bins: int) -> list[int]:
    bins = {}
    for round_index in range(2 * num_bins):
        for hash_value in mix64(
            np.array(members, np.uint64)
            + mix64(np.array([round_index], np.uint64) * GOLDEN_GAMMA)
        ).tolist():
            bin_index = (
                (hash_value & 0xFFFFFFFF) * num_bins >> 32
                if round_index < num_bins
                else round_index - num_bins
            )
            bins[bin_index] = min(
                bins.get(bin_index, 1 << 64), round_index << 52 | hash_value >> 12
            )
    return [bins[bin_index] for bin_index in range(num_bins)]


def test_sketches_with_early_termination_match_reference():
    sets = [[7], [1, 2], [5] * 50, list(range(20)), list(range(900))]
    assert compute_sketches(make_ragged_array(sets), 24).tolist() == [
        compute_reference_sketch(members, 24) for members in sets
    ]


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_jaccard_estimate_is_unbiased_and_within_minhash_variance(union):
    starts = range(0, 400 * union, union)
    left = compute_sketches(
        make_ragged_array([range(start, start + union) for start in starts]), 128
    )
    right = compute_sketches(
        make_ragged_array([range(start, start + union * 3 // 4) for start in starts]),
        128,
    )
    jaccard_estimates = (left == right).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
    assert jaccard_estimates.var() <= 1.2 * 0.75 * 0.25 / 128


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=40), min_size=1, max_size=5)
)
def test_hashing_shingles_preserves_set_and_intersection_sizes(texts):
    raw_shingles = [
        get_shingles(re.findall(r"[^\x20\x09-\x0D]+", text.replace("A", "a")), 5)
        for text in texts
    ]
    hashed_shingles = DOCUMENT_SIMILARITY.shingles(texts).as_sets().rows()
    assert list(map(len, hashed_shingles)) == list(map(len, raw_shingles))
    assert (
        compute_intersection_sizes(hashed_shingles).tolist()
        == np.triu(
            [[len(a & b) for a in raw_shingles] for b in raw_shingles], 1
        ).tolist()
    )


def test_intersection_sizes_for_sets_spanning_multiple_matrix_blocks():
    assert (
        compute_intersection_sizes([np.arange(30_000), np.arange(10_000, 50_000)])[0, 1]
        == 20_000
    )


def test_default_lsh_bands_have_low_false_negative_rate():
    assert DOCUMENT_SIMILARITY.miss_probability(0.75) < 3e-6


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_local_union_find_uses_smallest_node_as_root(edges):
    nodes, roots = find_roots(*np.array(edges).T)
    assert dict(zip(nodes.tolist(), roots.tolist())) == least_reachable(
        nodes.tolist(), edges
    )


def test_connected_components_merge_across_union_find_forests(spark):
    chain = random.Random(1).sample(range(-300, 300), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1200)),
        (2**62, 2**62 + 1),
        (7000, 7000),
    ]
    components_df = find_connected_components(
        make_df(spark, edges * 2, "a long, b long"),
        IntermediateResults(spark, len(edges)),
        links_per_forest=100,
    )
    assert dict(components_df.collect()) == least_reachable(
        {node for edge in edges for node in edge}, edges
    )


def test_returns_only_colliding_buckets_without_truncating_hot_bucket(spark):
    rows = [
        (row_id, [-5, 10_000 + row_id, 50_000 + row_id // 2]) for row_id in range(999)
    ] + [(5000, [1, 2, 3])] * 3
    collisions_df = find_bucket_collisions(
        make_df(spark, rows, "id long, buckets array<long>").repartition(3),
        len(rows),
        bands=3,
    )
    pair_collisions = {(50_000 + row_id // 2, row_id) for row_id in range(998)}
    assert (
        set(map(tuple, collisions_df.collect()))
        == {(-5, row_id) for row_id in range(999)} | pair_collisions
    )
