from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.fingerprints import (
    ChunkingConfig,
    find_chunk_boundaries,
    containment,
    fingerprint,
    with_fingerprints,
)
from skyledger.llm.ragged import mix64, lengths_to_offsets
from tests.llm import corpus
from tests.llm.corpus import make_df, generate_text

GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).tolist()


def compute_reference_chunk_lengths(data: bytes, config: ChunkingConfig) -> list[int]:
    lengths = []
    length = 0
    rolling_hash = 0
    base_threshold = 65536 // config.normal
    for byte in data:
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 65536
        length = length + 1
        threshold = (
            base_threshold >> config.level
            if length <= config.normal
            else base_threshold << config.level
        )
        if length == config.longest or (
            length >= config.shortest and rolling_hash < threshold
        ):
            lengths.append(length)
            length = rolling_hash = 0
    return [*lengths, length] if length else lengths


def compute_containment_scores(spark, pairs) -> list[float]:
    scores_df = make_df(spark, pairs, "a string, b string").select(
        containment(fingerprint("a"), fingerprint("b"))
    )
    return [row[0] for row in scores_df.collect()]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=600) | st.integers(0, 900).map(bytes), min_size=1, max_size=4
    )
)
def test_chunk_boundaries_match_reference_rolling_hash(texts):
    boundaries = find_chunk_boundaries(
        b"".join(texts), lengths_to_offsets(list(map(len, texts))), ChunkingConfig()
    )
    lengths = boundaries._replace(values=np.diff(boundaries.values, prepend=0)).rows()
    assert [row.tolist() for row in lengths] == [
        compute_reference_chunk_lengths(text, ChunkingConfig()) for text in texts
    ]


def test_normalisation_reduces_chunk_length_variance():
    data = random.Random(12).randbytes(200_000)
    baseline_std, normalised_std = (
        np.std(compute_reference_chunk_lengths(data, ChunkingConfig(level=level)))
        for level in (0, 2)
    )
    assert normalised_std < baseline_std / 2


def test_containment_measures_overlap_regardless_of_position(spark):
    rng = random.Random(13)
    a = generate_text(rng, 30_000)
    b = generate_text(rng, 30_000)
    pairs = [(a, a), (a, f"é{a}"), (a, b + a), (b + a, a), (a + b, b + a), (a, b)]
    assert compute_containment_scores(spark, pairs) == pytest.approx(
        [1, 1, 1, 0.5, 1, 0], abs=0.01
    )


def test_handles_edge_case_rows(spark):
    assert compute_containment_scores(
        spark, [(None, None), (None, ""), ("", "x"), ("x", None), ("x", "x")]
    ) == [1, 1, 0, 0, 1]
    fingerprinted_df = with_fingerprints(
        corpus.with_clashing_columns(
            corpus.documents(spark, corpus.EDGE_CASE_TEXTS * 2)
        )
    )
    fingerprints = [tuple(row.fingerprint) for row in fingerprinted_df.collect()]
    assert (
        fingerprints[: len(corpus.EDGE_CASE_TEXTS)]
        == fingerprints[len(corpus.EDGE_CASE_TEXTS) :]
    )
    assert fingerprints[0] == fingerprints[1] == ()
    assert len(set(fingerprints)) == len(corpus.EDGE_CASE_TEXTS) - 1
    corpus.assert_clashing_columns_preserved(fingerprinted_df)
