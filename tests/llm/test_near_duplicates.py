from __future__ import annotations

import random

import pytest

from skyledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, make_df, generate_text


def get_component_ids(spark, texts, **options) -> dict[int, int]:
    rows = find_near_duplicate_groups(
        documents(spark, texts).repartition(3), **options
    ).collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: row.component_id for row in rows}


@pytest.mark.parametrize(
    ("texts_per_tile", "broadcast_cells"), [(3, 0), (200, 1_000_000)]
)
def test_groups_match_brute_force_across_execution_plans(
    spark, monkeypatch, texts_per_tile, broadcast_cells
):
    monkeypatch.setattr("skyledger.llm.steps._BROADCAST_CELLS", broadcast_cells)
    rng = random.Random(2)
    original = generate_text(rng, 200)
    shared_passage = generate_text(rng, 80)
    texts = [apply_random_edits(rng, original, rng.randint(0, 9)) for _ in range(120)]
    texts += [
        f"{generate_text(rng, rng.randint(8, 40))} {shared_passage}" for _ in range(120)
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-30:]]
    texts.append(generate_text(rng, 150))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    rng.shuffle(texts)
    shingle_sets = {
        doc_id: corpus.get_shingles(text.split(), 5)
        for doc_id, text in enumerate(texts)
    }
    assert get_component_ids(
        spark, texts, texts_per_tile=texts_per_tile
    ) == corpus.cluster_by_brute_force(shingle_sets, "0.75")


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    at_threshold = corpus.generate_words(rng, 104)
    below_threshold = corpus.generate_words(rng, 104)
    prefix = generate_text(rng, 30_000)
    long_text = f"{prefix} {generate_text(rng, 30_000)}"
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        f"{prefix} {generate_text(rng, 30_000)}",
    ]
    assert get_component_ids(spark, texts) == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6}


def test_blank_texts_are_not_grouped_and_short_texts_have_one_shingle(spark):
    texts = [
        None,
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x x x x x x",
        "x x x x x",
    ]
    rows = sorted(find_near_duplicate_groups(documents(spark, texts)).collect())
    assert [row.n_shingles for row in rows] == [0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 1]
    assert [row.component_id for row in rows] == [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 9]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, "a b"), (2, "A b"), (5, None)] * 2 + [
        (None, "a b"),
        (3, "z"),
        (3, "y"),
        (4, "z"),
    ]
    docs_df = corpus.with_clashing_columns(
        make_df(spark, rows, "doc_id long, text string").select("text", "doc_id")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert sorted(actual, key=str) == [(1, "a b"), (3, "y"), (5, None), (None, "a b")]
    corpus.assert_clashing_columns_preserved(deduplicated_df)
