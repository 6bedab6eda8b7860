from __future__ import annotations

import random

import pytest

from skyledger.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, make_df, generate_text


@pytest.mark.parametrize("texts_per_tile", [4, 200])
def test_keeps_first_line_of_each_brute_force_cluster(spark, texts_per_tile):
    rng = random.Random(4)
    base_lines = [generate_text(rng, count) for count in (3, 12, 30, 30, 60)]

    def generate_line() -> str:
        return (
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
            if rng.random() < 0.7
            else generate_text(rng, 15)
        )

    docs = [[generate_line() for _ in range(rng.randint(1, 8))] for _ in range(60)]
    shingle_sets = {
        (doc_id, pos): corpus.get_shingles(text, 7)
        for doc_id, lines in enumerate(docs)
        for pos, text in enumerate(lines)
    }
    cluster_ids = corpus.cluster_by_brute_force(shingle_sets, "0.8")
    expected_lines = [
        [
            text
            for pos, text in enumerate(lines)
            if cluster_ids[doc_id, pos] == (doc_id, pos)
        ]
        for doc_id, lines in enumerate(docs)
    ]

    result_df = drop_duplicate_lines(
        documents(spark, map("\n".join, docs)).repartition(3),
        texts_per_tile=texts_per_tile,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            "\n".join(expected_lines[doc_id]),
            len(lines),
            len(lines) - len(expected_lines[doc_id]),
        )
        for doc_id, lines in enumerate(docs)
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    long_line = generate_text(rng, 20_000)
    same_prefix_line = long_line[:70_000] + generate_text(rng, 10_000)
    cases = [
        (0, None, None),
        (1, "", ""),
        (2, "Hi\n\n \nhi \r\n\né\nÉ\n", "Hi\n\n \n\né\nÉ\n"),
        (3, "HI", ""),
        (None, "Hi", "Hi"),
        (4, "new\nHi", "new"),
        (4, "new\nHi", "new"),
        (5, "Hi\nleft", "left"),
        (5, "right\nHi", "right"),
        (6, long_line, long_line),
        (
            7,
            f"{apply_random_edits(rng, long_line, 50)}\n{same_prefix_line}",
            same_prefix_line,
        ),
    ]
    docs_df = corpus.with_clashing_columns(
        make_df(spark, cases, "doc_id long, text string, expected string")
    )
    result_df = drop_duplicate_lines(docs_df)
    rows = result_df.collect()
    assert len(rows) == len(cases)
    assert [row.text for row in rows] == [row.expected for row in rows]
    corpus.assert_clashing_columns_preserved(result_df)


def test_duplicate_line_references_retained_line(spark):
    duplicates_df = find_duplicate_lines(
        documents(spark, ["a\nfooter", "footer\nb\nFOOTER"])
    ).drop("text_hash")
    assert sorted(map(tuple, duplicates_df.collect())) == [(1, 0, 0, 1), (1, 2, 0, 1)]
