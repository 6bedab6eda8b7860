from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skyledger.llm.mixing import (
    resample_sources,
    plan_mix,
    compute_source_sizes,
    assign_weights_by_name,
    assign_weights_round_robin,
    word_count,
)
from skyledger.operators import frames
from tests.llm import corpus
from tests.llm.corpus import make_df

DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCES_SCHEMA = "source string, source_size long, weight double"


def compute_mix_targets(spark, sources, **options) -> list[float]:
    return [
        row.target
        for row in plan_mix(make_df(spark, sources, SOURCES_SCHEMA), **options)
        .orderBy("source")
        .collect()
    ]


def test_redistributes_excess_until_no_source_exceeds_max_rate(spark):
    sources = [
        ("a", 10, 5.0),
        ("b", 200, 2.0),
        ("c", 790, 1.0),
        ("d", 0, 5.0),
        ("e", 0, None),
    ]
    assert compute_mix_targets(spark, sources, scale=1.5, max_rate=2) == pytest.approx(
        [20, 400, 1080, 0, 0]
    )


def test_drops_excess_when_all_weighted_sources_are_capped(spark):
    assert compute_mix_targets(
        spark, [("a", 10, 1.0), ("b", 10, 1.0), ("c", 80, 0.0)], scale=3, max_rate=2
    ) == [20, 20, 0]


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = [
        "",
        "B",
        "a",
        *(f"s{i:03d}" for i in range(200)),
        "é",
        "\uffff",
        "😀",
        None,
    ]
    weighted_df = assign_weights_round_robin(
        make_df(spark, [(name,) for name in reversed(names)], "source string"),
        (5, 2, 1),
    )
    assert dict(weighted_df.collect()) == {
        name: (5, 2, 1)[i % 3] for i, name in enumerate(names)
    }


def test_resampling_is_deterministic_and_emits_floor_or_ceil_of_rate_copies(spark):
    docs_df = make_df(
        spark,
        [(doc_id, "w " * (doc_id % 7), "ab"[doc_id % 2]) for doc_id in range(8400)],
        DOCS_SCHEMA,
    )
    plan_df = plan_mix(
        assign_weights_by_name(
            compute_source_sizes(docs_df, word_count()), {"a": 9, "b": 1}
        ),
        scale=1.25,
    )
    mixed_df = resample_sources(docs_df, plan_df)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert {copy_counts[doc_id] for doc_id in range(0, 8400, 2)} == {2, 3}
    assert {copy_counts[doc_id] for doc_id in range(1, 8400, 2)} == {0, 1}
    assert dict(
        compute_source_sizes(mixed_df, word_count()).collect()
    ) == pytest.approx({"a": 28350, "b": 3150}, rel=0.08)
    assert (
        Counter(
            row.doc_id
            for row in resample_sources(docs_df.repartition(5), plan_df).collect()
        )
        == copy_counts
    )
    assert (
        Counter(
            row.doc_id for row in resample_sources(docs_df, plan_df, seed=1).collect()
        )
        != copy_counts
    )
    assert "Python" not in corpus.get_physical_plan(mixed_df)
    assert "hashpartitioning" not in corpus.get_physical_plan(mixed_df)


def test_skewed_source_is_not_shuffled_when_plan_is_too_large_to_broadcast(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS source"
    docs_df = session.range(0, 60_000, 1, 12).selectExpr(
        "id AS doc_id", "'a b' AS text", source_expr
    )
    plan_df = plan_mix(
        assign_weights_round_robin(
            compute_source_sizes(docs_df, word_count()), (5, 2, 1)
        ),
        scale=1.5,
        max_rate=2,
    )
    broadcast_join_rows = sorted(
        resample_sources(docs_df, plan_df).select("doc_id").collect()
    )

    monkeypatch.setattr(frames, "_ROW_BYTES_LIMIT", 600_000)
    shuffle_join_df = resample_sources(docs_df, plan_df)
    assert "SortMergeJoin" in corpus.get_physical_plan(shuffle_join_df)
    shuffle_join_rows = shuffle_join_df.withColumn(
        "task", spark_partition_id()
    ).collect()
    assert sorted(row[:1] for row in shuffle_join_rows) == broadcast_join_rows
    assert all(
        len({row.task for row in shuffle_join_rows if row.source == source}) == 12
        for source in ("hot", None)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, None) for doc_id, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ] + [(None, "x", "a")] * 2
    docs_df = corpus.with_clashing_columns(
        make_df(spark, [*rows, (99, "", "wordless")], DOCS_SCHEMA)
    )
    assert docs_df.agg(F.sum(word_count())).first()[0] == 3009
    mixed_df = resample_sources(
        docs_df,
        plan_mix(
            assign_weights_round_robin(
                compute_source_sizes(docs_df, word_count()), [1]
            ),
            scale=2,
            max_rate=2,
        ),
    )
    assert Counter(tuple(row)[:3] for row in mixed_df.collect()) == Counter(rows * 2)
    corpus.assert_clashing_columns_preserved(mixed_df)
