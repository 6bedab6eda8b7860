"""Tests for the corpus queries and pipeline on realistic, edge-case and empty tables."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.sharding import SlotMapStore
from skyledger.llm.tables import SCHEMAS, read_table
from skyledger.storage.scratch import materialize
from tests.comparison import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import apply_random_edits, make_df, generate_text, statement

QUERIES = [
    queries.document_shards,
    queries.benchmark_contamination,
    queries.near_duplicate_documents,
    queries.url_verdicts,
    queries.document_token_counts,
    queries.source_mix,
    queries.toxicity_scores,
    queries.documents_without_repeated_lines,
    queries.page_texts,
]


def write_corpus(spark, folder: Path, **tables) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory) -> dict[str, str]:
    sources = [None, "", "a", "B", "é"]
    edge_case_tables = {
        "documents": [
            (i - 3, text, None, sources[i % 5], None)
            for i, text in enumerate(corpus.EDGE_CASE_TEXTS * 2)
        ],
        "pages": [
            (0, None, None),
            (1, "", ""),
            (2, "HTTP://A.Example.NET/en/", "<p>"),
            (3, "://net/?#", "x"),
        ],
    }
    return {
        "realistic": str(data_dir / "sf0.01"),
        "awkward": write_corpus(
            spark, tmp_path_factory.mktemp("awkward"), **edge_case_tables
        ),
        "empty": write_corpus(spark, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_near_duplicates_match_sql(spark, folder):
    assert_matches_sql(
        queries.near_duplicate_documents(spark, folder),
        folder,
        statement("near_duplicate_documents"),
    )


def test_listed_url_verdicts_match_sql(spark, folder):
    verdicts_df = queries.url_verdicts(spark, folder)
    rule_verdicts_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, folder, statement("listed_url_verdicts"))


def test_source_targets_match_sql(spark, folder):
    mixed_df = queries.source_mix(spark, folder)
    assert_matches_sql(
        mixed_df.select("doc_id", "size", "source_size", "target"),
        folder,
        statement("source_targets"),
    )
    assert mixed_df.filter(
        "taken NOT IN (floor(rate) * size, ceil(rate) * size) OR rate > 2"
    ).isEmpty()


def test_shard_manifest_describes_every_document(spark, folder):
    texts = {
        row.doc_id: (row.text or "").encode()
        for row in read_table(spark, folder, "documents").collect()
    }
    manifest = queries.document_shards(spark, folder).collect()
    expected_digests = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in manifest) == sorted(expected_digests)
    counts = Counter(row.shard for row in manifest)
    expected_slots = {
        (shard, slot) for shard in range(8) for slot in range(counts[shard])
    }
    assert {(row.shard, row.slot) for row in manifest} == expected_slots


@pytest.fixture(scope="module")
def unreliable_ids(spark, tmp_path_factory) -> str:
    """Write six synthetic documents and pages with null or duplicate IDs. The first and third contain a benchmark item."""
    rng = random.Random(21)
    benchmark_text = generate_text(rng, 20)
    rows = [
        (None, benchmark_text),
        (None, generate_text(rng, 7)),
        (1, benchmark_text),
        (1, generate_text(rng, 9)),
        *[(2, generate_text(rng, 11))] * 2,
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("ids"),
        documents=[(doc_id, text, None, None, None) for doc_id, text in rows],
        pages=[
            (page_id, "http://a.net/", f"<article>{text}</article>")
            for page_id, text in rows
        ],
        benchmark=[(None, benchmark_text)],
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_preserves_row_counts_with_null_and_duplicate_ids(spark, unreliable_ids, query):
    assert Counter(row[0] for row in query(spark, unreliable_ids).collect()) == {
        None: 2,
        1: 2,
        2: 2,
    }


def test_source_mix_counts_copies_per_row(spark, unreliable_ids):
    assert all(
        row.taken in (row.size, 2 * row.size)
        for row in queries.source_mix(spark, unreliable_ids).collect()
    )


def test_contamination_is_flagged_per_row(spark, unreliable_ids):
    verdict_counts = Counter(
        row[:2]
        for row in queries.benchmark_contamination(spark, unreliable_ids).collect()
    )
    assert verdict_counts == {
        (None, True): 1,
        (None, False): 1,
        (1, True): 1,
        (1, False): 1,
        (2, False): 2,
    }


def test_rows_with_null_id_are_not_held_out(spark, unreliable_ids):
    scored_df = queries.toxicity_scores(spark, unreliable_ids).filter("doc_id IS NULL")
    assert [row.held_out for row in scored_df.collect()] == [False, False]


def test_toxicity_is_predicted_for_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_rows = (
        queries.toxicity_scores(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in scored_rows if row.held_out
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.85
    )


def test_each_stage_removes_exactly_its_target_documents(spark, tmp_path):
    # All texts are synthetic, and 'zork' is a placeholder insult.
    rng = random.Random(18)
    benchmark_text = generate_text(rng, 20)
    clean = [
        None,
        "",
        *(generate_text(rng, 100) for _ in range(97)),
        generate_text(rng, 30_000),
    ]
    toxic = [f"{generate_text(rng, 30)} zork" for _ in range(40)]
    duplicates = [
        clean[2],
        clean[2].upper(),
        *(apply_random_edits(rng, text, 1) for text in clean[3:11]),
    ]
    contaminated = [
        f"{generate_text(rng, 60)} {benchmark_text} {generate_text(rng, 60)}"
        for _ in range(10)
    ]
    texts = clean + contaminated + duplicates + toxic
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, None, int(doc_id >= 120)) for doc_id in range(0, 160, 2)]
    folder = write_corpus(
        spark,
        tmp_path,
        documents=rows + rows[5:6],
        labels=labels,
        benchmark=[(0, benchmark_text), (1, None)],
    )

    docs_df = corpus.with_clashing_columns(read_table(spark, folder, "documents"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_outputs.append(
            materialize(
                stage(spark, stage_outputs[-1] if stage_outputs else docs_df, folder)
            )
        )
    ids_by_stage = [
        sorted(row.doc_id for row in df.select("doc_id").collect())
        for df in stage_outputs
    ]
    assert ids_by_stage[:3] == [
        sorted([*range(120), 5]),
        list(range(110)),
        list(range(100)),
    ]
    assert max(Counter(ids_by_stage[3]).values()) == 2
    assert ids_by_stage[4] == ids_by_stage[3]
    assert all(df.columns == docs_df.columns for df in stage_outputs[:4])
    corpus.assert_clashing_columns_preserved(stage_outputs[4])

    pipeline_df = corpus_pipeline.run(spark, folder)
    assert pipeline_df.exceptAll(stage_outputs[4].select(pipeline_df.columns)).isEmpty()
    assert pipeline_df.agg(count("*"), count_distinct("shard")).first() == (
        len(ids_by_stage[4]),
        8,
    )

    first_run_df, rerun_df = (
        corpus_pipeline.run_with_checkpoints(spark, folder, str(tmp_path / "work"))
        for _ in range(2)
    )
    assert Counter(first_run_df.collect()) == Counter(pipeline_df.collect())
    assert sorted(first_run_df.inputFiles()) == sorted(rerun_df.inputFiles())
    assert SlotMapStore(spark, str(tmp_path / "work" / "slot_maps")).versions() == [1]
