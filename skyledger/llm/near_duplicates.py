"""Near-duplicate document detection using fast similarity sketches of word shingles, LSH banding and exact verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, to_json, xxhash64

from skyledger.llm.linking import TEXTS_PER_TILE, cluster_similar_texts
from skyledger.llm.ragged import RaggedArray
from skyledger.llm.sketches import SimilarityConfig
from skyledger.llm.steps import IntermediateResults, materialize_numeric_lookup
from skyledger.llm.texts import (
    to_code_points,
    iter_row_blocks,
    tokenize_whitespace,
    text_or_empty,
)
from skyledger.llm.union_find import with_component
from skyledger.storage.scratch import materialize


def _words(texts: list[str]) -> RaggedArray:
    return tokenize_whitespace(to_code_points(texts)).hashes


# This banding has a false negative rate of about 2e-6 for pairs at the threshold and 5e-9 at a similarity of 0.8.
DOCUMENT_SIMILARITY = SimilarityConfig(
    _words, width=5, threshold=0.75, bands=48, rows=5
)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DOCUMENT_SIMILARITY,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum ``doc_id`` in a connected component of similar texts, and that
    document is kept. Text shorter than the shingle width yields one shingle. Null or blank text yields
    none and never matches, and long text is not truncated. Rows sharing a ``doc_id`` count as one
    document, linked through any of their texts. Rows with a null ``doc_id`` are kept, with a null component.
    """

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_row_blocks(batches):
            shingle_sets = similarity.shingles(block).as_sets()
            digests = pa.array(
                [
                    hashlib.sha256(shingles).digest()[:16]
                    for shingles in shingle_sets.rows()
                ],
                pa.binary(),
            )
            columns = [
                rows["id"],
                shingle_sets.lengths(),
                digests,
                similarity.buckets(shingle_sets).to_arrow(),
            ]
            yield pa.record_batch(columns, ["id", "n_shingles", "digest", "buckets"])

    texts = docs.select(
        col("doc_id").cast("long").alias("id"), text_or_empty("text").alias("text")
    )
    sketches = materialize(
        texts.mapInArrow(
            compute_sketches,
            "id long, n_shingles long, digest binary, buckets array<long>",
        )
    )
    row_count = sketches.count()
    intermediates = IntermediateResults(docs.sparkSession, row_count)

    # Link identical shingle sets directly, so only the one with the minimum id goes into the LSH buckets.
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    digest_groups = valid_sketches.groupBy("digest").agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    duplicate_digests = intermediates.store(digest_groups.filter("b != last"))
    exact_duplicates = intermediates.store(
        valid_sketches.join(duplicate_digests, "digest")
        .filter("id != b")
        .select("id", "b", "digest")
    )
    duplicate_keys = intermediates.lookup(
        exact_duplicates.select("id", xxhash64("digest").alias("set"))
    )
    unique_sketches = valid_sketches.withColumn("set", xxhash64("digest")).join(
        duplicate_keys, ["id", "set"], "left_anti"
    )

    known_links = exact_duplicates.selectExpr("id AS a", "b")
    components = cluster_similar_texts(
        unique_sketches, row_count, texts, similarity, known_links, texts_per_tile
    )
    return with_component(sketches, components).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``, taking the row whose text sorts first per ``doc_id``."""
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = materialize_numeric_lookup(
        id_counts.filter("NOT kept OR count > 1").drop("count")
    )
    unaffected_docs = docs.join(affected_ids, "doc_id", "left_anti").select(docs["*"])
    if affected_ids.filter("kept").isEmpty():
        return unaffected_docs
    duplicate_id_docs = docs.join(affected_ids.filter("kept"), "doc_id", "left_semi")
    row = struct(docs["*"])
    deduplicated = duplicate_id_docs.groupBy("doc_id").agg(
        min_by(row, struct("text", to_json(row))).alias("row")
    )
    return unaffected_docs.union(deduplicated.select("row.*"))
