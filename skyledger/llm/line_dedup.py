"""Fuzzy line deduplication using MinHash over character shingles, LSH banding, exact Jaccard and union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.linking import TEXTS_PER_TILE, cluster_similar_texts
from skyledger.llm.ragged import RaggedArray
from skyledger.llm.sketches import SimilarityConfig
from skyledger.llm.steps import materialize_numeric_lookup, unique_column_name
from skyledger.llm.texts import to_code_points, lower_ascii, iter_row_blocks
from skyledger.llm.union_find import with_component
from skyledger.operators.frames import broadcast_if_few_rows
from skyledger.storage.scratch import materialize

_WHITESPACE_CHARS = " \t\v\f\r"
_SKETCH_SCHEMA = "doc_id long, text_hash long, line int, id long, buckets array<long>"


def _tokenize_characters(lines: list[str]) -> RaggedArray:
    code_points = to_code_points(
        [line.strip(_WHITESPACE_CHARS) for line in lines], end=""
    )
    return RaggedArray(lower_ascii(code_points.values), code_points.offsets)


# This banding gives 99.8% recall for pairs at the threshold and 99.99% at a similarity of 0.85.
LINE_SIMILARITY = SimilarityConfig(
    _tokenize_characters, width=7, threshold=0.8, bands=16, rows=5
)


def find_duplicate_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = LINE_SIMILARITY,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``line`` (zero-based) for all but the first line of each group.

    ``kept_doc_id`` and ``kept_line`` identify that first line. Text is split on line feeds, and lines
    are trimmed and ASCII-lowercased before comparison. A group is a connected component of similar
    lines, within or across documents. Exact duplicates are identified by their 64-bit hash.
    """

    def compute_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_row_blocks(batches):
            buckets = similarity.buckets(similarity.shingles(block))
            sketch_batch = rows.drop_columns("text").append_column(
                "buckets", buckets.to_arrow()
            )
            yield sketch_batch.filter(buckets.lengths() > 0)

    keyed_docs = docs.filter("doc_id IS NOT NULL").select(*_document_key(), "text")
    lines = keyed_docs.select(
        "doc_id", "text_hash", posexplode(_split_lines()).alias("line", "text")
    )
    lines = lines.withColumn("id", xxhash64("text"))
    sketches = materialize(lines.mapInArrow(compute_sketches, _SKETCH_SCHEMA))
    components = cluster_similar_texts(
        sketches,
        sketches.count(),
        lines.select("id", "text"),
        similarity,
        None,
        texts_per_tile,
    )

    location = struct("doc_id", "line", "text_hash")
    occurrences = with_component(sketches, components).select(
        "component", location.alias("place")
    )
    groups = occurrences.groupBy("component").agg(
        F.min("place").alias("first"), count("*").alias("count")
    )
    first_occurrences = groups.filter("count > 1").select("component", "first.*")
    duplicates = occurrences.join(
        materialize_numeric_lookup(first_occurrences), "component"
    ).filter(col("place") != location)
    return duplicates.selectExpr(
        "place.*", "doc_id AS kept_doc_id", "line AS kept_line"
    )


def drop_duplicate_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = LINE_SIMILARITY,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from ``text`` and add ``n_lines`` and ``n_removed``.

    Every input row is returned. Each group keeps its first line, ordered by ``doc_id`` and line number.
    Blank lines are always kept, and long lines are compared without truncation. Null text stays null
    and has zero lines; text with all lines removed becomes empty. Duplicate rows count as one document
    and receive the same edits. Rows with a null ``doc_id`` are neither compared nor edited.
    """
    key_col = unique_column_name(docs, "key")
    removed_col = unique_column_name(docs, "numbers")
    duplicates = find_duplicate_lines(docs, similarity, texts_per_tile)
    duplicates_by_doc = duplicates.groupBy(
        struct("doc_id", "text_hash").alias(key_col)
    ).agg(collect_set("line").alias(removed_col))
    join_key = struct(*_document_key())
    joined = docs.withColumn(key_col, join_key).join(
        broadcast_if_few_rows(materialize(duplicates_by_doc)), key_col, "left"
    )

    lines_col = unique_column_name(docs, "lines")
    line_count = coalesce(array_size(lines_col), lit(0))
    retained_lines = transform(
        array_except(sequence(lit(0), line_count - 1), removed_col),
        lambda index: get(lines_col, index),
    )
    output_columns = {
        "text": when(col(removed_col).isNull(), col("text")).otherwise(
            array_join(retained_lines, "\n")
        ),
        "n_lines": line_count.cast("long"),
        "n_removed": coalesce(array_size(removed_col), lit(0)).cast("long"),
    }
    return (
        joined.withColumn(lines_col, _split_lines())
        .withColumns(output_columns)
        .drop(key_col, removed_col, lines_col)
    )


def _document_key() -> tuple[Column, Column]:
    """Return the join key. The hash prevents applying one text's line numbers to another with the same id."""
    return col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )


def _split_lines() -> Column:
    return split(make_valid_utf8("text"), "\n")
