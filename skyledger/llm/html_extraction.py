"""Main-text extraction: score DOM nodes with gradient-boosted trees, then select the highest-scoring subtree."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, octet_length, xxhash64

from skyledger.llm.boosting import Tree, fit_trees, predict_log_odds
from skyledger.llm.dom import parse
from skyledger.llm.dom_features import NodeTable
from skyledger.llm.page_layouts import Layout
from skyledger.llm.steps import IntermediateResults
from skyledger.llm.texts import iter_row_blocks, iter_text_blocks, text_or_empty
from skyledger.storage.files import FileSystemClient

_BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and boosting hyperparameters for training the extractor.

    At most ``max_pages`` distinct pages of up to ``max_page_bytes`` are sampled by hash. Sampled pages with
    explicit or inferred labels are used if they have at most ``max_page_nodes`` nodes. The training set
    is augmented with about ``layouts`` synthetic pages generated from the words of all sampled pages.
    """

    max_pages: int = 300
    max_page_bytes: int = 1 << 19
    max_page_nodes: int = 1500
    layouts: int = 1500
    trees: int = 80
    depth: int = 6
    step_size: float = 0.3


def train_extractor(
    pages: DataFrame, config: TrainingConfig = TrainingConfig()
) -> list[Tree]:
    """Fit the trees on a sample of the ``html`` column.

    Returns no trees if the sample has no text, in which case extraction keeps all visible text.
    """
    examples = sorted(_build_labelled_nodes(pages, config).collect())
    if not examples:
        return []
    node_matrix = np.concatenate(
        [
            np.frombuffer(row.nodes, np.float32).reshape(row.n_nodes, -1)
            for row in examples
        ]
    )
    features = np.ascontiguousarray(node_matrix[:, :-1])
    labels = node_matrix[:, -1]
    return fit_trees(features, labels, config.trees, config.depth, config.step_size)


def save_extractor(spark: SparkSession, trees: list[Tree], path: str) -> None:
    """Write the trees to a single JSON file. Raises ``FileExistsError`` if the path already exists."""
    fs = FileSystemClient(spark)
    if fs.exists(path):
        raise FileExistsError(path)
    fs.write_text(
        path, json.dumps([[array.tolist() for array in tree] for tree in trees])
    )


def load_extractor(spark: SparkSession, path: str) -> list[Tree]:
    return [
        Tree(*map(np.array, tree))
        for tree in json.loads(FileSystemClient(spark).read_text(path))
    ]


def extract_main_text(html: Column | str, trees: list[Tree]) -> Column:
    """Return the text blocks that the model selects from the full page, space-separated in document order.

    Character references are decoded and whitespace is collapsed. Null input, empty pages and pages
    without main text return an empty string. Malformed markup and arbitrarily deep nesting are tolerated.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = [
            text
            for block in iter_text_blocks(pages, _BLOCK_BYTES)
            for text in _extract_main_texts(block, trees)
        ]
        return pa.array(texts, pa.string())

    return extract(text_or_empty(html))


def with_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to ``html``. All rows are kept, including duplicates."""
    return pages.withColumn("text", extract_main_text("html", trees))


def decode(parents: list[int], scores: list[float]) -> list[bool]:
    """Return the node mask that maximises the total score, such that no node is kept without its parent.

    Parents must precede their children, and a root is its own parent. Nodes are kept on ties.
    """
    best_scores = list(scores)
    for node in reversed(range(len(best_scores))):
        if best_scores[node] > 0 and parents[node] != node:
            best_scores[parents[node]] += best_scores[node]
    keep_mask = [score >= 0 for score in best_scores]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def _build_labelled_nodes(pages: DataFrame, config: TrainingConfig) -> DataFrame:
    """Build one matrix of node features and labels per sampled page, including its synthetic layouts."""
    eligible_pages = pages.select(text_or_empty("html").alias("text"))
    eligible_pages = eligible_pages.filter(
        octet_length("text").between(1, config.max_page_bytes)
    )
    hashed_pages = eligible_pages.withColumn("key", xxhash64("text"))
    sample_keys = (
        hashed_pages.select("key").distinct().orderBy("key").limit(config.max_pages)
    )
    page_count, max_key = sample_keys.agg(count("*"), F.max("key")).first()
    sample = hashed_pages.filter(col("key") <= lit(max_key)).dropDuplicates(["key"])
    layouts_per_page = math.ceil(config.layouts / max(page_count, 1))

    def build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_blocks(batches):
            for key, page in zip(rows["key"].to_pylist(), map(parse, texts)):
                if words := [word for node in page for word in node.text.split()]:
                    layouts = [
                        parse(Layout(words, key + index).page())
                        for index in range(layouts_per_page)
                    ]
                    table = NodeTable(
                        [
                            page if len(page) <= config.max_page_nodes else parse(""),
                            *layouts,
                        ]
                    )
                    node_matrix = np.column_stack(
                        (table.features(), table.labels())
                    ).astype(np.float32)
                    if len(node_matrix := node_matrix[node_matrix[:, -1] >= 0]):
                        yield pa.record_batch(
                            {
                                "key": [key],
                                "n_nodes": [len(node_matrix)],
                                "nodes": [node_matrix.tobytes()],
                            }
                        )

    return (
        IntermediateResults(pages.sparkSession, page_count)
        .fit(sample)
        .mapInArrow(build_examples, "key long, n_nodes long, nodes binary")
    )


def _extract_main_texts(pages: list[str], trees: list[Tree]) -> Iterator[str]:
    table = NodeTable([parse(page) for page in pages])
    keep_mask = decode(
        table.parents.tolist(), predict_log_odds(table.features(), trees).tolist()
    )
    blocks = [node.text if keep else "" for node, keep in zip(table.nodes, keep_mask)]
    for start, end in pairwise(table.offsets.tolist()):
        yield " ".join(filter(None, blocks[start:end]))
