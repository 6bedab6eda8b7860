"""Distributed union-find: each task unions its local edges, and only the roots go on to the next iteration."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from skyledger.llm.steps import IntermediateResults, coalesce_batches

_LINKS_PER_FOREST = 1_000_000


def find_connected_components(
    edges: DataFrame,
    intermediates: IntermediateResults,
    links_per_forest: int = _LINKS_PER_FOREST,
) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every node in the edges ``(a, b)``.

    Edge direction, duplicates and self-loops do not matter. A task builds each forest from at most about
    ``links_per_forest`` edges. A node that appears in several forests connects their roots, and these
    root-to-root edges form the contracted graph for the next iteration.
    """
    label_history = []
    while True:
        forests = intermediates.store(
            _build_forests(
                edges, intermediates, links_per_forest, seed=len(label_history)
            )
        )
        label_history.append(
            intermediates.lookup(
                forests.groupBy("id").agg(F.min("root").alias("component"))
            )
        )
        root_edges = forests.join(label_history[-1], "id").filter("root != component")
        edges = intermediates.store(
            root_edges.selectExpr("root AS a", "component AS b").distinct()
        )
        if edges.isEmpty():
            break
    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        labels = with_component(
            previous_labels.toDF("member", "id"), labels
        ).selectExpr("member AS id", "component")
    return intermediates.lookup(labels) if label_history else labels


def with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``. An id without edges is its own component."""
    return df.join(labels, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge list and their roots, using union by smaller root and path compression."""
    nodes, endpoint_indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    src, dst = np.split(endpoint_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _build_forests(
    edges: DataFrame,
    intermediates: IntermediateResults,
    links_per_forest: int,
    seed: int,
) -> DataFrame:
    """Build local forests after partitioning edges by the endpoint with the lower random rank.

    With random ranks, even a path graph shrinks by a third per iteration. Rebalancing splits the edges
    of a high-degree node across several tasks, which only costs an extra iteration.
    """

    def build_partition_forests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, links_per_forest):
            yield pa.record_batch(
                list(find_roots(batch["a"].to_numpy(), batch["b"].to_numpy())),
                ["id", "root"],
            )

    ranked_edges = edges.selectExpr(
        "a", "b", f"least(xxhash64(a, {seed}), xxhash64(b, {seed})) AS rank"
    )
    partitioned_edges = ranked_edges.hint("rebalance", "rank").sortWithinPartitions(
        "rank"
    )
    return intermediates.fit(partitioned_edges).mapInArrow(
        build_partition_forests, "id long, root long"
    )
