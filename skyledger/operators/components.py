"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from skyledger.storage.scratch import materialize


def with_connected_component(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add a ``component`` label that two rows share if and only if a path connects their ``node_col`` values.

    ``edges`` has the columns ``a`` and ``b``; direction, duplicates and self-loops are ignored. In each
    iteration, every node takes the label of its top-ranked neighbour or keeps its own, and nodes with
    the same label are merged. Ranks are random, so even a long path shrinks by a constant factor.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_build_node_mapping(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        )

    df = df.withColumn("component", col(node_col))
    if not mappings:
        return df
    composed_mapping = mappings.pop()
    for previous_mapping in reversed(mappings):
        composed_mapping = _relabel_nodes(
            previous_mapping, "new_name", composed_mapping
        )
    return _relabel_nodes(df, "component", composed_mapping)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _build_node_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-rank node among itself and its neighbours.

    The first iteration ranks nodes by id, so a star centred on its smallest node contracts in one step.
    """
    rank_expr = f"xxhash64(choice, {seed})" if seed else "choice"
    candidates = edges.selectExpr(
        "stack(4, a, a, a, b, b, a, b, b) AS (old_name, choice)"
    )
    return candidates.groupBy("old_name").agg(
        expr(f"min_by(choice, {rank_expr}) AS new_name")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.selectExpr(f"old_name AS {column}", "new_name AS renamed")
    return (
        df.join(labels, column, "left")
        .withColumn(column, coalesce("renamed", column))
        .drop("renamed")
    )
