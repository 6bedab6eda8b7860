"""Histogram-based gradient boosting with Newton steps for a bounded sample (Chen and Guestrin, KDD 2016).

Spark's built-in GBT launches a job for each level of each tree, which is mostly overhead on a small sample,
and its models cannot be applied inside the task that parses a page.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BINS = 48
_L2 = 3.0

# Approximate sample size per tree. Rows are sampled in proportion to their error, with inverse-probability weights.
_ROWS_PER_TREE = 20_000


class Tree(NamedTuple):
    """A complete binary tree in heap order. A row goes right if its feature exceeds the threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, count: int, depth: int, step_size: float
) -> list[Tree]:
    """Fit trees whose outputs sum to the log-odds of label 1. Deterministic for the same rows in the same order."""
    bin_edges = np.quantile(rows, np.linspace(0, 1, _BINS), axis=0, method="lower").T
    bin_edges[:, -1] = np.inf
    bins = np.column_stack(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, rows.T)
        ]
    )
    rng = np.random.default_rng(0)
    margins = np.zeros(len(rows))
    trees = []
    for _ in range(count):
        probs = np.exp(-np.logaddexp(0, -margins))
        errors = probs - labels
        sample_rates = np.minimum(
            np.abs(errors) * _ROWS_PER_TREE / (np.abs(errors).sum() + 1e-12), 1
        )
        is_sampled = rng.random(len(rows)) < sample_rates
        gradients, hessians = (
            values[is_sampled] / sample_rates[is_sampled]
            for values in (errors, probs * (1 - probs))
        )
        features, split_bins, leaves = _grow_tree(
            bins[is_sampled], gradients, hessians, depth
        )
        trees.append(
            Tree(features, bin_edges[features, split_bins], step_size * leaves)
        )
        margins += predict_log_odds(rows, trees[-1:])
    return trees


def predict_log_odds(rows: np.ndarray, trees: list[Tree]) -> np.ndarray:
    flat_values = rows.ravel()
    row_offsets = np.arange(len(rows)) * rows.shape[1]
    log_odds = np.zeros(len(rows))
    for features, thresholds, leaves in trees:
        node_ids = np.zeros(len(rows), int)
        for _ in range(len(features).bit_length()):
            node_ids = (
                2 * node_ids
                + 1
                + (flat_values[row_offsets + features[node_ids]] > thresholds[node_ids])
            )
        log_odds += leaves[node_ids - len(features)]
    return log_odds


def _grow_tree(
    bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow a tree level by level, splitting each node on the feature and bin with the highest gain."""
    num_features = bins.shape[1]
    flat_bins = bins + np.arange(num_features) * _BINS
    weights = np.repeat(gradients, num_features), np.repeat(hessians, num_features)
    node_ids, splits = np.zeros(len(bins), int), []
    for level in range(depth):
        hist_indices = (flat_bins + node_ids[:, None] * (num_features * _BINS)).ravel()
        g, h = (
            np.bincount(hist_indices, w, num_features * _BINS << level)
            .reshape(-1, num_features, _BINS)
            .cumsum(2)
            for w in weights
        )
        gains = g**2 / (h + _L2) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + _L2)
        splits.append(np.divmod(gains.reshape(1 << level, -1).argmax(axis=1), _BINS))
        features, split_bins = splits[-1]
        node_ids = 2 * node_ids + (
            bins[np.arange(len(bins)), features[node_ids]] > split_bins[node_ids]
        )
    leaves = -np.bincount(node_ids, gradients, 1 << depth) / (
        np.bincount(node_ids, hessians, 1 << depth) + _L2
    )
    return *np.concatenate(splits, axis=1), leaves
