"""Toxicity classifier: FTRL-proximal logistic regression (McMahan et al., KDD 2013) on hashed n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, expr, lit, pmod, xxhash64

from skyledger.llm.ragged import RaggedArray, find, mix64, lengths_to_offsets
from skyledger.llm.steps import IntermediateResults, materialize_numeric_lookup
from skyledger.llm.texts import (
    to_code_points,
    tokenize_alphanumeric,
    iter_row_blocks,
    iter_text_blocks,
    text_or_empty,
)
from skyledger.storage.scratch import materialize

THRESHOLD = 0.3

# Distances between the two words of a pair. Offset 1 gives bigrams; larger offsets share one skip-gram feature type.
_SKIP_GRAM_OFFSETS = (1, 2, 3)
_FILTER_BITS = 22
_MODEL_SCHEMA = "features array<long>, weights array<double>, bias double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the labelled rows, which are sampled by ``doc_id`` hash.

    A feature must occur in at least two toxic examples. Only the ``max_features`` most frequent are selected,
    which also caps the model size. The per-feature learning rate is
    ``alpha / (beta + sqrt(sum of squared gradients))``. A feature's value is its log-count ratio between the
    two classes (Wang and Manning, ACL 2012), shrunk by ``doubt`` standard errors so that the many noisy
    features of a long text do not outweigh a single insult.
    """

    max_examples: int = 40_000
    max_features: int = 1 << 17
    examples_per_shard: int = 4_000
    bytes_per_shard: int = 32 << 20
    epochs: int = 8
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.01
    doubt: float = 2.0


class ToxicityModel(NamedTuple):
    """Sparse linear model. ``features`` holds the sorted hashes of the features with non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full texts in ``docs``, using ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    In each epoch, every shard of examples runs FTRL from the shared state and the updates are averaged.
    Labels containing nulls are ignored, identical texts are deduplicated, and conflicting labels resolve to
    toxic. With no examples every text scores 0.01; with a single class, it scores close to the class prior.
    """
    examples_df = materialize(
        _sample_training_examples(docs, labels, config.max_examples)
    )
    num_examples, num_toxic, total_bytes = examples_df.selectExpr(
        "count(*)", "count_if(toxic = 1)", "sum(octet_length(text))"
    ).first()
    prior = math.log((num_toxic + 0.01) / (num_examples - num_toxic + 0.99))

    occurrences_df = examples_df.filter("toxic = 1").mapInArrow(
        _distinct_features, "feature long"
    )
    frequent_df = (
        occurrences_df.groupBy("feature")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), "feature")
    )
    selected_features = np.sort(
        frequent_df.limit(config.max_features)
        .toArrow()["feature"]
        .to_numpy()
        .view(np.uint64)
    )

    num_shards = math.ceil(
        max(
            1,
            num_examples / config.examples_per_shard,
            (total_bytes or 0) / config.bytes_per_shard,
        )
    )
    encoded_df = materialize(_encode_shards(examples_df, selected_features, num_shards))
    values = _compute_feature_values(
        encoded_df,
        len(selected_features),
        (num_examples - num_toxic, num_toxic),
        config.doubt,
    )
    z, n = np.zeros((2, len(values)))
    for epoch in range(config.epochs if len(selected_features) else 0):
        updates = _train_epoch(encoded_df, values, z, n, prior, config, epoch)
        indices = updates["place"].to_numpy()
        z[indices] += updates["z"].to_numpy() / num_shards
        n[indices] += updates["n"].to_numpy() / num_shards
    weights = _compute_ftrl_weights(z, n, config) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        selected_features[nonzero], weights[nonzero], prior + float(weights[-1])
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null and empty texts are scored on the bias alone."""

    @arrow_udf("double")
    def toxicity_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = _FeatureIndex(model.features)
        for texts in batches:
            margins = [np.zeros(0)]
            for block in iter_text_blocks(texts):
                matches = lookup.places(block)
                margins.append(
                    np.bincount(
                        matches.owners(), model.weights[matches.values], len(block)
                    )
                )
            yield pa.array(_sigmoid(np.concatenate(margins) + model.bias))

    return toxicity_score(text_or_empty(text))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores below the threshold. Rows are scored independently, so duplicates remain."""
    return docs.filter(toxicity("text", model) < threshold)


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model as Parquet. The path must not already exist."""
    row = {
        "features": [model.features.view(np.int64)],
        "weights": [model.weights],
        "bias": [model.bias],
    }
    spark.createDataFrame(pa.table(row), _MODEL_SCHEMA).write.parquet(path)


def load_toxicity_model(spark: SparkSession, path: str) -> ToxicityModel:
    features, weights, bias = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
    return ToxicityModel(
        np.array(features, np.int64).view(np.uint64), np.array(weights, float), bias
    )


def extract_hashed_features(texts: list[str]) -> RaggedArray:
    """Hash each word and its pairs with the next three words, padding with the unigram past the end of a text."""
    words = tokenize_alphanumeric(to_code_points(texts)).hashes
    row_ids = words.owners()
    features = np.repeat(words.values[:, None], 1 + len(_SKIP_GRAM_OFFSETS), axis=1)
    for column, gap in enumerate(_SKIP_GRAM_OFFSETS, 1):
        pairs = mix64(words.values[:-gap] + min(gap, 2)) + words.values[gap:]
        np.copyto(features[:-gap, column], pairs, where=row_ids[:-gap] == row_ids[gap:])
    return RaggedArray(features.ravel(), words.offsets * features.shape[1])


class _FeatureIndex:
    """Looks up known features in texts. A prefilter on the leading hash bits avoids most searches."""

    def __init__(self, known_features: np.ndarray) -> None:
        self._known = known_features
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[known_features >> 64 - _FILTER_BITS] = True

    def places(self, texts: list[str]) -> RaggedArray:
        features = extract_hashed_features(texts)
        prefixes = (features.values >> 64 - _FILTER_BITS).view(np.int64)
        features = features.keep_values(self._possible[prefixes]).as_sets()
        indices = find(self._known, features.values)
        return RaggedArray(indices, features.offsets).keep_values(indices >= 0)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels_df = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(int(toxic) != 0) AS toxic"
    ).dropna()
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = materialize_numeric_lookup(
        doc_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(limit)
    )
    labelled_df = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        sample_df, "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
    return (
        IntermediateResults(docs.sparkSession, limit)
        .fit(deduplicated_df)
        .withColumn("key", xxhash64("text"))
    )


def _distinct_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, block in iter_row_blocks(batches):
        yield pa.record_batch(
            [extract_hashed_features(block).as_sets().values.view(np.int64)],
            ["feature"],
        )


def _encode_shards(
    examples_df: DataFrame, selected_features: np.ndarray, num_shards: int
) -> DataFrame:
    """Encode each shard as one row to avoid shuffling examples every epoch. ``places`` holds packed feature indices."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _FeatureIndex(selected_features)
        parts = []
        for rows, block in iter_row_blocks(batches):
            matches = lookup.places(block)
            parts.append(
                (
                    rows["key"].to_pylist(),
                    rows["toxic"].to_pylist(),
                    matches.lengths(),
                    np.int32(matches.values),
                )
            )
        if parts:
            keys, labels, lengths, indices = map(np.concatenate, zip(*parts))
            yield pa.record_batch(
                {
                    "key": [keys],
                    "toxic": [labels],
                    "length": [lengths],
                    "places": [indices.tobytes()],
                }
            )

    partitioned_df = examples_df.repartitionById(
        num_shards, pmod("key", lit(num_shards)).cast("int")
    )
    return partitioned_df.mapInArrow(
        encode_partition,
        "key array<long>, toxic array<long>, length array<long>, places binary",
    )


def _compute_feature_values(
    encoded_df: DataFrame,
    num_features: int,
    class_sizes: tuple[int, int],
    shrinkage: float,
) -> np.ndarray:
    """Return each selected feature's absolute log-count ratio after shrinkage, followed by 1 for the bias."""

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            labels = np.repeat(shard["toxic"], shard["length"])
            cells, counts = np.unique(
                labels * num_features + np.frombuffer(shard["places"], np.int32),
                return_counts=True,
            )
            yield pa.record_batch({"cell": cells, "uses": counts})

    totals = (
        encoded_df.mapInArrow(count_features, "cell long, uses long")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    counts = (
        np.bincount(
            totals[0].to_numpy(), totals[1].to_numpy(), 2 * num_features
        ).reshape(2, num_features)
        + 0.5
    )
    log_clean, log_toxic = np.log(counts / (np.array(class_sizes)[:, None] + 0.5))
    return np.append(
        np.maximum(
            abs(log_toxic - log_clean) - shrinkage * np.sqrt((1 / counts).sum(axis=0)),
            0,
        ),
        1,
    )


def _train_epoch(
    encoded_df: DataFrame,
    values: np.ndarray,
    z: np.ndarray,
    n: np.ndarray,
    prior: float,
    config: TrainingConfig,
    seed: int,
) -> pa.Table:
    """Return one epoch's updates to ``z`` (adjusted gradients) and ``n`` (squared gradients), summed over shards."""

    def train_shard(shard: dict) -> pa.RecordBatch:
        local_z, local_n = z.copy(), n.copy()
        examples = RaggedArray(
            np.frombuffer(shard["places"], np.int32),
            lengths_to_offsets(shard["length"]),
        ).rows()
        for row in np.argsort(
            mix64(np.array(shard["key"]).view(np.uint64) + seed)
        ).tolist():
            indices = np.append(examples[row], len(z) - 1)
            grad_sq_sums = local_n[indices]
            inputs = values[indices]
            weights = _compute_ftrl_weights(local_z[indices], grad_sq_sums, config)
            gradient = (
                _sigmoid(prior + (weights * inputs).sum()) - shard["toxic"][row]
            ) * inputs
            sigma = (
                np.sqrt(grad_sq_sums + gradient**2) - np.sqrt(grad_sq_sums)
            ) / config.alpha
            local_z[indices] += gradient - sigma * weights
            local_n[indices] = grad_sq_sums + gradient**2
        changed = np.flatnonzero(local_z != z)
        return pa.record_batch(
            {"place": changed, "z": (local_z - z)[changed], "n": (local_n - n)[changed]}
        )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (train_shard(shard) for batch in batches for shard in batch.to_pylist())

    # Sum in fixed point so the result is independent of task completion order and training is deterministic.
    totals = (expr(f"sum(bigint({name} * 1e9)) / 1e9 AS {name}") for name in ("z", "n"))
    return (
        encoded_df.mapInArrow(train_partition, "place long, z double, n double")
        .groupBy("place")
        .agg(*totals)
        .toArrow()
    )


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute weights with the closed-form proximal step. The last coordinate is the bias, which has no L1 penalty."""
    shrunk_z = z - np.clip(z, -config.l1, config.l1)
    shrunk_z[-1] = z[-1]
    return -shrunk_z / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
