"""Resample documents so that sources match their target weights, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.steps import unique_column_name
from skyledger.operators.frames import is_broadcastable, broadcast_if_few_rows
from skyledger.storage.scratch import materialize

_UNIFORM_BITS = 53

# Any source outside the largest 10,000 accounts for less than 0.01% of the corpus.
_MAX_BROADCAST_SOURCES = 10_000


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace (space and U+0009 to U+000D). Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` (e.g. tokens or words) per ``source`` as ``source_size``. Null counts as its own source."""
    return materialize(
        docs.groupBy("source").agg(coalesce(F.sum(size), lit(0)).alias("source_size"))
    )


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column, using ``default`` for sources missing from ``weights``."""
    weight = lit(float(default))
    for source, source_weight in weights.items():
        weight = when(col("source").eqNullSafe(source), float(source_weight)).otherwise(
            weight
        )
    return sources.withColumn("weight", weight)


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    # Sources can be as numerous as web domains, so rank them within range partitions instead of a global window.
    # Only the partition counts (one row per shuffle partition) go through a single task and are broadcast.
    sort_order = asc_nulls_last("source")
    partitioned = materialize(
        sources.repartitionByRange(sort_order).withColumn("range", spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", preceding_count.alias("start"))
    )
    source_index = (
        col("start")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    weight = get(
        array(*(lit(float(weight)) for weight in weights)),
        (source_index % len(weights)).cast("int"),
    )
    return (
        partitioned.join(broadcast(partition_offsets), "range")
        .withColumn("weight", weight)
        .drop("range", "start")
    )


def plan_mix(
    sources: DataFrame, scale: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add each weighted source's ``target`` size and sampling ``rate`` (target divided by source size).

    A budget of ``scale`` times the total size is allocated in proportion to ``weight``. Rates are capped
    at ``max_rate``; the excess is redistributed by weight among the other sources, or dropped if all are
    capped. A source with zero size or without a positive weight gets a target and rate of 0.
    """
    if scale < 0 or max_rate <= 0:
        raise ValueError("scale must not be negative and max_rate must be positive")
    sources = materialize(sources)
    weight = greatest("weight", lit(0.0))
    max_target = col("source_size") * float(max_rate)

    # Water-filling: raise the target per unit of weight until no additional source reaches its cap.
    target_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * target_per_weight >= max_target
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(scale)
            - F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            break
        target_per_weight = max(target_per_weight, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count

    plan = sources.withColumn("target", least(weight * target_per_weight, max_target))
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_rate))
    )
    return plan.withColumn("rate", rate)


def with_plan(docs: DataFrame, plan: DataFrame, plan_col: str) -> DataFrame:
    """Join on ``source`` and add the matching plan row as a struct. Rows with no match are dropped.

    If the plan is too large to broadcast, its largest sources are still broadcast to avoid shuffling hot keys.
    """
    plan_rows = plan.select(struct("*").alias(plan_col))
    join_condition = col("source").eqNullSafe(col(plan_col)["source"])
    if is_broadcastable(plan_rows):
        return docs.join(broadcast(plan_rows), join_condition)
    top_sources = broadcast_if_few_rows(
        materialize(
            plan_rows.orderBy(col(plan_col)["source_size"].desc()).limit(
                _MAX_BROADCAST_SOURCES
            )
        )
    )
    return docs.join(top_sources, join_condition).union(
        docs.join(top_sources, join_condition, "left_anti").join(
            plan_rows, join_condition
        )
    )


def resample_sources(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once more with probability ``rate - floor(rate)``.

    Sampling uses a hash of the seed and ``doc_id``, so it is deterministic regardless of partitioning.
    Rows sharing a ``doc_id`` (including null) are not deduplicated and get the same random value.
    Null, empty and long texts are all sampled at their source's rate. Empty input gives empty output.
    """
    plan_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    rate = col(plan_col)["rate"]
    doc_hash = xxhash64(lit(seed), col("doc_id").cast("long"))
    uniform_sample = (
        shiftrightunsigned(doc_hash, 64 - _UNIFORM_BITS) / 2.0**_UNIFORM_BITS
    )
    num_copies = floor(rate) + (uniform_sample < rate - floor(rate)).cast("long")
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies - 1))
    return (
        with_plan(docs, plan, plan_col)
        .withColumn(copy_col, explode(copy_indices))
        .drop(plan_col, copy_col)
    )
