"""Cluster similar texts from their LSH buckets, verifying every link against the full shingle sets.

Every pair that shares a bucket is accounted for, without materializing the candidate pairs:

1. The minimum id in a bucket is its *pivot*, and all buckets with the same pivot form a *star*. Each star
   is compared in a single task or, if too large, split into *tiles* that each hold the pivot and a slice
   of the other members. This resolves all small stars, and large ones to the extent that they are
   duplicates of a single text.
2. The remaining buckets belong to large stars and still span multiple components, mostly because of
   shared boilerplate. A bound on shingle overlap prunes most of their members, which have too much
   unique content to match another component.
3. The remaining candidates are compared in tiles again, except that a star's largest component is not
   compared with itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, struct

from skyledger.llm.buckets import find_bucket_collisions
from skyledger.llm.ragged import duplicate_mask, run_start_mask
from skyledger.llm.sketches import SimilarityConfig
from skyledger.llm.steps import IntermediateResults
from skyledger.llm.texts import iter_row_blocks
from skyledger.llm.union_find import (
    find_connected_components,
    find_roots,
    with_component,
)
from skyledger.storage.scratch import materialize

TEXTS_PER_TILE = 200

# A text larger than this many bytes counts as multiple texts toward a tile's capacity.
_BYTES_PER_POSITION = 4096
_COLUMNS_PER_BATCH = 8192
_TILES_PER_BATCH = 1000


def cluster_similar_texts(
    sketches: DataFrame,
    row_count: int,
    texts: DataFrame,
    similarity: SimilarityConfig,
    known_links: DataFrame | None = None,
    texts_per_tile: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``id`` and ``component`` (the minimum reachable id) for every text linked to another.

    ``sketches`` has approximately ``row_count`` rows of ``(id, buckets)`` and ``texts`` has rows of
    ``(id, text)``. Both may contain duplicates. ``known_links`` ``(a, b)`` are accepted without verification.
    """
    members = materialize(find_bucket_collisions(sketches, row_count, similarity.bands))
    intermediates = IntermediateResults(
        sketches.sparkSession, max(row_count, members.count())
    )
    pivots = intermediates.lookup(
        members.groupBy("bucket").agg(F.min("id").alias("pivot"))
    )
    members = members.join(pivots, "bucket")
    stars = intermediates.lookup(members.select("pivot", "id").distinct())
    num_positions = expr(
        f"greatest(1L, ceil(octet_length(text) / {_BYTES_PER_POSITION}))"
    )
    texts = intermediates.store(
        texts.join(stars, "id", "left_semi")
        .distinct()
        .withColumn("places", num_positions)
    )

    star_sizes = (
        stars.join(texts, "id")
        .groupBy("pivot")
        .agg(ceil(F.sum("places") / texts_per_tile).alias("slices"))
    )
    large_stars = intermediates.lookup(star_sizes.filter("slices > 1"))
    links = _verify_candidate_links(
        _build_pivot_tiles(stars, large_stars), texts, similarity, intermediates
    )
    components = find_connected_components(
        links if known_links is None else links.unionByName(known_links), intermediates
    )
    if large_stars.isEmpty():
        return components

    large_star_members = members.join(large_stars, "pivot", "left_semi").filter(
        "id != pivot"
    )
    candidates = _filter_multi_group_buckets(
        with_component(large_star_members, components), intermediates
    )
    if candidates.isEmpty():
        return components
    candidates = _filter_multi_group_buckets(
        _prune_candidates(candidates, texts, similarity, intermediates), intermediates
    )
    candidates = intermediates.store(
        candidates.select("pivot", "id", "component")
        .distinct()
        .join(texts.drop("text"), "id")
    )
    if candidates.isEmpty():
        return components
    links = _verify_candidate_links(
        _build_cross_group_tiles(candidates, texts_per_tile, intermediates),
        texts,
        similarity,
        intermediates,
    )
    return find_connected_components(
        links.unionByName(components.toDF("a", "b")), intermediates
    )


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return pairwise intersection sizes as a strictly upper triangular matrix, skipping elements unique to one set."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    order = order[duplicate_mask(values[order])]
    rows = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[order]
    columns = np.cumsum(run_start_mask(values[order])) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    while len(columns):
        end = np.searchsorted(columns, columns[0] + _COLUMNS_PER_BATCH)
        incidence = np.zeros((len(sets), columns[end - 1] - columns[0] + 1), np.float32)
        incidence[rows[:end], columns[:end] - columns[0]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        rows, columns = rows[end:], columns[end:]
    return np.triu(intersection_sizes, 1)


def _build_pivot_tiles(stars: DataFrame, large_stars: DataFrame) -> DataFrame:
    stars_with_slices = stars.join(large_stars, "pivot", "left").fillna({"slices": 1})
    tiles_expr = (
        "if(id = pivot, sequence(0L, slices - 1), array(pmod(xxhash64(id), slices)))"
    )
    return stars_with_slices.selectExpr("pivot", "id", f"explode({tiles_expr}) AS tile")


def _build_cross_group_tiles(
    stars: DataFrame, texts_per_tile: int, intermediates: IntermediateResults
) -> DataFrame:
    """Build a tile grid per star, crossing slices of the members outside its largest component with slices of all members."""
    component_sizes = stars.groupBy("pivot", "component").agg(
        F.sum("places").alias("places")
    )
    grids = component_sizes.groupBy("pivot").agg(
        F.max(struct("places", "component"))["component"].alias("largest"),
        ceil(F.sum("places") / texts_per_tile).alias("width"),
        ceil((F.sum("places") - F.max("places")) / texts_per_tile).alias("height"),
    )
    column_tiles = "transform(sequence(0L, height - 1), y -> y * width + pmod(xxhash64(id), width))"
    row_tiles = "transform(sequence(0L, width - 1), x -> pmod(xxhash64(id), height) * width + x)"
    tiles_expr = f"if(component = largest, {column_tiles}, array_union({column_tiles}, {row_tiles}))"
    return stars.join(intermediates.lookup(grids), "pivot").selectExpr(
        "pivot", "id", f"explode({tiles_expr}) AS tile"
    )


def _filter_multi_group_buckets(
    members: DataFrame, intermediates: IntermediateResults
) -> DataFrame:
    members = intermediates.store(members)
    multi_group_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS mixed"))
        .filter("mixed")
    )
    return members.join(
        intermediates.lookup(multi_group_buckets.select("bucket")),
        "bucket",
        "left_semi",
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    intermediates: IntermediateResults,
) -> DataFrame:
    """Drop members that cannot meet the Jaccard threshold with any member of another component in their bucket.

    Sets x and y meet the threshold t only if they share at least t / (1 + t) * (|x| + |y|) shingles.
    The overlap cannot exceed the number of x's shingles that occur in another component, and |y| is
    bounded below by both t * |x| and the minimum set size in the bucket.
    """

    def compute_shingle_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, block in iter_row_blocks(batches):
            shingle_sets = similarity.shingles(block).as_sets()
            yield rows.select(["id", "component"]).append_column(
                "shingles", shingle_sets.to_arrow()
            )

    candidate_texts = texts.join(
        intermediates.lookup(members.select("id", "component").distinct()), "id"
    )
    shingle_sets = intermediates.store(
        candidate_texts.mapInArrow(
            compute_shingle_sets, "id long, component long, shingles array<long>"
        )
    )
    occurrences = shingle_sets.selectExpr(
        "id",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg(expr("min(component) != max(component) AS common"))
        .filter("common")
    )
    shared_occurrences = occurrences.join(
        intermediates.lookup(shared_shingles.select("shingle")), "shingle", "left_semi"
    )
    shingle_counts = intermediates.lookup(
        shared_occurrences.groupBy("id").agg(
            F.min("size").alias("size"), count("*").alias("shared")
        )
    )

    members_with_counts = members.join(shingle_counts, "id")
    min_sizes = intermediates.lookup(
        members_with_counts.groupBy("bucket").agg(F.min("size").alias("least"))
    )
    numerator, denominator = similarity.ratio()
    overlap_filter = f"shared * {denominator} >= size * {numerator} AND shared * {numerator + denominator} >= (size + least) * {numerator}"
    return (
        members_with_counts.join(min_sizes, "bucket")
        .filter(overlap_filter)
        .select(members.columns)
    )


def _verify_candidate_links(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    intermediates: IntermediateResults,
) -> DataFrame:
    """Return links ``(a, b)`` connecting the similar texts in each tile, with no more links than texts per tile."""
    numerator, denominator = similarity.ratio()

    def iter_tile_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for rows, block in iter_row_blocks(batches):
            columns = (
                rows[name].to_numpy().tolist() for name in ("pivot", "tile", "id")
            )
            yield from zip(*columns, similarity.shingles(block).as_sets().rows())

    def find_tile_links(tile: Iterable[tuple]) -> np.ndarray:
        _, _, ids, shingle_sets = zip(*tile)
        intersection_sizes = compute_intersection_sizes(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        pairs = np.array(ids)[
            np.argwhere(
                intersection_sizes * (numerator + denominator)
                >= np.maximum(sizes + sizes[:, None], 1) * numerator
            )
        ]
        return np.column_stack(find_roots(*pairs.T)) if len(pairs) > len(ids) else pairs

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile_links = (
            find_tile_links(tile)
            for _, tile in groupby(iter_tile_members(batches), itemgetter(0, 1))
        )
        for _, chunk in groupby(
            enumerate(tile_links), lambda item: item[0] // _TILES_PER_BATCH
        ):
            yield pa.record_batch(
                list(np.concatenate([links for _, links in chunk]).T), ["a", "b"]
            )

    tile_texts = tiles.join(texts, "id").select("pivot", "tile", "id", "text")
    partitioned = tile_texts.repartition("pivot", "tile").sortWithinPartitions(
        "pivot", "tile"
    )
    return intermediates.fit(partitioned).mapInArrow(verify_partition, "a long, b long")
