"""Test the generic operators against brute-force results on skewed keys and dense spatial clusters."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.analytics.identity import cluster_stations
from skyledger.operators.components import with_connected_component
from skyledger.operators.groups import (
    group_distinct_count,
    group_min,
    group_count,
    with_group_aggregates,
)
from skyledger.operators.keys import (
    classify_upserts,
    first_per_key,
    nulls_last,
    assign_surrogate_keys,
)
from skyledger.operators.median import aggregate_with_median
from skyledger.operators.runs import label_runs
from tests.builders import make_df, rows_of

POSITION_COLUMNS = {"latitude": "double", "longitude": "double"}


def haversine(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    hav = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(hav)))


def generate_skewed_positions(
    rng: Random, count: int, spread: float
) -> list[tuple[float, float]]:
    """Generate coordinate clusters of varying density, covering the antimeridian, a pole and identical points."""
    clusters = [
        (52.5, 13.4, spread),
        (52.5, 13.4, spread / 100),
        (0, 180, spread),
        (90, 0, spread),
        (52.6, 13.5, 0),
    ]
    positions = []
    for latitude, longitude, stddev in rng.choices(clusters, k=count):
        lon_offset = rng.uniform(-180, 180) if latitude == 90 else rng.gauss(0, stddev)
        positions.append(
            (
                min(90, latitude + rng.gauss(0, stddev)),
                (longitude + lon_offset + 180) % 360 - 180,
            )
        )
    return positions


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def pairs_to_groups(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("n_partitions", [1, 5])
def test_first_per_key_does_not_depend_on_partitioning(spark, n_partitions):
    rows = [
        ("a", None, "x"),
        ("a", 2, None),
        ("a", 2, "y"),
        ("a", 3, None),
        ("b", None, "z"),
        (None, 1, "n"),
    ]
    batch_df = make_df(
        spark, rows, key="string", time="int", flag="string"
    ).repartition(n_partitions)
    deduplicated_df = first_per_key(batch_df, ["key"], [nulls_last("time"), "flag"])
    assert rows_of(deduplicated_df) == [
        (None, 1, "n"),
        ("a", 2, None),
        ("b", None, "z"),
    ]


def test_classify_upserts_changes_only_update_columns_for_existing_keys(spark):
    columns = {"key": "int", "kept": "string", "value": "int"}
    existing_df = make_df(
        spark, [(1, None, 5), (2, "old", None), (3, None, None)], **columns
    )
    batch_df = make_df(
        spark,
        [(1, "new", None), (2, "new", None), (3, "new", 1), (4, "new", None)],
        **columns,
    )
    assert rows_of(classify_upserts(batch_df, existing_df, ["key"], ["value"])) == [
        (1, None, None, 5, "updated"),
        (2, "old", None, None, "unchanged"),
        (3, None, 1, None, "updated"),
        (4, "new", None, None, "inserted"),
    ]


def test_surrogate_keys_are_unique_deterministic_and_nearly_dense(spark):
    results = [
        rows_of(
            assign_surrogate_keys(
                spark.range(0, 50_000, 1, n_partitions), "number", above=10
            )
        )
        for n_partitions in (1, 7)
    ]
    surrogate_keys = {key for _, key in results[0]}
    assert results[0] == results[1]
    assert len(surrogate_keys) == 50_000
    assert 10 < min(surrogate_keys) and max(surrogate_keys) < 100_000


def test_group_aggregates_are_added_to_every_row_of_skewed_group(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id < 2998, -1, id) AS team", "id % 3 AS kind"
    )
    aggregates = {
        "first": group_min("id"),
        "size": group_count(),
        "kinds": group_distinct_count("kind"),
    }
    result_df = with_group_aggregates(df, ["team"], "id", **aggregates)
    assert rows_of(result_df, "id", *aggregates) == [
        (i, 0, 2998, 3) if i < 2998 else (i, i, 1, 1) for i in range(3000)
    ]


def test_label_runs_splits_on_gap_or_value_change(spark):
    rows = [
        ("s", position, value)
        for position, value in [(1, None), (3, None), (6, None), (7, 1), (8, 1)]
    ]
    series_df = make_df(spark, rows, name="string", position="int", value="int")
    runs_df = label_runs(
        series_df, ["name"], "position", constant=["value"], max_step=2
    )
    assert rows_of(runs_df, "position", "run") == [
        (1, 1),
        (3, 1),
        (6, 6),
        (7, 7),
        (8, 7),
    ]


@pytest.mark.parametrize("few_large_groups", [True, False])
def test_median_is_exact_for_groups_far_above_size_limit(
    spark, monkeypatch, few_large_groups
):
    monkeypatch.setattr(
        "skyledger.operators.groups.is_small", lambda bounds: few_large_groups
    )
    df = spark.range(400_003).selectExpr(
        "if(id < 400000, id % 5, id) AS team",
        """CASE id % 5 WHEN 0 THEN hash(id) / 7
                       WHEN 1 THEN id % 2
                       WHEN 2 THEN if(id < 200000, 0, id)
                       WHEN 3 THEN if(id = 3, NULL, exp(hash(id) / 1e8))
                       ELSE 42 END AS value""",
    )
    groups = df.toPandas().dropna().groupby("team")["value"]
    expected = [
        (key, len(group), max(group), statistics.median(group)) for key, group in groups
    ]
    result_df = aggregate_with_median(
        df, ["team"], "value", F.count("value"), F.max("value"), group_limit=1024
    )
    assert rows_of(result_df) == expected


def test_connected_components_handle_long_chains_and_large_stars(spark):
    rng = Random(3)
    edges = [(i, i + 1) for i in range(1000)]
    edges += [(2999, i) for i in range(2000, 3000)]
    edges += [
        (rng.randrange(3000, 4000), rng.randrange(3000, 4000)) for _ in range(500)
    ]
    components_df = with_connected_component(
        spark.range(4000), "id", make_df(spark, edges * 2, a="long", b="long")
    )
    assert pairs_to_groups(
        rows_of(components_df, "id", "component")
    ) == find_connected_components(range(4000), edges)


def test_station_clustering_matches_brute_force_in_dense_areas(spark):
    positions = generate_skewed_positions(Random(5), 900, 0.04)
    edges = [
        (i, j)
        for i, a in enumerate(positions)
        for j, b in enumerate(positions[:i])
        if haversine(a, b) <= 1
    ]
    rows = ((f"{i:03}", "noaa", *position) for i, position in enumerate(positions))
    sites_df = cluster_stations(
        make_df(spark, rows, station_id="string", source="string", **POSITION_COLUMNS)
    )
    assert pairs_to_groups(
        rows_of(sites_df, "int(station_id)", "site_id")
    ) == find_connected_components(range(900), edges)
