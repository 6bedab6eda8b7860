"""Run every snapshot query on realistic, edge-case and empty data, comparing with reference SQL where available."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from skyledger.catalog import discover_queries
from skyledger.crosscheck import has_sql, read_query_sql
from tests.comparison import assert_matches_sql
from tests.odd_snapshot import generate_edge_case_tables, write_snapshot

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def snapshots(data_dir, tmp_path_factory) -> dict[str, str]:
    return {
        "realistic": str(data_dir / "sf0.001"),
        "awkward": write_snapshot(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_snapshot(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, snapshots):
    """Run the selected test cases concurrently, since a single query on small data leaves most cores idle."""

    def check_query(name: str, snapshot: str) -> None:
        query = QUERIES[name]
        snapshot_dir = snapshots[snapshot]
        result_df = query(spark, snapshot_dir)
        if has_sql(query):
            assert_matches_sql(result_df, snapshot_dir, read_query_sql(query))
        else:
            result_df.collect()

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["snapshot"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(outcomes: dict[tuple[str, str], Future], name, snapshot):
    outcomes[name, snapshot].result()
