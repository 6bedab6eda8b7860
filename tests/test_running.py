"""Test Spark session configuration, concurrent steps and load progress tracking."""

from __future__ import annotations

import time

import pytest

from skyledger.plans.progress import load_pending_deliveries
from skyledger.session import run_concurrently
from tests.builders import SimulatedCrash, make_df


def test_session_forces_skew_join_optimization(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed_steps = []

    def fail() -> None:
        raise SimulatedCrash

    def write_slowly() -> None:
        time.sleep(0.2)
        completed_steps.append("slow")

    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, fail, write_slowly)
    assert completed_steps == ["slow"]


def test_modified_delivery_is_reloaded_regardless_of_age(spark, warehouse):
    file_sizes, batches = dict.fromkeys(range(1901, 2001), 1), []

    def run_load() -> list[int]:
        files = (
            (str(year), f"{year}.gz", size, 0) for year, size in file_sizes.items()
        )
        listing_df = make_df(
            spark,
            files,
            delivery="string",
            path="string",
            length="long",
            modified_at="long",
        )
        return load_pending_deliveries(
            warehouse.journal,
            "years",
            sorted(file_sizes),
            listing_df,
            batches.append,
            per_batch=60,
        )

    assert run_load() == sorted(file_sizes)
    assert list(map(len, batches)) == [60, 40]
    file_sizes |= {1900: 1, 1901: 2, 2000: 2}
    assert run_load() == [1900, 1901, 2000]
    assert run_load() == []
