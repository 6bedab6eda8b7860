"""Spark session setup and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults do not affect results and can be overridden with spark-submit.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # For joins without a hint, adaptive query execution broadcasts a side that is small enough at
    # runtime, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Measurements compress to a few bytes per row, so thresholds based on file size are set low.
    "spark.sql.autoBroadcastJoinThreshold": "2m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. On a cluster, omit ``master`` and let spark-submit set it."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={**_STARTUP_SETTINGS, **(overrides or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in _PREFERRED_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (overrides or {}):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results in order. Steps must write to separate locations.

    All steps finish before the first exception is raised, so no writes continue in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
