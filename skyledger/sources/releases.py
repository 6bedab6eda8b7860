"""Read and write text files that the source periodically republishes in full.

A path is either a single file, treated as one release dated by its modification time, or a folder
with one ``modified_at=<time>`` partition per release.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from skyledger.operators.frames import to_ddl, empty_frame
from skyledger.session import run_concurrently
from skyledger.storage.files import FileSystemClient, resolve_child_path
from skyledger.storage.journal import Journal

_COLUMNS = {"line": "string", "modified_at": "timestamp_ntz"}
_FOLDER_PREFIX = "modified_at="
_NEVER_COPIED_AT = datetime(1900, 1, 1)


def list_release_times(spark: SparkSession, path: str) -> list[datetime]:
    """Return the release timestamps in ascending order, using only file system metadata."""
    fs = FileSystemClient(spark)
    if fs.is_file(path):
        return [fs.modified_at(path)]
    partition_dirs = (
        name for name in fs.names(path) if name.startswith(_FOLDER_PREFIX)
    )
    return sorted(
        datetime.fromisoformat(unquote(name.removeprefix(_FOLDER_PREFIX)))
        for name in partition_dirs
    )


def read_releases(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` from all releases with its release's ``modified_at`` timestamp."""
    times = list_release_times(spark, path)
    if not times:
        return empty_frame(spark, _COLUMNS)
    reader = spark.read.option("lineSep", "\n")
    if FileSystemClient(spark).is_file(path):
        return reader.text(path).select(
            col("value").alias("line"),
            _timestamp_literal(times[0]).alias("modified_at"),
        )
    return reader.schema(to_ddl(_COLUMNS)).text(path)


def write_releases(lines: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    lines.select(*_COLUMNS).write.mode(mode).partitionBy("modified_at").text(folder)


class LocalMirror:
    """A mirror of source files that fetches a file only when its source has a newer version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._times = Journal(FileSystemClient(spark), f"{folder}/_times")

    def path(self, name: str) -> str:
        return resolve_child_path(self._folder, name)

    def time_of(self, name: str) -> datetime:
        timestamp = self._times.get(name)
        return datetime.fromisoformat(timestamp) if timestamp else _NEVER_COPIED_AT

    def set_time(self, name: str, modified_at: datetime) -> None:
        self._times.put(name, modified_at)

    def refresh(self, sources: Mapping[str, str]) -> list[str]:
        """Sync the mirror from a mapping of names to source paths and return the names that were updated."""
        results = run_concurrently(
            self._spark,
            *(partial(self._fetch, name, path) for name, path in sources.items()),
        )
        return [name for name, was_updated in zip(sources, results) if was_updated]

    def _fetch(self, name: str, source_path: str) -> bool:
        latest_time = max(
            list_release_times(self._spark, source_path), default=_NEVER_COPIED_AT
        )
        if latest_time <= self.time_of(name):
            return False
        df = read_releases(self._spark, source_path).filter(
            col("modified_at") == _timestamp_literal(latest_time)
        )
        write_releases(df, self.path(name), mode="overwrite")
        self.set_time(name, latest_time)
        return True


def _timestamp_literal(timestamp: datetime) -> Column:
    return expr(f"TIMESTAMP_NTZ '{timestamp}'")
