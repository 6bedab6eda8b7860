"""List source files and their metadata as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.frames import empty_frame

_COLUMNS = {
    "path": "string",
    "uri": "string",
    "length": "bigint",
    "modified_at": "timestamp",
}


def list_files(
    spark: SparkSession, paths: Sequence[str], file_pattern: str = "*"
) -> DataFrame:
    """Recursively list ``path``, ``uri``, ``length`` and ``modified_at`` of non-empty files without opening them."""
    if not paths:
        return empty_frame(spark, _COLUMNS)
    files_df = spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True, pathGlobFilter=file_pattern
    )
    return files_df.select(
        "path", "_metadata.file_path", "length", "modificationTime"
    ).toDF(*_COLUMNS)
