"""Completeness checks that reconcile source line counts with staged row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count

from skyledger.quality.expectations import enforce


def compare_counts(
    lines: DataFrame, staged: DataFrame, file: Sequence[str], header: bool = False
) -> DataFrame:
    """Count lines and staged rows independently per ``file`` key. With ``header``, exclude one line per file."""
    line_counts = lines.groupBy(*file).agg((count("*") - int(header)).alias("n_lines"))
    staged_counts = staged.groupBy(*file).agg(count("*").alias("n_staged"))
    counts = line_counts.join(staged_counts, list(file), "full").fillna(
        0, ["n_lines", "n_staged"]
    )
    return counts.selectExpr(
        "*", "n_lines - n_staged AS n_missing", "n_lines = n_staged AS file_complete"
    )


def check_counts(
    lines: DataFrame, staged: DataFrame, file: Sequence[str], strict: bool
) -> None:
    """Raise or warn if any file's line count differs from its staged row count, reporting both counts."""
    enforce(
        compare_counts(lines, staged, file),
        "completeness check",
        strict,
        passed="file_complete",
    )


def aggregate_counts_by_folder(counts: DataFrame, folder: str) -> DataFrame:
    """Aggregate ``compare_counts`` results by folder. A folder is complete if all of its files are."""
    return counts.groupBy(folder).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_staged").alias("n_staged"),
        bool_and("file_complete").alias("folder_complete"),
    )
