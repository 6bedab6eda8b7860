"""Checkpointing for pipeline stages, so that an interrupted run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, lit, lower, xxhash64

from skyledger.sources.listings import list_files
from skyledger.storage.files import FileSystemClient
from skyledger.storage.journal import Journal
from skyledger.storage.scratch import materialize

_log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[DataFrame], DataFrame]]


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a fingerprint of the files at or under ``paths``. It changes if one is added, replaced or removed."""
    digest = coalesce(bit_xor(xxhash64("path", "length", "modified_at")), lit(0))
    return list_files(spark, paths).agg(lower(F.hex(digest))).first()[0]


def resume_stages(docs: DataFrame, stages: Sequence[Stage], folder: str) -> DataFrame:
    """Run named stages in order, reusing the checkpoints in ``folder`` for leading stages that already completed.

    ``stages.json`` records each completed stage's output path and row count. Every attempt writes to a new
    subfolder, so partial output is never read and nothing is overwritten. Stages are identified only by
    name, so use a different folder when the input or configuration changes.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(spark)
    journal = Journal(fs, folder)
    checkpoints = journal.get("stages", [])
    for index, (name, stage) in enumerate(stages):
        if index == len(checkpoints) or checkpoints[index]["stage"] != name:
            path = f"{fs.new_folder(folder, name).path}/rows"
            checkpoints[index:] = [
                {
                    "stage": name,
                    "path": path,
                    "rows": materialize(stage(docs), path).count(),
                }
            ]
            journal.put("stages", checkpoints)
        _log.info("%s: %s rows", name, checkpoints[index]["rows"])
        docs = spark.read.parquet(checkpoints[index]["path"])
    return docs
