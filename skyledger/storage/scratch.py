"""Scratch storage for intermediate results that survive executor loss and are deleted on application exit."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.errors import ConfigurationError
from skyledger.storage.files import FileSystemClient

_SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Small row groups allow parallel reads of a single task's output, such as the contents of a gzip file.
_ROWS_PER_GROUP = 65_536


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            f"set {_SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = FileSystemClient(spark).new_folder(
        get_shared_folder(spark), f"skyledger-{label}"
    )
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch space or a new folder.

    Unlike a checkpoint, a Parquet table gives the optimizer accurate size statistics, which keeps
    join strategy selection reliable in iterative jobs.
    """
    spark = rows.sparkSession
    folder = folder or f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block.

    Unlike caching, this lets Spark size the final shuffle partitions adaptively and avoids
    recomputation after executor loss.
    """
    spark = rows.sparkSession
    folder = FileSystemClient(spark).new_folder(
        get_shared_folder(spark), "skyledger-batch"
    )
    try:
        yield materialize(rows, f"{folder.path}/rows")
    finally:
        folder.remove()
