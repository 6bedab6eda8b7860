"""Helpers for building and running streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from skyledger.functions.dates import DateRange
from skyledger.sources.day_folders import ANY_FILE_AGE
from skyledger.storage.files import FileSystemClient
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse


class LandingZone:
    """A directory where producers write staged records for a streaming query to consume."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def prepare(self, name: str, df: DataFrame) -> Callable[[], None]:
        """Write a delivery to a staging directory hidden from the stream and return a callback that commits it.

        The commit is a directory rename, so no micro-batch sees a partial delivery. Directory renames
        are not atomic on object stores, so only commit there while the stream is stopped.
        """
        fs = FileSystemClient(self._spark)
        staging_dir = fs.new_folder(self._folder, "_draft")
        materialize(df, f"{staging_dir.path}/rows")

        def commit() -> None:
            fs.rename(f"{staging_dir.path}/rows", f"{self._folder}/{name}")
            staging_dir.remove()

        return commit

    def deliver(self, name: str, df: DataFrame) -> None:
        self.prepare(name, df)()

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).options(
            recursiveFileLookup=True, **ANY_FILE_AGE
        )
        return reader.parquet(self._folder)


def build_batch_writer(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that checkpoints under the warehouse root. No trigger is set."""
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process everything that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(
    df: DataFrame, day_column: str, num_batches: int
) -> Iterator[tuple[DateRange, DataFrame]]:
    """Split archived records into consecutive batches of whole delivery days, oldest first."""
    days = sorted(row[0] for row in df.select(day_column).distinct().collect())
    num_batches = min(num_batches, len(days))
    for i in range(num_batches):
        date_range = DateRange(
            days[len(days) * i // num_batches],
            days[len(days) * (i + 1) // num_batches - 1],
        )
        yield date_range, df.filter(date_range.covers(day_column))
