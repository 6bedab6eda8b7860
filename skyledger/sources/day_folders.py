"""Air-quality source deliveries: one ``yyyy-MM-dd`` folder of plain or gzipped NDJSON files per day.

Gzip is not splittable, so a large file may also be stored as part files in a ``file_name=<name>`` subfolder.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when

from skyledger.functions.dates import DateRange
from skyledger.operators.frames import empty_frame, repartition_large_files
from skyledger.sources.listings import list_files
from skyledger.storage.files import FileSystemClient

FILE_COLUMNS = {"folder_day": "date", "file_name": "string"}

# By default, the streaming file source ignores files more than a week older than the newest one it has seen.
ANY_FILE_AGE = {"maxFileAge": "365000d"}

_DAY_FOLDER = re.compile(r"\d{4}-\d\d-\d\d")
_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")
_PARTS_PREFIX = "file_name="
_EMPTY_VALUE = "__HIVE_DEFAULT_PARTITION__"


class DayFolders:
    """Read and write the daily folders under a root path. Only files matching ``file_pattern`` are read."""

    def __init__(self, spark: SparkSession, root: str, file_pattern: str = "*") -> None:
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._root = root
        self._options = {
            "lineSep": "\n",
            "recursiveFileLookup": "true",
            "pathGlobFilter": file_pattern,
        }

    def path(self, day: date) -> str:
        return f"{self._root}/{day}"

    def days(self, date_range: DateRange = DateRange()) -> list[date]:
        """Return the dates in ``date_range`` that have a folder, in ascending order."""
        folder_dates = map(
            date.fromisoformat,
            filter(_DAY_FOLDER.fullmatch, self._files.names(self._root)),
        )
        return list(filter(date_range.includes, folder_dates))

    def listing(self, days: Sequence[date]) -> DataFrame:
        """List the files for ``days``, adding ``folder_day``, ``file_name`` and ``delivery`` (the day as a string)."""
        files_df = list_files(
            self._spark,
            [self.path(day) for day in days],
            self._options["pathGlobFilter"],
        )
        return files_df.select("*", *_parse_file_path("uri")).withColumn(
            "delivery", col("folder_day").cast("string")
        )

    def lines(self, days: Sequence[date]) -> DataFrame:
        """Read the folders for ``days`` as one row per ``line``, with its ``folder_day`` and ``file_name``."""
        return (
            _with_file_columns(self._text([self.path(day) for day in days]))
            if days
            else self._no_lines()
        )

    def lines_for_parsing(self, days: Sequence[date]) -> DataFrame:
        """Read the same rows as ``lines``, repartitioning large gzip files for parallel parsing."""
        return self._spread_lines([self.path(day) for day in days])

    def lines_of_files(self, paths: Sequence[str]) -> DataFrame:
        """Read specific files as ``lines_for_parsing`` does, given their ``path`` values from ``listing``."""
        return self._spread_lines(
            [_GLOB_CHARACTER.sub(r"\\\g<0>", path) for path in paths]
        )

    def line_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame with the same schema as ``lines``, processing each file once."""
        reader = self._spark.readStream.options(**self._options, **ANY_FILE_AGE)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _with_file_columns(reader.text(f"{self._root}/????-??-??"))

    def write(self, lines_df: DataFrame) -> None:
        """Write lines as gzip files to new daily folders, publishing each folder atomically."""
        staging_dir = self._files.new_folder(self._root, "_draft")
        output_path = f"{staging_dir.path}/lines"
        lines_df.select(*FILE_COLUMNS, "line").write.partitionBy(*FILE_COLUMNS).text(
            output_path, compression="gzip"
        )
        for name in self._files.names(output_path):
            partition_column, _, day = name.partition("=")
            if partition_column == "folder_day":
                self._files.rename(
                    f"{output_path}/{name}", self.path(date.fromisoformat(day))
                )
        staging_dir.remove()

    def _text(self, paths: list[str]) -> DataFrame:
        return self._spark.read.options(**self._options).text(paths)

    def _spread_lines(self, paths: list[str]) -> DataFrame:
        return (
            repartition_large_files(self._text(paths), _with_file_columns)
            if paths
            else self._no_lines()
        )

    def _no_lines(self) -> DataFrame:
        return empty_frame(self._spark, {**FILE_COLUMNS, "line": "string"})


def _with_file_columns(text: DataFrame) -> DataFrame:
    return text.select(
        *_parse_file_path("_metadata.file_path"), col("value").alias("line")
    )


def _parse_file_path(uri_col: str) -> tuple[Column, Column]:
    """Extract the day and file name from a path ending in ``<day>/<name>`` or ``<day>/file_name=<name>/<part>``."""
    name, parent, grandparent = (
        substring_index(substring_index(uri_col, "/", -n), "/", 1) for n in (1, 2, 3)
    )
    is_part = parent.startswith(_PARTS_PREFIX)
    # Decode twice: the path is URI-encoded, and Spark also escapes partition values in folder names.
    decoded_name = _url_decode(_url_decode(substring_index(parent, "=", -1)))
    return (
        when(is_part, grandparent).otherwise(parent).cast("date").alias("folder_day"),
        when(~is_part, _url_decode(name))
        .otherwise(replace(decoded_name, lit(_EMPTY_VALUE)))
        .alias("file_name"),
    )


def _url_decode(text: Column) -> Column:
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
