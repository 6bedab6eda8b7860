"""Read and write weather records: headerless, gzipped CSV files named ``<year>.csv.gz``.

Gzip is not splittable, so a year may also be a folder of part files with the same name. In both layouts
each line is one record, so a malformed line cannot corrupt other records.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    when,
)

from skyledger.functions.dates import compact_text
from skyledger.operators.frames import (
    empty_frame,
    repartition_large_files,
    text_columns,
    union_all,
)
from skyledger.sources.delimited import Dialect, split_lines
from skyledger.sources.listings import list_files
from skyledger.storage.files import FileSystemClient

# The fields of a year file, in file order.
FIELDS = (
    "id",
    "date_",
    "element",
    "data_value",
    "m_flag",
    "q_flag",
    "s_flag",
    "observ_time",
)
COLUMNS = {"file_year": "int", **text_columns(FIELDS)}

_DIALECT = Dialect(delimiter=",", header=False, multi_line=False)
_FILE_NAME = re.compile(r"(-?\d+)\.csv\.gz")

# The format does not support line feeds within a field, so the writer encodes them as this Unicode noncharacter.
_LINE_FEED = "\ufdd0"


class YearFiles:
    """Reader and writer for the yearly weather files in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._folder = folder

    def path(self, year: int) -> str:
        return f"{self._folder}/{year}.csv.gz"

    def years(self, year_filter: Iterable[int] | None = None) -> list[int]:
        """Return the available years in ascending order, optionally restricted to ``year_filter``."""
        available = {
            int(match[1])
            for match in map(_FILE_NAME.fullmatch, self._files.names(self._folder))
            if match
        }
        return sorted(
            available if year_filter is None else available.intersection(year_filter)
        )

    def listing(self, years: Iterable[int]) -> DataFrame:
        """Return ``list_files`` for the given years, adding each file's year as ``delivery``."""
        files_df = list_files(self._spark, [self.path(year) for year in years])
        return files_df.withColumn(
            "delivery", regexp_extract("path", rf"/{_FILE_NAME.pattern}(/[^/]*)?$", 1)
        )

    def lines(self, years: Iterable[int]) -> DataFrame:
        """Read each ``line`` with its ``file_year``, opening only the files for the given years."""
        return self._together(
            _with_year(year, self._text(year)) for year in self.years(years)
        )

    def parsed(self, years: Iterable[int]) -> DataFrame:
        """Parse the given years with ``split_lines``, returning one row per line with its ``file_year``."""
        year_dfs = (
            repartition_large_files(self._text(year), partial(_with_year, year))
            for year in self.years(years)
        )
        decoded_columns = {
            name: replace(name, lit(_LINE_FEED), lit("\n")) for name in FIELDS
        }
        return split_lines(self._together(year_dfs), FIELDS, _DIALECT).withColumns(
            decoded_columns
        )

    def records(self, years: Iterable[int]) -> DataFrame:
        """Return the eight string fields and ``file_year`` for each well-formed line."""
        return select_well_formed_records(self.parsed(years))

    def records_since(self, watermark: date, run_date: date) -> DataFrame:
        """Return the records for an incremental load, as selected by ``years_since`` and ``is_new``."""
        return self.records(years_since(watermark, run_date)).filter(
            is_new(watermark, run_date)
        )

    def write(self, records_df: DataFrame, single_files: bool = False) -> None:
        """Format records as CSV and write them to a new folder by ``file_year`` using ``write_lines``."""
        self.write_lines(
            records_df.withColumn(
                "line", concat_ws(",", *map(_format_csv_field, FIELDS))
            ),
            single_files,
        )

    def write_lines(self, lines_df: DataFrame, single_files: bool = False) -> None:
        """Write each year as a folder of part files or, with ``single_files``, as one file if it fits in one task."""
        lines_df = lines_df.select("file_year", "line")
        lines_df = lines_df.hint("rebalance", "file_year") if single_files else lines_df
        staging_dir = self._files.new_folder(self._folder, "_draft")
        lines_df.write.partitionBy("file_year").text(
            f"{staging_dir.path}/years", compression="gzip"
        )
        for name in self._files.names(f"{staging_dir.path}/years"):
            column, _, year = name.partition("=")
            if column == "file_year":
                folder = f"{staging_dir.path}/years/{name}"
                parts = [f"{folder}/{part}" for part in self._files.names(folder)]
                self._files.rename(
                    parts[0] if single_files and len(parts) == 1 else folder,
                    self.path(int(year)),
                )
        staging_dir.remove()

    def _text(self, year: int) -> DataFrame:
        return self._spark.read.text(self.path(year), lineSep="\n")

    def _together(self, year_dfs: Iterable[DataFrame]) -> DataFrame:
        return union_all(
            [
                empty_frame(self._spark, {"file_year": "int", "line": "string"}),
                *year_dfs,
            ]
        )


def select_well_formed_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").select(*COLUMNS)


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_year", "raw_line", "reason"
    )


def years_since(watermark: date, run_date: date) -> range:
    """Return the range of years to read for an incremental load."""
    return range(min(watermark, run_date).year, run_date.year + 1)


def is_new(watermark: date, run_date: date) -> Column:
    """Match all prior-year rows, plus run-year rows from the watermark on. A January 1 watermark matches all rows."""
    if watermark == date(watermark.year, 1, 1):
        return lit(True)
    return (col("file_year") < run_date.year) | (
        col("date_") >= compact_text(watermark)
    )


def _with_year(year: int, text: DataFrame) -> DataFrame:
    return text.selectExpr(f"{year} AS file_year", "value AS line")


def _format_csv_field(field: str) -> Column:
    """Format null as an empty field; quote strings that are empty or contain a comma, quote or carriage return."""
    text = replace(field, lit("\n"), lit(_LINE_FEED))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    needs_quoting = (
        (text == "") | text.contains(",") | text.contains('"') | text.contains("\r")
    )
    return when(needs_quoting, quoted).otherwise(coalesce(text, lit("")))
