"""Incremental import of air-quality files, tracked by name so that late-arriving files are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from skyledger.model import TableSpec, partition_by_column
from skyledger.operators.keys import anti_join
from skyledger.plans.staging import TRUNCATE, bulk_load
from skyledger.sources import ndjson
from skyledger.sources.day_folders import FILE_COLUMNS, DayFolders
from skyledger.sources.delimited import PIPE_DELIMITED, Dialect, write_delimited
from skyledger.storage.files import resolve_child_path
from skyledger.storage.scratch import computed_once
from skyledger.storage.warehouse import Warehouse

_BY_RUN = partition_by_column("run_no", "int")
_IMPORTED_FILES = TableSpec(
    "staging/air_files_taken", {**FILE_COLUMNS, "run_no": "int"}, partitioning=_BY_RUN
)
_RECORDS = TableSpec(
    "staging/air_imports", {**ndjson.COLUMNS, "run_no": "int"}, partitioning=_BY_RUN
)
_LAST_RUN = "last_air_import"
_REJECTED = "air_import_lines"


class AirImports:
    """Imports new files in numbered runs by flattening them to delimited text and bulk-loading the result.

    A run's output is partitioned by run number and is committed only when that number is recorded in
    the journal. After an interruption, the next run reuses the number and overwrites those partitions.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._taken = warehouse.table(_IMPORTED_FILES)
        self._records = warehouse.table(_RECORDS)

    def run(
        self,
        folders: DayFolders,
        dialect: Dialect = PIPE_DELIMITED,
        file_pattern: str = "*",
    ) -> int | None:
        """Import new files from all folders. Return the run number, or None if there are no new files."""
        warehouse = self._warehouse
        run_no = self._last_run() + 1
        root = resolve_child_path(warehouse.root, "delimited/air_imports")
        with computed_once(
            anti_join(folders.listing(folders.days()), self.taken(), FILE_COLUMNS)
        ) as new_files:
            paths = [path for (path,) in new_files.select("path").collect()]
            if not paths:
                return None
            with computed_once(
                ndjson.parse_lines(folders.lines_of_files(paths))
            ) as parsed:
                records = ndjson.select_valid_records(parsed).withColumn(
                    "run_no", lit(run_no)
                )
                write_delimited(
                    records,
                    root,
                    dialect,
                    ["folder_day", "run_no"],
                    "overwrite",
                    keep_other_folders=True,
                )
                days = [
                    day for (day,) in records.select("folder_day").distinct().collect()
                ]
                warehouse.quarantine(
                    _REJECTED,
                    ndjson.select_rejected_lines(parsed),
                    lit(run_no),
                    [run_no],
                )
            output_paths = {
                day: f"{root}/folder_day={day}/run_no={run_no}" for day in days
            }
            bulk_load(
                self._records,
                output_paths,
                TRUNCATE,
                dialect,
                file_pattern,
                partition=run_no,
            )
            self._taken.overwrite(
                new_files.select(*FILE_COLUMNS)
                .distinct()
                .withColumn("run_no", lit(run_no)),
                [run_no],
            )
        warehouse.journal.put(_LAST_RUN, run_no)
        return run_no

    def taken(self) -> DataFrame:
        """Return the ``folder_day``, ``file_name`` and ``run_no`` of each imported file."""
        return self._taken.read().filter(col("run_no") <= self._last_run())

    def records(self) -> DataFrame:
        return self._records.read().filter(col("run_no") <= self._last_run())

    def rejected_lines(self) -> DataFrame:
        lines = self._warehouse.quarantined(
            _REJECTED, {**FILE_COLUMNS, "line": "string"}
        )
        return lines.filter(col("delivery").cast("int") <= self._last_run())

    def _last_run(self) -> int:
        return self._warehouse.journal.get(_LAST_RUN, 0)
