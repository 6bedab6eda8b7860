"""Compact the small files produced by daily loads."""

from __future__ import annotations

import math
from collections.abc import Collection

from skyledger.storage.table import Table
from skyledger.storage.warehouse import Warehouse

TARGET_BYTES = 128 << 20


def compact_small_files(
    warehouse: Warehouse,
    years: Collection[int] | None = None,
    target_bytes: int = TARGET_BYTES,
) -> list[str]:
    """Compact fragmented fact partitions into files near the target size and return the rewritten folders.

    If ``years`` is omitted, all years and the dimension tables are checked. A folder is skipped if it has one
    file, or if it exceeds the target size and has at most twice the number of files its size requires.
    """
    facts = warehouse.facts
    selected_years = [
        year for year in facts.partitions() if years is None or int(year) in years
    ]
    candidates = [
        (facts, facts.partition_path(year), [year]) for year in selected_years
    ]
    if years is None:
        candidates += [
            (table, table.path, None)
            for table in warehouse.dimensions
            if table.exists()
        ]

    def compact_folder(table: Table, folder: str, partitions: list[str] | None) -> bool:
        """Compact recursively, since each pass shrinks the folder and may lower the target file count."""
        table.recover()
        n_files = math.ceil(warehouse.files.size(folder) / target_bytes)
        if count_data_files(warehouse, folder) <= (2 * n_files if n_files > 1 else 1):
            return False
        table.compact(n_files, partitions)
        compact_folder(table, folder, partitions)
        return True

    return [
        folder
        for table, folder, partitions in candidates
        if compact_folder(table, folder, partitions)
    ]


def count_data_files(warehouse: Warehouse, folder: str) -> int:
    return sum(name.endswith(".parquet") for name in warehouse.files.names(folder))
