"""Persist job progress between runs in small JSON files."""

from __future__ import annotations

import json
from typing import Any

from skyledger.storage.files import FileSystemClient, resolve_child_path


class Journal:
    """A key-value store with one atomically replaced file per entry. Slashes in a key create subfolders."""

    def __init__(self, files: FileSystemClient, folder: str) -> None:
        self._files = files
        self._folder = folder

    def get(self, key: str, default: Any = None) -> Any:
        path = self._path(key)
        return (
            json.loads(self._files.read_text(path))
            if self._files.exists(path)
            else default
        )

    def put(self, key: str, value: Any) -> None:
        """Store a value as JSON, serializing dates and times as ISO strings."""
        self._files.write_text(self._path(key), json.dumps(value, default=str))

    def _path(self, key: str) -> str:
        return resolve_child_path(self._folder, f"{key}.json")
