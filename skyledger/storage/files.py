"""File system operations backed by the Spark session's Hadoop client."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from skyledger.errors import ConfigurationError

_PLAIN_NAME = re.compile(r"\w[\w.-]*(/\w[\w.-]*)*")


def resolve_child_path(folder: str, name: str) -> str:
    """Join ``name`` to ``folder``, rejecting path traversal and names that refer to the folder itself."""
    if not _PLAIN_NAME.fullmatch(name):
        raise ConfigurationError(f"{name!r} is not a plain name")
    return f"{folder}/{name}"


class FileSystemClient:
    """A common interface to the local file system, HDFS and object stores."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")

    def exists(self, path: str) -> bool:
        fs, location = self._locate(path)
        return fs.exists(location)

    def is_file(self, path: str) -> bool:
        fs, location = self._locate(path)
        return fs.isFile(location)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        fs, location = self._locate(folder)
        if not fs.exists(location):
            raise FileNotFoundError(folder)
        return sorted(status.getPath().getName() for status in fs.listStatus(location))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, location = self._locate(path)
        return fs.getContentSummary(location).getLength()

    def modified_at(self, path: str) -> datetime:
        """Return the modification time as a naive UTC datetime."""
        fs, location = self._locate(path)
        return datetime(1970, 1, 1) + timedelta(
            milliseconds=fs.getFileStatus(location).getModificationTime()
        )

    def set_modified_at(self, path: str, timestamp: datetime) -> None:
        fs, location = self._locate(path)
        fs.setTimes(
            location,
            (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1),
            -1,
        )

    def read_text(self, path: str) -> str:
        fs, location = self._locate(path)
        stream = fs.open(location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically, so readers see either the old or the new content."""
        fs, location = self._locate(path)
        temp_path = self._path(location.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_option = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        self._hadoop("FileContext").getFileContext(fs.getUri(), self._conf).rename(
            temp_path, location, options
        )

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        fs, location = self._locate(path)
        if self.exists(new_path):
            raise FileExistsError(new_path)
        if not fs.rename(location, self._path(new_path)):
            raise OSError(f"could not rename {path} to {new_path}")

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, location = self._locate(path)
        fs.mkdirs(location)
        return ManagedFolder(path, fs, location)

    def _hadoop(self, class_name: str):
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _locate(self, path: str):
        location = self._path(path)
        return location.getFileSystem(self._conf), location


class ManagedFolder:
    """A uniquely named folder from ``FileSystemClient.new_folder``. This API can delete only these folders."""

    def __init__(self, path: str, fs, location) -> None:
        self.path = path
        self._system = fs
        self._location = location

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
