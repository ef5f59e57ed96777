"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import json
import re
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Return ``len(df.inputFiles())`` without fetching every path from the JVM."""
    return len(df._jdf.inputFiles())


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def full_address(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def dated_folders(self, column: str) -> set[date]:
        """Return the dates of the ``<column>=<date>`` partition directories."""
        matches = (
            re.fullmatch(rf"{column}=([\d-]+)", name) for name in self.children()
        )
        return {date.fromisoformat(match[1]) for match in matches if match}

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._system.create(self._path, True).close()

    def write(self, content: bytes) -> None:
        """Write a small file, creating any missing parent directories."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write a small value as JSON, serializing dates as ISO strings."""
        self.write(json.dumps(value, default=str).encode())

    def read_json(self) -> Any:
        """Return the parsed JSON, or None if the file is missing or was only partially written."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this path recursively. Only use on paths the caller just created."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Delete this directory on application exit. Only use on paths the caller just created."""
        self._system.deleteOnExit(self._path)
