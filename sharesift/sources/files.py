"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import sys
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``. It exposes no delete operations."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(bytearray(text.encode()))


def resolve_arrow_file_system(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and a path within it, for use in Python tasks."""
    return FileSystem.from_uri(
        quote(qualified_path, safe="/:@").replace("s3a://", "s3://")
    )
