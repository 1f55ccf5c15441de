"""File operations missing from PySpark's public API, for any file system the session can access."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_folders: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the path as an absolute, percent-encoded URI."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path(path))

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def names_in(self, directory: str, prefix: str = "") -> list[str]:
        """List the entry names that start with ``prefix``. Returns an empty list if the directory does not exist."""
        entries = self._files.globStatus(self._path(f"{directory}/{prefix}*")) or []
        return [entry.getPath().getName() for entry in entries]

    def new_folder(self, prefix: str) -> str:
        """Generate a unique directory path and track it as owned by this instance."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own_folders.add(path)
        return path

    def discard_own(self, paths: Iterable[str]) -> None:
        """Recursively delete the given paths, skipping any not generated by this instance's :meth:`new_folder`."""
        for path in self._own_folders.intersection(paths):
            self._files.delete(self._path(path), True)
