"""Small-file I/O through the Hadoop FileSystem API, using Spark's configuration and credentials."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def read(self, name: str) -> bytes | None:
        """Return a file's contents, or None if it does not exist."""
        path = self._make_path(self._path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._make_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._make_path(self._path, name)):
            raise FileExistsError(
                f"cannot create {name} in {self.full_path()}; is another writer using it?"
            )
