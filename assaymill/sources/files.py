"""Hadoop FileSystem helpers for operations Spark has no API for, on any supported file system."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory at any Spark-supported path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._make_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, filename: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._make_path(self._root, filename))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, filename: str, text: str) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._make_path(self._root, f"_draft-{uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        target_path = self._make_path(self._root, filename)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{filename}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted when the process exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._files.mkdirs(self._root)
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the directory now instead of at process exit."""
        self._files.cancelDeleteOnExit(self._root)
        self._files.delete(self._root, True)
